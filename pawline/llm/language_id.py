"""Language identification by word frequencies, backing off to character n-grams.

A word that the training texts hold is scored by its log frequency in each
language. Any other word is scored by its longest known character n-grams.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawline.llm.storage import stored
from pawline.session import ship_package

UNDETERMINED = "und"
LETTERS = re.compile(r"[^\W\d_]+")
GRAM = 4
#: How often a word or n-gram counts as seen in every language beforehand.
UNSEEN = 0.1
#: Characters whose words a worker holds at once.
CHARS = 4_000_000


@dataclass
class LanguageModel:
    """Log frequencies, one row for each known word or n-gram and one column for each language."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    logs: np.ndarray

    def back_off(self, word: str) -> np.ndarray:
        """Scores of an unseen word: the mean over its known n-grams of the greatest length that has any."""
        padded = f" {word} "
        for n in range(GRAM, 0, -1):
            known = [k for i in range(len(padded) - n + 1) if (k := self.grams.get(padded[i:i + n])) is not None]
            if known:
                return self.logs[known].mean(axis=0)
        return np.zeros(len(self.languages))

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """`lang` and `score`, its probability if all languages are equally likely before."""
        size = texts.str.len().fillna(0).cumsum() // CHARS
        parts = [self._predict(part) for _, part in texts.groupby(size)]
        return pd.DataFrame([row for part in parts for row in part], columns=["lang", "score"])

    def _predict(self, texts: pd.Series) -> list[tuple[str, float]]:
        texts = [LETTERS.findall((t or "").lower()) for t in texts]
        unseen = list({w for words in texts for w in words if w not in self.words})
        index = dict(zip(unseen, range(len(self.logs), len(self.logs) + len(unseen))))
        logs = np.concatenate([self.logs, *(self.back_off(w)[None] for w in unseen)])
        out = []
        for words in texts:
            if not self.languages or not any(c.isalpha() for w in words for c in w):
                out.append((UNDETERMINED, 0.0))
                continue
            sums = logs[[self.words.get(w) or index[w] for w in words]].sum(axis=0)
            best = int(sums.argmax())
            out.append((self.languages[best], float(1 / np.exp(sums - sums[best]).sum())))
        return out


def _shares(counts: dict[str, int], sample_docs: int) -> dict[str, float]:
    """The share of each language's texts to take: all of the rare ones, and equally many of the others."""
    shares, left = {}, sample_docs
    for i, (lang, n) in enumerate(sorted(counts.items(), key=lambda x: (x[1], x[0]))):
        taken = min(n, left / (len(counts) - i))
        shares[lang], left = taken / n, left - taken
    return shares


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_docs: int = 20_000,
        entries: int = 100_000) -> LanguageModel:
    """Learn from `labelled`, whose null texts and languages are left out.

    About `sample_docs` texts are used, chosen by their hash for each language, and
    the `entries` words and n-grams most frequent in any language are kept: these
    two bound the model. All languages count alike, however many texts each has.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    shares = _shares(dict(rows.groupBy("lang").count().collect()), sample_docs)
    if not shares:
        return LanguageModel([], {}, {}, np.zeros((1, 0)))
    limits = F.create_map(*(F.lit(x) for lang, share in shares.items() for x in (lang, int(share * (1 << 20)) + 1)))
    rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < limits[F.col("lang")])
    words = (rows.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("key"))
             .groupBy("lang", "key").agg(F.count("*").alias("n")))
    words = stored(words, "language-words")
    padded = F.concat(F.lit(" "), "key", F.lit(" "))
    grams = words.select("lang", "n", padded.alias("key")).select("lang", "n", F.explode(F.expr(
        f"""flatten(transform(sequence(1, {GRAM}),
            n -> transform(sequence(1, greatest(1, length(key) - n + 1)), i -> substring(key, i, n))))""")).alias("key"))
    totals = dict(words.groupBy("lang").agg(F.sum("n")).collect())
    languages = sorted(totals)
    if not languages:
        return LanguageModel([], {}, {}, np.zeros((1, 0)))
    sizes = np.array([totals[x] for x in languages], float)
    sums = [F.sum(F.when(F.col("lang") == x, F.col("n")).otherwise(0)).alias(f"n{i}") for i, x in enumerate(languages)]
    frequency = F.array_max(F.array(*(F.col(f"n{i}") / F.lit(float(size)) for i, size in enumerate(sizes))))
    parts, indexes, start = [np.zeros((1, len(languages)))], [], 1  # row 0 stands for no word
    for table in (words, grams):
        seen = table.groupBy("key").agg(*sums).orderBy(frequency.desc(), "key").limit(entries).toPandas().set_index("key")
        # What a language never had gets little in all of them, also in those with few words.
        parts.append(np.log((seen.to_numpy(float) + UNSEEN) / (sizes + UNSEEN * len(seen))))
        indexes.append(dict(zip(seen.index, range(start, start + len(seen)))))
        start += len(seen)
    return LanguageModel(languages, *indexes, np.concatenate(parts))


def predictor(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> Column:
    """struct(lang, score) for the texts of `docs`; `und` and 0 for a null text or one without a letter."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def of_texts(texts: pd.Series) -> pd.DataFrame:
        return shared.value.predict(texts)

    return F.pandas_udf(of_texts, "lang string, score double")(F.col(text_col))


def keep_identified(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """`docs` without texts of undetermined language, by a model learned from its own labels.
    If none is labelled, only null texts and those without a letter go."""
    model = fit(docs, text_col, lang_col)
    if not model.languages:
        return docs.where(F.col(text_col).rlike(r"\p{L}"))
    found = predictor(docs, model, text_col)
    return docs.where(found["lang"] != UNDETERMINED)
