"""Quality rules learned as a decision list over statistics of texts.

Sequential covering: a rule grows by the threshold that raises its gain most, is
pruned on rows it was not grown on, and takes the rows it covers out before the
next one is learned. All counts are Spark aggregates over all labelled rows; only
counts per threshold reach the driver. The list is a Spark CASE expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawline.llm.storage import stored

WORDS = r"[^\x20\x09-\x0D]+"


def text_statistics(text_col: str = "text", window: int = 5) -> list[Column]:
    """Statistics of a whole text; null counts as a text without words.

    `n_repeat_words` counts the words that lie in a window of `window` words
    which the text holds more than once, its first occurrence included.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))

    def repeated_words(words: Column) -> Column:
        hashes = F.transform(words, lambda w: F.xxhash64(w))
        return _bound(hashes, lambda h: _bound(_repeated_starts(h, window), lambda at: F.aggregate(
            at, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda s, i: F.struct((s["n"] + i + window - F.greatest(s["end"], i)).alias("n"), (i + window).alias("end")),
            lambda s: s["n"])))

    def repeated_lines(lines: Column) -> Column:
        return F.size(lines) - F.size(F.array_distinct(lines))

    return [F.regexp_count(text, F.lit(WORDS)).cast("long").alias("n_words"),
            F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            _bound(F.filter(F.split(text, "\n"), lambda line: line.rlike(WORDS)), repeated_lines)
            .cast("long").alias("n_dup_lines"),
            _bound(F.regexp_extract_all(text, F.lit(f"({WORDS})")), repeated_words).cast("long").alias("n_repeat_words"),
            F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals")]


def _bound(value: Column, use) -> Column:
    """`use(value)` with `value` computed once, even where `use` needs it for each element."""
    return F.transform(F.array(value), use)[0]


def _repeated_starts(hashes: Column, window: int) -> Column:
    """Starts, in order, of the windows that occur more than once."""
    count = F.greatest(F.size(hashes) - (window - 1), F.lit(0))
    starts = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
    keyed = F.transform(starts, lambda i: F.struct(
        F.xxhash64(*(F.get(hashes, i + k) for k in range(window))).alias("h"), i.alias("i")))

    def same(rows: Column, i: Column, step: int) -> Column:
        return F.coalesce(F.get(rows, i + step)["h"] == F.get(rows, i)["h"], F.lit(False))

    def repeated(rows: Column) -> Column:
        return F.sort_array(F.transform(F.filter(rows, lambda row, i: same(rows, i, -1) | same(rows, i, 1)),
                                        lambda row: row["i"]))

    return _bound(F.sort_array(keyed), repeated)


def ratios() -> dict[str, Column]:
    """Features for the rules: what the statistics say of a text of any length."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {"words": F.col("n_words").cast("double"), "word_length": F.col("word_chars") / words,
            "symbols": F.col("n_symbols") / words, "dup_lines": F.col("n_dup_lines") / words,
            "repeats": F.col("n_repeat_words") / words, "capitals": F.col("n_capitals") / words}


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def covers(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, (c.holds() for c in rule), F.lit(True))


def learn(labelled: DataFrame, features: list[str], label: str, bins: int = 32, most_rules: int = 8,
          most_conditions: int = 3, precision: float = 0.8) -> list[Rule]:
    """Rules, in order, that cover rows whose `label` is true.

    Thresholds are taken from `bins` quantiles of each feature. Two thirds of the
    rows, by a hash of their features, grow rules and one third prunes them. Learning ends
    when the best new rule is right for less than `precision` of what it covers.
    Rows with a null label or feature are left out; without any row with either
    label there are no rules.
    """
    rows = stored(labelled.select(*features, F.col(label).cast("boolean").alias("bad")).dropna()
                  .withColumn("grow", F.pmod(F.xxhash64(*features), F.lit(3)) > 0), "labelled-statistics")
    cuts = rows.agg(*(F.percentile_approx(f, [i / bins for i in range(bins)], 1000).alias(f) for f in features)).first()
    if cuts[0] is None:
        return []
    options = [Condition(f, above, t) for f in features for t in sorted(set(cuts[f])) for above in (True, False)]
    rules: list[Rule] = []
    while len(rules) < most_rules:
        left = rows.where(~reduce(lambda a, b: a | b, map(covers, rules), F.lit(False)))
        rule = _prune(left.where("NOT grow"), _grow(left.where("grow"), options, most_conditions))
        if not rule or _counts(left, [rule])[0][0] < precision * max(1, sum(_counts(left, [rule])[0])):
            break
        rules.append(rule)
    return rules


def _counts(rows: DataFrame, rules: list[Rule]) -> list[tuple[int, int]]:
    """Bad and good rows that each rule covers."""
    sums = rows.agg(F.array(*(F.count_if(covers(r) & F.col("bad")) for r in rules)),
                    F.array(*(F.count_if(covers(r) & ~F.col("bad")) for r in rules))).first()
    return list(zip(*sums))


def _grow(rows: DataFrame, options: list[Condition], most: int) -> Rule:
    """Add conditions while one gains information on the bad rows covered."""
    rule: Rule = ()
    bad, good = _counts(rows, [rule])[0]
    while bad and good and len(rule) < most:
        found = _counts(rows.where(covers(rule)), [(c,) for c in options])
        before = math.log2(bad / (bad + good))
        gains = [p * (math.log2(p / (p + n)) - before) if p else 0.0 for p, n in found]
        best = max(range(len(options)), key=gains.__getitem__)
        if gains[best] <= 1e-9:
            break
        rule, (bad, good) = (*rule, options[best]), found[best]
    return rule


def _prune(rows: DataFrame, rule: Rule) -> Rule:
    """Drop last conditions where that does not make the rule worse on rows kept apart."""
    if len(rule) < 2:
        return rule
    shorter = [rule[:n] for n in range(1, len(rule) + 1)]
    worth = [(bad - good) / max(1, bad + good) for bad, good in _counts(rows, shorter)]
    return shorter[max(range(len(rule)), key=lambda i: (worth[i], -i))]


def verdict(rules: list[Rule]) -> Column:
    """The number, from 1, of the first rule that covers a row; 0 if none does."""
    out = F.lit(0)
    for i in range(len(rules), 0, -1):
        out = F.when(covers(rules[i - 1]), i).otherwise(out)
    return out


def judged(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           quality_col: str = "quality") -> DataFrame:
    """Statistics of every document and whether it is `kept`.

    A document fails the base rules with under ten words, or if more than a fifth
    of its words are repeated passages. The others are judged by the list learned
    from `labels` (id, quality 0 or 1): `rule` is the one that rejects a document,
    0 if none does. Returns one row per row of `docs`; a null text has no words.
    """
    made = stored(docs.select(F.col(id_col), *text_statistics(text_col)), "text-statistics")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    made = made.withColumn("base_failed", failed)
    seen = made.join(labels.select(F.col(id_col), (F.col(quality_col) == 0).alias("bad")), id_col)
    features = ratios()
    rules = learn(seen.where("NOT base_failed").select("bad", *(c.alias(n) for n, c in features.items())),
                  list(features), "bad")
    rule = verdict(rules)
    judged_rows = made.select("*", *(c.alias(n) for n, c in features.items())).withColumn("rule", rule)
    return judged_rows.select(*made.columns, "rule", (~F.col("base_failed") & (F.col("rule") == 0)).alias("kept"))
