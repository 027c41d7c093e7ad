"""Language identification: accuracy on texts kept out of learning, and odd texts."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from pawline.llm.language_id import fit, keep_identified, predictor

SCHEMA = "doc_id long, text string, lang string, score string"
ENGLISH = "the cat and the dog went over the hill with this and that"
GERMAN = "der hund und die katze gingen über den berg mit dem und das"


def test_accuracy_on_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit(docs.where(~held))
    found = docs.where(held).select("lang", predictor(docs, model).alias("found"))
    right = found.select(F.avg((F.col("lang") == F.col("found.lang")).cast("int"))).first()[0]
    assert right > 0.97


def test_words_come_first_and_unseen_ones_back_off(spark):
    rows = [(1, ENGLISH, "en", ""), (2, GERMAN, "de", ""), (3, None, "fr", ""), (4, "the the the", None, "")]
    model = fit(spark.createDataFrame(rows, SCHEMA))
    assert model.languages == ["de", "en"]
    got = model.predict(pd.Series(["The dog", "DER HUND", "thing ther", "kätzchen bergen", None, "", "12 %_ ²", "日本"]))
    assert got["lang"].tolist()[:4] == ["en", "de", "en", "de"]
    assert got["lang"].tolist()[4:7] == ["und"] * 3 and got["score"].tolist()[4:7] == [0.0] * 3
    assert got["lang"][7] in ("de", "en") and got["score"].between(0, 1).all()
    assert model.predict(pd.Series(["der hund " * 50_000]))["lang"][0] == "de"


def _made_up(letters, size, seed):
    """Words made up for the test, a few of them frequent and most of them rare."""
    rng = np.random.default_rng(seed)
    words = ["".join(rng.choice(list(letters), 6)) for _ in range(3000)]
    odds = 1 / np.arange(1, 3001)
    return [" ".join(rng.choice(words, 50, p=odds / odds.sum())) for _ in range(size)]


def test_a_language_with_few_words_does_not_win_other_texts(spark):
    texts = _made_up("abcdefgh", 1000, 1)
    rows = [(i, t, "aa", "") for i, t in enumerate(texts[:900])] + [(900, "ponk rulm sotz " * 5, "pp", "")]
    model = fit(spark.createDataFrame(rows, SCHEMA))
    assert set(model.predict(pd.Series(texts[900:]))["lang"]) == {"aa"}
    assert model.predict(pd.Series(["rulm ponk"]))["lang"][0] == "pp"


def test_rare_languages_are_learned_from_all_their_texts(spark):
    rare = _made_up("pqrstuvw", 10, 2)
    rows = [(i, t, "aa", "") for i, t in enumerate(_made_up("abcdefgh", 1000, 1))] + [(i, t, "pp", "") for i, t in enumerate(rare)]
    model = fit(spark.createDataFrame(rows, SCHEMA), sample_docs=50)
    assert model.words.keys() >= set(" ".join(rare).split())
    assert len(model.words) < 2000


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text", None, "")], SCHEMA)
    row = docs.select(predictor(docs, fit(docs)).alias("found")).first()
    assert row.found.lang == "und" and row.found.score == 0.0
    assert docs.limit(0).select(predictor(docs, fit(docs.limit(0)))).collect() == []


def test_unlabelled_documents_are_kept(spark):
    rows = [(1, "text", None, ""), (2, "12 %", None, ""), (3, None, None, ""), (4, "日本", None, "")]
    assert sorted(r.doc_id for r in keep_identified(spark.createDataFrame(rows, SCHEMA)).collect()) == [1, 4]
