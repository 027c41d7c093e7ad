"""The pipeline's stages one after the other over documents made up for the test."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_each_stage_takes_effect(spark, tmp_dir):
    text = " ".join(f"word{'abcdefghij'[i % 10]} the{i}" for i in range(300))
    rows = [(1, text, "en", "a", 0), (2, text + "\n", "en", "a", 0), (3, text + " more", "en", "b", 0),
            (4, "12 34 !", "en", "b", 0), (5, None, "en", "b", 0), (6, "another text of its own", None, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(os.path.join(tmp_dir, "documents.parquet"))
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, tmp_dir)
        assert docs.columns == columns
        kept.append(sorted({r.doc_id for r in docs.collect()}))
    assert kept[:2] == [[1, 2, 3, 6], [2, 3, 6]]
    assert len(kept[2]) == 2 and 6 in kept[2]
    packed = corpus_pipeline.run(spark, tmp_dir)
    assert {r.doc_id for r in packed.collect()} == set(kept[3])
