"""Split rules on the sf0.01 tables and on made-up skewed rows."""

from __future__ import annotations

import pandas as pd

from pawline.operators.splits import split_first_n_per_class
from pawline.plans import queries as q


def test_first_n_rank_matches_a_direct_sort(spark):
    # Made-up examples: one class holds most rows, numbers repeat, some are missing.
    rows = [(f"/p/big_{i % 700}.jpg" if i < 2000 else f"/p/big_x{i}.jpg", "big") for i in range(2400)]
    rows += [(f"/p/small_{i}.jpg", "small") for i in range(30)]
    rows = [(f"{p}#{k}", lab) for k, (p, lab) in enumerate(rows)]
    df = spark.createDataFrame(rows, "id string, label string").repartition(7)
    got = split_first_n_per_class(df, 100).toPandas().set_index("id")
    pdf = got.reset_index()
    pdf = pdf.sort_values(["label", "photo_number", "id"], na_position="last")
    pdf["want"] = pdf.groupby("label").cumcount() + 1
    merged = pdf.set_index("id")
    assert (merged["class_rank"] == merged["want"]).all()
    assert set(got[got["class_rank"] <= 100]["split"]) == {"train"}


def test_validation_split_refines_train_test(spark, sf001):
    tt = q.train_test_split(spark, sf001).toPandas().set_index("id")
    tv = q.validation_split(spark, sf001).toPandas().set_index("id")
    joined = tt.join(tv, rsuffix="_v")
    assert ((joined["split"] == "test") == (joined["split_v"] == "test")).all()
    assert isinstance(joined, pd.DataFrame)
