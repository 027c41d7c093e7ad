"""Comparisons of classifiers against plain statements of what they measure, on made-up rows."""

from __future__ import annotations

import numpy as np
import pytest

from pawline.operators import naive_bayes


def _examples(spark, seed=1, n=60, width=12):
    chance = np.random.default_rng(seed)
    rows = [(f"p{i:02}", "abcd"[i % 3], "train" if i % 4 else "test",
             (chance.poisson(2, width) + 3.0 * (np.arange(width) % 3 == i % 3)).tolist()) for i in range(n)]
    return rows, spark.createDataFrame(rows, "id string, label string, split string, features array<double>")


def test_naive_bayes_matches_its_formula(spark):
    rows, df = _examples(spark)
    model = naive_bayes.fit(df.where("split = 'train'"))
    got = {r.id: r.predicted for r in naive_bayes.classify(df.where("split = 'test'"), model).collect()}
    train = [r for r in rows if r[2] == "train"]

    def score(x, label):
        mine = [r[3] for r in train if r[1] == label]
        sums = [sum(v[j] for v in mine) for j in range(len(x))]
        return np.log(len(mine) + 1) + sum(v * np.log((s + 1) / (sum(sums) + len(x))) for v, s in zip(x, sums))

    assert got == {i: max("abc", key=lambda c: score(x, c)) for i, _, split, x in rows if split == "test"}
    assert {r.predicted for r in naive_bayes.classify(df, naive_bayes.fit(df.where("false"))).collect()} == {None}
    with pytest.raises(Exception, match="negative"):
        naive_bayes.classify(df.selectExpr("id", "label", "transform(features, x -> -x) features"), model).collect()
