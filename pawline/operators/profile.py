"""Profiles of vectors and labels: widths, zeros, norms, approximate counts."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawline import config
from pawline.functions.names import label_from_path


def l2_norm(features) -> F.Column:
    v = F.col(features) if isinstance(features, str) else features
    return F.sqrt(F.aggregate(v, F.lit(0.0).cast("double"), lambda acc, x: acc + x * x))


def vector_profile(examples: DataFrame) -> DataFrame:
    """id, n_values, n_zero, zero_fraction, max_value, l2_norm."""
    v = F.col("features")
    n_zero = F.size(F.filter(v, lambda x: x == 0.0))
    return examples.select(
        "id", F.size(v).cast("int").alias("n_values"), n_zero.cast("int").alias("n_zero"),
        (n_zero / F.size(v)).alias("zero_fraction"), F.array_max(v).alias("max_value"),
        l2_norm(v).alias("l2_norm"))


def approx_norm_quantiles(examples: DataFrame, accuracy: int = 10000) -> DataFrame:
    """label, n, p50, p90, p99 of the vector length per class.

    ``percentile_approx`` keeps a mergeable sketch per class, so a class
    holding a large share of all rows is summarised without gathering it.
    """
    prof = examples.select("label", l2_norm("features").alias("norm"))
    q = F.percentile_approx("norm", [0.5, 0.9, 0.99], accuracy)
    return (prof.groupBy("label").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("label", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_distinct_photos(store: DataFrame, rsd: float = 0.01,
                           suffix_len: int = config.PHOTO_SUFFIX_LEN) -> DataFrame:
    """label, approx_photos: HyperLogLog estimate of distinct photo paths per
    label over every stored row, valid or not."""
    return (store.select(label_from_path("image_path", suffix_len).alias("label"), "image_path")
            .groupBy("label")
            .agg(F.approx_count_distinct("image_path", rsd).cast("double").alias("approx_photos")))


@F.pandas_udf(T.StringType())
def _canonical(labels: pd.Series) -> pd.Series:
    # Letter by letter, a letter becomes one letter, wherever in the word it stands.
    return labels.map(lambda s: "".join(c.lower()[0] for c in unicodedata.normalize("NFC", s)))


def label_variants(examples: DataFrame) -> DataFrame:
    """canonical, label, n_examples, n_variants for labels whose NFC
    lower-case form is shared with another distinct label.

    Labels are counted first, so the Unicode step sees one row per class.
    """
    counts = examples.groupBy("label").agg(F.count(F.lit(1)).alias("n_examples"))
    canon = counts.withColumn("canonical", _canonical("label"))
    w = Window.partitionBy("canonical")
    return (canon.withColumn("n_variants", F.count(F.lit(1)).over(w).cast("int"))
            .where(F.col("n_variants") > 1)
            .select("canonical", "label", "n_examples", "n_variants"))
