"""Reproducible splits of examples into train, validation and test."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pawline import config
from pawline.functions.hashing import split_bucket
from pawline.functions.names import base_name, photo_number


def train_test_split(examples: DataFrame, seed: int = config.SPLIT_SEED,
                     train_percent: int = config.TRAIN_PERCENT) -> DataFrame:
    """id, label, split: 'train' when the id's hash bucket is below
    ``train_percent``, else 'test'.  One split serves every task."""
    b = split_bucket("id", seed)
    return examples.select("id", "label",
                           F.when(b < train_percent, F.lit("train")).otherwise(F.lit("test"))
                           .alias("split"))


def validation_split(examples: DataFrame, seed: int = config.SPLIT_SEED,
                     train_percent: int = config.TRAIN_PERCENT - config.VALIDATION_PERCENT,
                     validation_percent: int = config.VALIDATION_PERCENT) -> DataFrame:
    """Three-way split on the same hash: train, validation, test.  The test
    rows are exactly those of :func:`train_test_split` with the same seed."""
    b = split_bucket("id", seed)
    return examples.select(
        "id", "label",
        F.when(b < train_percent, F.lit("train"))
        .when(b < train_percent + validation_percent, F.lit("validation"))
        .otherwise(F.lit("test")).alias("split"))


def rank_within(df: DataFrame, group: str, order: list) -> DataFrame:
    """Add ``class_rank``: 1-based position of each row within its group in
    ``order``, without gathering a group into one task.

    A global sort range-partitions the rows, so a group holding a large share
    of all rows spans many partitions.  Rows get their partition and position
    from ``monotonically_increasing_id``; the rank is the row's position in
    its partition plus the counts of the group in earlier partitions, taken
    from a table of one row per partition and group.  The sorted rows are
    checkpointed so both uses see the same layout.
    """
    ordered = (df.orderBy(F.col(group), *order)
               .withColumn("_m", F.monotonically_increasing_id()).checkpoint())
    ordered = (ordered.withColumn("_p", F.shiftright("_m", 33))
               .withColumn("_i", F.col("_m").bitwiseAND((1 << 33) - 1)))
    counts = ordered.groupBy("_p", group).agg(F.count(F.lit(1)).alias("_c"),
                                              F.min("_i").alias("_i0"))
    w = Window.partitionBy(group).orderBy("_p")
    offsets = counts.withColumn("_off", F.sum("_c").over(w) - F.col("_c")).drop("_c")
    return (ordered.join(F.broadcast(offsets), ["_p", group])
            .withColumn("class_rank", (F.col("_off") + F.col("_i") - F.col("_i0") + 1)
                        .cast("bigint"))
            .drop("_m", "_p", "_i", "_i0", "_off"))


def split_first_n_per_class(examples: DataFrame, n: int = 100) -> DataFrame:
    """The documented split: within each class, photos ordered by their
    running number (NULLs last, then id) train up to rank ``n``; later ones
    test."""
    numbered = examples.select("id", "label", photo_number(base_name("id")).alias("photo_number"))
    ranked = rank_within(numbered, "label", [F.col("photo_number").asc_nulls_last(),
                                             F.col("id")])
    return ranked.withColumn("split", F.when(F.col("class_rank") <= n, F.lit("train"))
                             .otherwise(F.lit("test")))
