"""Intermediate tables on storage that every executor and the driver share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pawline.session import new_run_dir, scoped_conf

#: Rows that one Arrow batch may hold when whole texts go to Python workers.
TEXT_ROWS = 500


def stored(df: DataFrame, label: str, **settings) -> DataFrame:
    """Write `df` once to the cluster's checkpoint folder and read it back.

    The result no longer depends on executors that computed it, and what is
    read several times is computed once. `settings` hold for the write only,
    with `__` for the dots of their names.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    with scoped_conf(spark, **settings):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_texts(df: DataFrame, label: str) -> DataFrame:
    """`stored` for a step that sends whole texts to Python workers."""
    return stored(df, label, spark__sql__execution__arrow__maxRecordsPerBatch=TEXT_ROWS)
