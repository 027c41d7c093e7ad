"""A Parquet table that is replaced whole, and never lost by a stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawline.session import newest_version, remove_tree


class VersionedTable:
    """A Parquet table upserted by key: the row with the greatest ``order``
    struct wins.  Versions are folders, and the newest complete one is the
    table: an earlier one stays until then, so a stop at any point loses nothing.
    Of the versions that one object writes, the last two stay."""

    def __init__(self, spark: SparkSession, path: str, key: list[str], order: list[str]):
        self.spark, self.path, self.key, self.order = spark, path, key, order
        self._written: list[int] = []

    def current(self) -> DataFrame | None:
        version = newest_version(self.spark, self.path)
        return None if version is None else self.spark.read.parquet(f"{self.path}/v{version}")

    def merge(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Upsert ``rows`` as version ``batch_id``, the next one by default; a
        batch that is already in the table is skipped."""
        version = newest_version(self.spark, self.path)
        if batch_id is None:
            batch_id = 0 if version is None else version + 1
        if version is not None and version >= batch_id:
            return
        cur = self.current()
        both = rows if cur is None else cur.unionByName(rows)
        others = [c for c in both.columns if c not in self.key]
        merged = (both.groupBy(*self.key)
                  .agg(F.max_by(F.struct(*others), F.struct(*self.order)).alias("_w"))
                  .select(*self.key, *[F.col(f"_w.{c}").alias(c) for c in others]))
        merged.write.mode("overwrite").parquet(f"{self.path}/v{batch_id}")
        self._written.append(batch_id)
        for old in self._written[:-2]:
            remove_tree(self.spark, f"{self.path}/v{old}")
        del self._written[:-2]
