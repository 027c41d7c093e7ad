"""Exact deduplication against an index of live text digests.

The index keeps digests in buckets, one folder each, with the document that
represents each digest. Every bucket has a cuckoo filter in a table of its own.
A batch asks the filters first: what no filter knows is new and is appended
without reading anything that is stored. Only buckets with a hit are read, to
verify it, and written anew. Texts can be withdrawn again. A full filter is made
anew, larger, from the stored digests, and buckets split as the index grows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pawline.llm.cuckoo import CuckooFilter
from pawline.llm.storage import stored
from pawline.session import new_run_dir, path_exists, ship_package

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Digests that a bucket holds on average when it is laid out, which bounds a task's memory.
BUCKET_ROWS = 200_000
#: Parts into which the copies of one text are summed up before they meet.
COPY_PARTS = 16


def text_digest(text: Column | str) -> Column:
    """SHA-256, as lower-case hex, of a text without its white space; null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256)


def summaries(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Copies summed up: at most COPY_PARTS rows for each digest, however many copies it has.

    `docs` has the id, `digest` and `chars`. The longest text represents its
    copies, then the smallest id.
    """
    best = F.min(F.struct((-F.col("chars")).alias("less"), F.col(id_col).isNull().alias("no_id"),
                          F.col(id_col).alias("id")))
    return (docs.groupBy("digest", F.pmod(F.xxhash64(id_col), F.lit(COPY_PARTS)).alias("part"))
            .agg(F.count("*").alias("copies"), best.alias("best"))
            .select(F.unhex("digest").alias("digest"), "copies", "best.less", F.col("best.id").alias("keep_id")))


def _merged(rows: DataFrame) -> DataFrame:
    """One row for each digest: all its copies, and the best of their representatives."""
    best = F.min(F.struct("less", F.col("keep_id").isNull().alias("no_id"), "keep_id"))
    return (rows.groupBy("bucket", "digest").agg(F.sum("copies").alias("copies"), best.alias("best"))
            .select("bucket", "digest", "copies", "best.less", "best.keep_id"))


@dataclass
class DigestIndex:
    """Live digests in `buckets` folders under `path`, and a filter for each.

    A withdrawn digest stays, with no copies, until its bucket is next written.
    `buckets_read` is the number of buckets that the latest change had to read.
    """

    spark: SparkSession
    path: str
    id_type: str
    buckets: int
    buckets_read: int = 0

    @staticmethod
    def empty(spark: SparkSession, id_type: str, expected_rows: int) -> "DigestIndex":
        ship_package(spark)
        return DigestIndex(spark, new_run_dir(spark, "digest-index"), id_type,
                           max(1, math.ceil(expected_rows / BUCKET_ROWS)))

    def _read(self, table: str, schema: str) -> DataFrame:
        path = f"{self.path}/{table}"
        found = self.spark.read.schema(schema)
        return found.parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def _write(self, rows: DataFrame, table: str, mode: str) -> None:
        """Add to the buckets of `rows`, or replace these buckets and no others."""
        (rows.repartition("bucket").write.partitionBy("bucket").mode(mode)
         .option("partitionOverwriteMode", "dynamic").parquet(f"{self.path}/{table}"))

    def _digests(self) -> DataFrame:
        return self._read("digests", f"digest binary, copies long, less int, keep_id {self.id_type}, bucket int")

    def _filters(self) -> DataFrame:
        return self._read("filters", "filter binary, bucket int")

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(self.buckets)).cast("int"))

    def _live(self, batch: DataFrame) -> tuple[list[int], DataFrame]:
        """The buckets whose filters know a digest of `batch`, and those of its digests that are live there."""
        hits = stored(batch.select("bucket", "digest").groupBy("bucket").cogroup(self._filters().groupBy("bucket"))
                      .applyInArrow(_known, "bucket int, digest binary"), "digest-hits")
        read = [r.bucket for r in hits.select("bucket").distinct().collect()]
        self.buckets_read = len(read)
        there = self._digests().where(F.col("bucket").isin(read) & (F.col("copies") > 0))
        return read, stored(hits.join(there, ["bucket", "digest"], "left_semi"), "digests-verified")

    def _change_filters(self, changes: DataFrame) -> None:
        """Bring filters up to date with `changes` (bucket, digest, added) of the stored digests."""
        changed = stored(changes.groupBy("bucket").cogroup(self._filters().groupBy("bucket"))
                         .applyInArrow(_change_filter, "bucket int, filter binary"), "digest-filters")
        full = [r.bucket for r in changed.where("filter IS NULL").select("bucket").collect()]
        keys = self._digests().where(F.col("bucket").isin(full) & (F.col("copies") > 0)).select("bucket", "digest")
        remade = keys.groupBy("bucket").applyInArrow(_filter_of, "bucket int, filter binary")
        self._write(changed.where("filter IS NOT NULL").unionByName(remade), "filters", "overwrite")

    def insert(self, summed: DataFrame) -> "DigestIndex":
        """The index after documents were added, given as `summaries`."""
        batch = stored(_merged(self._placed(summed)), "digest-batch")
        read, live = self._live(batch)
        met = F.col("bucket").isin(read)
        if read:
            old = self._digests().where(met & (F.col("copies") > 0))
            self._write(stored(_merged(old.unionByName(batch.where(met))), "digests-met"), "digests", "overwrite")
        self._write(batch.where(~met), "digests", "append")
        new = batch.join(live, ["bucket", "digest"], "left_anti")
        self._change_filters(new.select("bucket", "digest", F.lit(True).alias("added")))
        return self._split()

    def delete(self, digests: DataFrame) -> "DigestIndex":
        """The index after texts were withdrawn, with all their copies; `digests`
        has one column `digest`, as hex. Digests that are not live are ignored."""
        batch = stored(self._placed(digests.select(F.unhex("digest").alias("digest")).distinct()), "digest-batch")
        read, live = self._live(batch)
        gone = live.withColumn("gone", F.lit(True))
        left = (self._digests().where(F.col("bucket").isin(read)).join(gone, ["bucket", "digest"], "left")
                .withColumn("copies", F.when(F.col("gone"), 0).otherwise(F.col("copies"))).drop("gone"))
        self._write(stored(left, "digests-left"), "digests", "overwrite")
        self._change_filters(live.withColumn("added", F.lit(False)))
        return self

    def _split(self) -> "DigestIndex":
        """The index itself, or one with more buckets once they hold twice what they should."""
        rows = self._digests().where("copies > 0")
        n = rows.count()
        if n <= 2 * BUCKET_ROWS * self.buckets:
            return self
        larger = DigestIndex.empty(self.spark, self.id_type, n)
        larger.buckets_read = self.buckets_read
        larger._write(larger._placed(rows), "digests", "append")
        larger._change_filters(larger._digests().select("bucket", "digest", F.lit(True).alias("added")))
        return larger

    def groups(self) -> DataFrame:
        """One row per live text: digest, keep_id, group_size."""
        return (self._digests().where("copies > 0")
                .select(F.lower(F.hex("digest")).alias("digest"), "keep_id", F.col("copies").alias("group_size")))


def _known(asked: pa.Table, filters: pa.Table) -> pa.Table:
    """The digests asked for that the bucket's filter may hold."""
    if not asked.num_rows or not filters.num_rows:
        return asked.slice(0, 0)
    table = CuckooFilter.from_bytes(filters["filter"][0].as_py())
    return asked.filter(pa.array([table.contains(d) for d in asked["digest"].to_pylist()], pa.bool_()))


def _filter_row(bucket: int, data: bytes | None) -> pa.Table:
    return pa.table({"bucket": pa.array([bucket], pa.int32()), "filter": pa.array([data], pa.binary())})


def _change_filter(changes: pa.Table, filters: pa.Table) -> pa.Table:
    """The bucket's filter after its changes; null if it has none yet or is full."""
    if not changes.num_rows:
        return _filter_row(0, None).slice(0, 0)
    bucket = changes["bucket"][0].as_py()
    if not filters.num_rows:
        return _filter_row(bucket, None)
    table = CuckooFilter.from_bytes(filters["filter"][0].as_py())
    for digest, added in zip(changes["digest"].to_pylist(), changes["added"].to_pylist()):
        if not added:
            table.delete(digest)
        elif not table.insert(digest):
            return _filter_row(bucket, None)
    return _filter_row(bucket, table.to_bytes())


def _filter_of(keys: pa.Table) -> pa.Table:
    """A filter with room for all of the bucket's digests."""
    return _filter_row(keys["bucket"][0].as_py(), CuckooFilter.of(keys["digest"].to_pylist()).to_bytes())


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document with the one that stays of all whose texts are equal but for white space.

    Returns one row per row of `docs`: the id, keep_id, group_size, kept and
    text_sha256. The longest text stays, then the smallest id; a row without an
    id stays only if no equally long copy has one. A null text is an empty one.
    Rows that repeat id and text are all marked alike; `drop_exact_copies` keeps
    one of them. An empty table gives an empty result.
    """
    digested = stored(docs.select(F.col(id_col), text_digest(text_col).alias("digest"),
                                  F.coalesce(F.length(text_col), F.lit(0)).alias("chars")), "digests")
    empty = DigestIndex.empty(docs.sparkSession, docs.schema[id_col].dataType.simpleString(), digested.count())
    index = empty.insert(summaries(digested, id_col))
    return (digested.join(index.groups(), "digest")
            .select(id_col, "keep_id", "group_size", F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.col("digest").alias("text_sha256")))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with one row for each text, chosen as in `exact_groups`; all columns stay."""
    def key(digest):
        return F.concat_ws(":", digest, F.col(id_col).cast("string"))

    name = "_row_key" + "_" * max(map(len, docs.columns))  # longer than any column's name
    found = exact_groups(docs, id_col, text_col).where("kept")
    stay = found.select(key(F.col("text_sha256")).alias(name)).distinct()
    return (docs.withColumn(name, key(text_digest(text_col))).join(stay, name, "left_semi")
            .dropDuplicates([name]).drop(name))
