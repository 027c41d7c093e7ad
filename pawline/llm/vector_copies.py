"""Near copies among vectors, by Euclidean p-stable hashing.

Vectors of length one are close where their cosine is high. A hash projects them on a
random normal direction, shifts the value and cuts it into steps; vectors that
agree in several hashes share a bucket, in one of several tables. Vectors that share
a bucket are then compared by their exact cosine. A pair counts in the first
table where it meets, so links are counted without listing pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawline.llm.components import connected_components
from pawline.llm.storage import stored
from pawline.session import ship_package

#: Vectors of a bucket that are compared at once; a larger bucket is dealt out in pairs of blocks.
BLOCK = 2048
#: Rows of a block whose cosines lie in memory at once.
ROWS = 256


def _same_step(distance: float, step: float) -> float:
    """The chance that one hash puts two vectors at a distance into the same step."""
    r = step / distance
    return math.erf(r / math.sqrt(2)) - math.sqrt(2 / math.pi) / r * (1 - math.exp(-r * r / 2))


@dataclass(frozen=True)
class HashTables:
    """`tables` tables of buckets, each of `hashes` hashes with steps of length `step`."""

    tables: int
    hashes: int
    step: float = 2.0
    seed: int = 42

    @classmethod
    def for_vectors(cls, n: int, cosine: float, found: float = 0.99, strangers: int = 1000) -> HashTables:
        """As many hashes as leave about `strangers` of n vectors at right angles in a
        bucket, and as many tables as find a pair at `cosine` with chance `found`."""
        apart, near = (_same_step(math.sqrt(2 - 2 * c), cls.step) for c in (0.0, min(cosine, 1 - 1e-9)))
        hashes = max(1, math.ceil(math.log(max(n, 1) / strangers) / -math.log(apart)))
        return cls(max(1, math.ceil(math.log(1 - found) / math.log(1 - near ** hashes))), hashes)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table, as 32-bit numbers."""
        chance = np.random.default_rng(self.seed)
        n = self.tables * self.hashes
        shifts, mix = chance.random(n), chance.integers(1, 1 << 62, n, dtype=np.int64) | 1
        directions = chance.standard_normal((vectors.shape[1], n)) / self.step
        steps = np.floor(vectors @ directions + shifts).astype(np.int64)
        mixed = (steps * mix).reshape(len(vectors), self.tables, self.hashes).sum(axis=2)
        return (mixed >> 32).astype(np.int32)


def _units(column: pa.Array) -> np.ndarray:
    """Vectors of one size as rows of length one, in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # no square leaves the range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _runs(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of each stretch of equal rows."""
    starts = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]).any(axis=1)))) if len(keys) else []
    return zip(starts, np.append(starts[1:], len(keys))) if len(keys) else iter(())


def _linked(units: np.ndarray, met: np.ndarray, own: np.ndarray, across: bool, cosine: float) -> np.ndarray:
    """Which vectors of a bucket this task links: near, of the blocks it compares, and not met before."""
    near = np.empty((len(units), len(units)), bool)
    for at in range(0, len(units), ROWS):
        near[at:at + ROWS] = units[at:at + ROWS] @ units.T >= cosine
    near |= near.T  # both directions count, or neither
    np.fill_diagonal(near, False)
    if across:
        near &= own[:, None] != own[None, :]
    if met.shape[1]:
        for i in np.flatnonzero(near.any(axis=1)):
            j = np.flatnonzero(near[i])
            near[i, j[(met[j] == met[i]).any(axis=1)]] = False
    return near


def _forest(near: np.ndarray) -> tuple[list[int], list[int]]:
    """Links that connect all that `near` connects, one for each vector joined."""
    left = near.any(axis=1)
    a, b = [], []
    while left.any():
        todo = [int(np.argmax(left))]
        left[todo[0]] = False
        while todo:
            at = todo.pop()
            new = np.flatnonzero(near[at] & left)
            left[new] = False
            a += [at] * len(new)
            b += new.tolist()
            todo += new.tolist()
    return a, b


def _links(vectors: DataFrame, tables: HashTables, cosine: float) -> DataFrame:
    """(u, v, n) for (id, copies, size, vector): links u to v that connect all near vectors,
    and rows without v that tell to how many others, copies included, u is linked."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                keys = tables.keys(_units(rows.column("vector")))
                arrays = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * tables.tables, pa.int32()),
                                                  pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays([*rows.columns, arrays], [*rows.schema.names, "buckets"])

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    keyed = stored(vectors.mapInArrow(hashed, f"{kept}, buckets array<int>"), "hashed-vectors")
    bucket = ["size", "side", "bucket"]
    counts = (keyed.select("size", F.posexplode("buckets").alias("side", "bucket"))
              .groupBy(bucket).agg(F.count("*").alias("n")).where("n > 1")
              .select(*bucket, F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    large = stored(counts.where("blocks > 1"), "large-buckets")
    rows = (keyed.select("*", F.posexplode("buckets").alias("side", "bucket")).join(large, bucket, "left")
            .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
            .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
            .select(*bucket, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own",
                    "id", "copies", "vector", F.expr("slice(buckets, 1, side)").alias("met")))
    keys = [*bucket, "low", "high"]

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch]).combine_chunks()
            last = rows.num_rows
            groups = list(_runs(np.stack([rows.column(k).to_numpy() for k in keys], axis=1)))
            if groups:
                last = int(groups[-1][0])  # the last bucket may go on in the next batch
            yield from (links(rows.slice(a, b - a)) for a, b in groups[:-1] if b - a > 1)
            rest = rows.slice(last)
        if rest is not None and rest.num_rows > 1:
            yield links(rest)

    def links(rows: pa.Table) -> pa.RecordBatch:
        batch = rows.combine_chunks().to_batches()[0]
        ids, copies, own = (batch.column(c).to_numpy() for c in ("id", "copies", "own"))
        met = batch.column("met").flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
        across = batch.column("low")[0].as_py() != batch.column("high")[0].as_py()
        near = _linked(_units(batch.column("vector")), met, own, across, cosine)
        some = np.flatnonzero(near.any(axis=1))
        near = near[np.ix_(some, some)]
        ids, n = ids[some], near @ copies[some]
        a, b = _forest(near)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate((ids, ids[a]))) if len(some) else pa.array([], pa.int64()),
             pa.array([None] * len(ids) + ids[b].tolist(), pa.int64()),
             pa.array(n.tolist() + [0] * len(a), pa.int64())], ["u", "v", "n"])

    return stored(rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compared, "u long, v long, n long"),
                  "vector-links")


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.9,
                 tables: HashTables | None = None) -> DataFrame:
    """One row per vector with its links to vectors at a cosine of at least `cosine`.

    Returns the id, `n_links` (other vectors linked directly), `component_id`
    (the smallest id that links lead to, its own included) and `kept`, whether that is
    the row's own id. Equal vectors are hashed once. Vectors that are null,
    zero, or hold a null, NaN or infinite value link with nothing, and neither do
    vectors of different sizes. Every pair reported is near; by the default tables
    a near pair is missed with a chance of at most one in a hundred. Ids are whole
    numbers; rows that share one share their links and component, and rows without
    one link with nothing. An empty table gives an empty result.
    """
    ship_package(vectors.sparkSession)
    fine = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(fine & F.exists(vector_col, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.when(usable & F.col(id_col).isNotNull(), F.col(vector_col)).alias("vector"))
    whole = rows.where("vector IS NOT NULL")
    distinct = stored(whole.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
                      .select("id", "copies", F.size("vector").alias("size"), "vector"), "distinct-vectors")
    if tables is None:
        tables = HashTables.for_vectors(distinct.count(), cosine)
    links = _links(distinct, tables, cosine)
    counted = links.where("v IS NULL").groupBy(F.col("u").alias("id")).agg(F.sum("n").alias("n"))
    roots = connected_components(links.where("v IS NOT NULL").select("u", "v")).select(F.col("node").alias("id"), "root")
    known = stored(distinct.join(counted, "id", "left").join(roots, "id", "left").select(
        "vector", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
        F.coalesce("root", "id").alias("component_id")), "vector-groups")
    return rows.join(known, "vector", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.col("id") == F.coalesce("component_id", "id")).alias("kept"))
