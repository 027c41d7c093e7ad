"""Batched training of many linear hinge-loss classifiers.

The method is full-batch subgradient descent with L2 regularisation, no
intercept and zero start (the behaviour of MLlib's ``SVMWithSGD`` with its
defaults).  For n training rows x with signs s = 2·label_index − 1:

    g  = −(1/n) Σ s·x      over the rows with s·(w·x) < 1
    η  = step_size / √t
    w  = (1 − η·reg_param)·w − η·g

and a run stops after step t ≥ 2 once ‖Δw‖ < tol·max(‖w‖, 1).

Every (task, step_size, reg_param) is one *run*.  Runs advance together, as
many as fit in ``RUN_BYTES`` of weights, and their weights never pass through
the driver: each pass sends them by a shuffle to the partitions of training
blocks whose rows take part, which return partial gradients, and a second
shuffle brings these together by run and makes the new weights.  Blocks are
clustered by class, so a partition takes part in few of the one-against-one runs.

A pass takes as many steps as it can without asking for the rows again.  The
gradient only changes when a row's margin crosses 1, and changes slowly.  So the
partitions look where the last gradient would take the weights, send the few rows
that cross first on that way, and how far the weights may stray from it until any
other row can cross.  Within that distance the steps are exact; a pass takes at
least one.  Each pass is a Spark job that ends with a table: weights of runs that go on,
and finished weights for each iteration count of the grid.  Runs that converge
take no part in later passes.  A few such sets of runs are trained at once.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawline import config
from pawline.operators import linear_kernels as K
from pawline.session import new_run_dir, path_exists, remove_tree, scoped_conf

# A block holds about this many bytes of float64 features.
BLOCK_BYTES = 4 << 20
# A partition of blocks holds about this many bytes of features, before they are compressed.
PARTITION_BYTES = 128 << 20
# Bytes of weights that are trained together.
RUN_BYTES = 32 << 20
# Bytes of weights that are broadcast together to score rows.
SCORING_BYTES = 64 << 20
# Such sets of runs trained at once: while one sums, others use the cores.
SETS_AT_ONCE = 4
# Runs whose gradients one group sums.
RUNS_PER_PART = 4
# Rows near the margin that one pass sends: in all, and for one run.  Each partition sends at least one for each run.
NEAR_ROWS, NEAR_ROWS_PER_RUN = 1 << 16, 1 << 11
# Arrow batches of blocks: a few blocks per batch keeps worker memory flat.
BLOCKS_PER_BATCH = 4
# A row with a count above 0 has the finished weights for that iteration count.
STATE_SCHEMA = ("run int, homes array<int>, quotas array<int>, count int, step int, stop int, weights binary, "
                "direction binary")


@dataclass
class RunPlan:
    """Numeric description of the runs to train.

    ``group_runs`` maps a row group (class code) to the runs its rows take
    part in and the sign they carry there.
    """
    step: np.ndarray
    reg: np.ndarray
    n_train: np.ndarray
    group_runs: dict[int, tuple[np.ndarray, np.ndarray]]
    # Runs 0..n_dense-1 take every row; dense_signs[code, run] is the sign
    # of a group's rows there (0: no part).  Their entries are not in
    # group_runs.
    n_dense: int = 0
    dense_signs: np.ndarray | None = None

    @property
    def n_runs(self) -> int:
        return len(self.step)


@dataclass
class TrainResult:
    snapshots: dict[int, np.ndarray]
    iterations_run: dict[int, np.ndarray]
    stop_iteration: np.ndarray


def rows_per_block(width: int) -> int:
    return max(1, BLOCK_BYTES // (8 * width))


def pack(rows: DataFrame, width: int, n_rows: int) -> DataFrame:
    """(id, grp, features) rows to dense blocks, partition by partition, with
    the partition's number as ``home``: as many as the volume of the ``n_rows``
    rows calls for, since each one sends gradients of its own in every step.

    Rows are clustered by group: a block mostly holds one group, so kernels
    gather its weights once, and a partition holds few.  Ranges are cut by a
    hash of the id too, so a large group is spread over many partitions.
    """
    size = max(n_rows, 1) * 8 * width
    cores = rows.sparkSession.sparkContext.defaultParallelism
    parts = max(-(-size // PARTITION_BYTES), min(cores, -(-size // BLOCK_BYTES)))
    salt = F.xxhash64("id")
    return rows.select("id", "grp", "features").repartitionByRange(parts, "grp", salt).sortWithinPartitions(
        "grp").mapInArrow(
        K.pack_blocks(width, rows_per_block(width)), K.BLOCK_SCHEMA).withColumn("home", F.spark_partition_id())


class PersistedBlocks:
    """Training blocks written to the shared work folder, read back and
    cached.  Lineage is cut at the written table, so a lost executor
    recomputes its cached blocks from storage, not from the source scan."""

    def __init__(self, spark: SparkSession, rows: DataFrame, width: int, path: str, n_rows: int):
        self.spark, self.path, self.width = spark, path, width
        pack(rows, width, n_rows).write.mode("overwrite").parquet(path)
        written = spark.read.parquet(path)
        self.groups = [tuple(r) for r in written.select("home", F.explode("grps")).distinct().collect()]
        self.parts = 1 + max((home for home, _ in self.groups), default=0)
        # Adaptive plans may deal cached rows anew; these must stay where the weights are sent.
        with scoped_conf(spark, **{"spark.sql.adaptive.enabled": "false"}):
            self.df = (written.select("home", "n", "codes", "fmt", "indptr", "indices", "x")
                       .repartitionById(self.parts, "home").sortWithinPartitions("home")
                       .persist(StorageLevel.MEMORY_AND_DISK))

    def homes(self, plan: RunPlan, runs: range) -> dict[int, list[int]]:
        """Each of ``runs`` with the partitions whose rows take part in it."""
        found = {run: set() for run in runs}
        for home, group in self.groups:
            members = plan.group_runs[group][0].tolist() if group in plan.group_runs else []
            for run in [*np.flatnonzero(plan.dense_signs[group]).tolist(), *members] if plan.n_dense else members:
                if run in found:
                    found[run].add(home)
        # A run without rows still has to be somewhere.
        return {run: sorted(at) or [0] for run, at in found.items()}

    def release(self) -> None:
        self.df.unpersist()
        remove_tree(self.spark, self.path)


def _pass(blocks: PersistedBlocks, state: DataFrame, bc, near_rows: int, counts: list[int], tol: float) -> DataFrame:
    """The runs of ``state`` after the steps that one pass over their rows allows."""
    evenly = F.ceil(F.lit(near_rows) / F.size("homes"))
    sent = (state.select("*", evenly.alias("share"), F.posexplode("homes").alias("place", "home"))
            .select("home", "run", "step", "place", F.coalesce(F.get("quotas", "place"), "share").cast("int").alias("quota"),
                    "weights", "direction")
            .repartitionById(blocks.parts, "home"))
    partial = blocks.df.groupBy("home").cogroup(sent.groupBy("home")).applyInArrow(
        K.partial_gradients(bc, blocks.width, RUNS_PER_PART),
        "part int, run int, step int, place int, weights binary, direction binary, gradient binary, free binary, "
        "due binary, margins binary, sides binary, near array<binary>")
    return partial.groupBy("part").applyInArrow(K.descend(bc, blocks.width, near_rows, counts, tol), STATE_SCHEMA)


def train(spark: SparkSession, blocks: PersistedBlocks, plan: RunPlan,
          num_iters=config.NUM_ITERS, width: int = config.WIDTH,
          tol: float = config.CONVERGENCE_TOL, state_dir: str | None = None) -> TrainResult:
    """Train every run of ``plan`` on ``blocks``; weights for each count in
    ``num_iters`` (a run that stopped earlier keeps its final weights).

    With ``state_dir`` the tables of weights stay there and a restarted call
    continues from the last one: converged runs are not trained again and the
    others resume where they were.
    """
    size = max(1, RUN_BYTES // (8 * width))
    sets = [range(first, min(first + size, plan.n_runs)) for first in range(0, plan.n_runs, size)]
    folder = state_dir or new_run_dir(spark, "weights")
    # Every pass has the same plan, so there is nothing to adapt.
    try:
        with scoped_conf(spark, **{"spark.sql.execution.arrow.maxRecordsPerBatch": PARTITION_BYTES // BLOCK_BYTES,
                                   "spark.sql.execution.arrow.pyspark.enabled": "true",
                                   "spark.sql.shuffle.partitions": min(
                                       spark.sparkContext.defaultParallelism, -(-plan.n_runs // RUNS_PER_PART)),
                                   # Every pass shuffles weights anew; what a job leaves would fill the disks.
                                   "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
                                   "spark.sql.adaptive.enabled": "false"}), ThreadPoolExecutor(SETS_AT_ONCE) as pool:
            done = list(pool.map(lambda runs: _train_runs(
                spark, blocks, plan, runs, num_iters, tol, f"{folder}/runs-{runs[0]}-{runs[-1]}"), sets))
    finally:
        if state_dir is None:
            remove_tree(spark, folder)
    return TrainResult({ni: np.concatenate([d.snapshots[ni] for d in done]) for ni in done[0].snapshots},
                       {ni: np.concatenate([d.iterations_run[ni] for d in done]) for ni in done[0].iterations_run},
                       np.concatenate([d.stop_iteration for d in done]))


def _train_runs(spark, blocks: PersistedBlocks, plan: RunPlan, runs: range, num_iters, tol: float,
                folder: str) -> TrainResult:
    """`train` for consecutive runs of the plan."""
    wanted = sorted(set(int(x) for x in num_iters))
    homes = blocks.homes(plan, runs)
    bc = spark.sparkContext.broadcast((plan, homes))
    state = spark.createDataFrame([(run, at, None, 0, 0, 0, None, None) for run, at in homes.items()],
                                  STATE_SCHEMA).withColumn("weights", F.lit(bytes(8 * blocks.width)))
    written, active = [], len(runs)
    try:
        while active:
            near_rows = min(NEAR_ROWS_PER_RUN, -(-NEAR_ROWS // active))
            written.append(f"{folder}/pass-{len(written) + 1}")
            if not path_exists(spark, f"{written[-1]}/_SUCCESS"):
                _pass(blocks, state, bc, near_rows, wanted, tol).write.mode("overwrite").parquet(written[-1])
            state = spark.read.schema(STATE_SCHEMA).parquet(written[-1]).where("count = 0")
            active = state.count()
    finally:
        bc.destroy()
    finished, snapshots, iters = spark.read.schema(STATE_SCHEMA).parquet(*written), {}, {}
    for ni in wanted:
        rows = finished.where(F.col("count") == ni).select("run", "step", "stop", "weights").toArrow().sort_by("run")
        snapshots[ni] = np.stack([np.frombuffer(w.as_buffer(), np.float64) for w in rows.column("weights")])
        iters[ni] = rows.column("step").to_numpy().astype(np.int64)
    return TrainResult(snapshots, iters, rows.column("stop").to_numpy().astype(np.int64))


def _slot_sets(weights: np.ndarray, gmap: dict, width: int):
    """(first slot, weights, group map) of sets of models, each small enough to broadcast."""
    size = max(1, SCORING_BYTES // (8 * width))
    for first in range(0, max(1, len(weights)), size):
        within = {g: (slots >= first) & (slots < first + size) for g, (slots, _) in gmap.items()}
        yield first, weights[first:first + size], {
            g: (gmap[g][0][keep] - first, gmap[g][1][keep]) for g, keep in within.items() if keep.any()}


def count_pass(spark: SparkSession, rows_or_blocks: DataFrame, weights: np.ndarray,
               gmap: dict, width: int = config.WIDTH,
               batch_rows: int = BLOCKS_PER_BATCH) -> np.ndarray:
    """(slots, 3) int64: rows scored, rows correct, margin violations."""
    out = np.zeros((weights.shape[0], 3), dtype=np.int64)
    cols = [c for c in ("n", "codes", "x", "id", "grp", "features") if c in rows_or_blocks.columns]
    for first, *models in _slot_sets(weights, gmap, width):
        bc = spark.sparkContext.broadcast(tuple(models))
        try:
            counts = (rows_or_blocks.select(*cols).mapInArrow(
                K.count_kernel(bc, width), "slot int, n long, n_correct long, n_violations long")
                .groupBy("slot").agg(F.sum("n").alias("n"), F.sum("n_correct").alias("n_correct"),
                                     F.sum("n_violations").alias("n_violations")))
            with scoped_conf(spark, **{"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
                rows = counts.collect()
        finally:
            bc.destroy()
        for r in rows:
            out[first + r["slot"]] = (r["n"], r["n_correct"], r["n_violations"])
    return out


_LIVE_BROADCASTS: dict[str, list] = {}


def margins(spark: SparkSession, rows: DataFrame, weights: np.ndarray, gmap: dict,
            key: str, width: int = config.WIDTH) -> DataFrame:
    """Lazy (slot, grp, id, margin) rows for every row and slot of its group.

    The weights travel as broadcasts of bounded size, each with a scan of ``rows``
    of its own. They stay alive under ``key`` until :func:`release_margins` is
    called, since the result is evaluated later.
    """
    release_margins(key)
    sent, parts = _LIVE_BROADCASTS.setdefault(key, []), []
    for first, *models in _slot_sets(weights, gmap, width):
        sent.append(spark.sparkContext.broadcast(tuple(models)))
        found = rows.select("id", "grp", "features").mapInArrow(
            K.margin_kernel(sent[-1], width), "slot int, grp int, id string, margin double")
        parts.append(found.withColumn("slot", F.col("slot") + first))
    return reduce(DataFrame.unionAll, parts)


def release_margins(key: str) -> None:
    for bc in _LIVE_BROADCASTS.pop(key, []):
        bc.unpersist()
