"""The classifier suite: every binary task of a labelled example table,
trained over a parameter grid, scored, and reduced to the best model per task.

Input is one DataFrame ``(id, label, split, features)``.  Per-class counts
(one row per class) are the only rows that reach the driver before training;
from them the driver builds the task list, the label index of each task and
the numeric run plan.  Training and scoring are Spark jobs over the example
rows (see :mod:`pawline.operators.svm`).  The results are small DataFrames
built from the per-model counts, plus lazily evaluated per-row outputs.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawline import config
from pawline.operators import linear_kernels as K
from pawline.operators import svm
from pawline.operators import tasks as tk
from pawline.operators.selection import Grid, metrics_from_counts, select_best_model
from pawline.session import new_run_dir, scoped_conf, single_threaded_workers

REST = config.REST_LABEL

SIDES_SCHEMA = T.StructType([
    T.StructField("task", T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("class_a", T.StringType()), T.StructField("class_b", T.StringType()),
    T.StructField("label_b", T.StringType()),
    T.StructField("n_train_a", T.LongType()), T.StructField("n_train_b", T.LongType()),
    T.StructField("n_test_a", T.LongType()), T.StructField("n_test_b", T.LongType()),
    T.StructField("n_val_a", T.LongType()), T.StructField("n_val_b", T.LongType()),
    T.StructField("label_0", T.StringType()), T.StructField("label_1", T.StringType()),
    T.StructField("trainable", T.BooleanType()),
])

_SPLIT_SIDES = {"train": ("n_train_a", "n_train_b"), "test": ("n_test_a", "n_test_b"),
                "validation": ("n_val_a", "n_val_b")}


@dataclass
class _Task:
    idx: int
    task: str
    kind: str
    class_a: str
    class_b: str | None
    label_0: str | None
    label_1: str | None
    trainable: bool
    counts: dict


class ClassifierSuite:
    """Train and evaluate every task of ``examples`` over ``grid``.

    ``kinds`` picks the task families ('ovo', 'ova'); ``fit_split`` names the
    rows used for the label index and training.  Call :meth:`fit` once, then
    read the result DataFrames.
    """

    def __init__(self, spark: SparkSession, examples: DataFrame, grid: Grid = Grid(),
                 width: int = config.WIDTH, kinds=("ovo", "ova"), fit_split: str = "train",
                 run_dir: str | None = None, resumable: bool = False):
        self.spark, self.examples, self.grid, self.width = spark, examples, grid, width
        self.kinds, self.fit_split = tuple(kinds), fit_split
        self.run_dir = run_dir or new_run_dir(spark, "suite")
        self.resumable = resumable
        self.key = uuid.uuid4().hex
        self._models_path = None
        self.result = None
        self._sent = {}  # weights for `classify`, sent once for each mode

    # ------------------------------------------------------------------ plan
    def make_plan(self) -> None:
        """Derive the tasks and the runs to train from per-class counts."""
        spark = self.spark
        split = self.examples.select("id", "label", "split")
        labels = [r["label"] for r in tk.distinct_classes(split).orderBy("class_rank").collect()]
        self.labels = labels
        self.code_of = {lab: i for i, lab in enumerate(labels)}
        self.classes_df = spark.createDataFrame(list(zip(labels, range(len(labels)))),
                                                "label string, code int")
        tasks = tk.all_tasks(self.classes_df.select("label"))
        tasks = tasks.where(F.col("kind").isin(*self.kinds))
        counts = tk.class_split_counts(split)
        side = tk.task_split_counts(tasks, counts)
        if self.fit_split != "train":
            fa, fb = _SPLIT_SIDES[self.fit_split]
            side = side.withColumn("n_train_a", F.col(fa)).withColumn("n_train_b", F.col(fb))
        self.n_fit = counts.agg(F.sum(f"n_{self.fit_split}")).first()[0] or 0
        rows = tk.label_sides(side).select(*SIDES_SCHEMA.names).orderBy("task").collect()
        self.tasks = [_Task(i, r["task"], r["kind"], r["class_a"], r["class_b"], r["label_0"],
                            r["label_1"], bool(r["trainable"]), r.asDict())
                      for i, r in enumerate(rows)]
        self.sides_df = spark.createDataFrame([tuple(r) for r in rows], SIDES_SCHEMA)

        combos = self.grid.combos()
        self.points = self.grid.points()
        self.iter_list = sorted(set(int(n) for n in self.grid.num_iters))
        step, reg, n_train, run_task = [], [], [], []
        members: dict[int, list] = {}
        dense_cols: list[np.ndarray] = []
        self.run_of = {}
        self.task_groups = []  # (task_idx, code, task_label, label_index)
        for t in self.tasks:
            if t.trainable:
                for code, tl in self._members(t):
                    self.task_groups.append((t.idx, code, tl, 1.0 if tl == t.label_1 else 0.0))
        # Runs that take every row (one-against-all) come first, so they form
        # one dense block of the weight matrix; the others are per group.
        order = sorted((t for t in self.tasks if t.trainable), key=lambda t: (t.kind != "ova", t.idx))
        n_codes = len(labels)
        for t in order:
            for ci, (s, g) in enumerate(combos):
                r = len(step)
                self.run_of[(t.idx, ci)] = r
                step.append(s)
                reg.append(g)
                n_train.append(t.counts["n_train_a"] + t.counts["n_train_b"])
                run_task.append(t.idx)
                if t.kind == "ova":
                    col = np.zeros(n_codes)
                    for code, tl in self._members(t):
                        col[code] = 1.0 if tl == t.label_1 else -1.0
                    dense_cols.append(col)
                else:
                    for code, tl in self._members(t):
                        members.setdefault(code, []).append((r, 1.0 if tl == t.label_1 else -1.0))
        group_runs = {c: (np.array([m[0] for m in v], dtype=np.int64),
                          np.array([m[1] for m in v], dtype=np.float64))
                      for c, v in members.items()}
        dense_signs = (np.stack(dense_cols, axis=1) if dense_cols
                       else np.zeros((n_codes, 0)))
        self.plan = svm.RunPlan(np.array(step, dtype=np.float64), np.array(reg, dtype=np.float64),
                                np.array(n_train, dtype=np.float64), group_runs,
                                len(dense_cols), dense_signs)
        self.run_task = np.array(run_task, dtype=np.int64)
        self.combo_index = {c: i for i, c in enumerate(combos)}

    def _members(self, t: _Task):
        if t.kind == "ovo":
            return [(self.code_of[t.class_a], t.class_a), (self.code_of[t.class_b], t.class_b)]
        return [(c, t.class_a if lab == t.class_a else REST) for lab, c in self.code_of.items()]

    def rows(self, split_name: str | None) -> DataFrame:
        """(id, grp, features) rows of one split, grp = class code."""
        ex = self.examples
        if split_name is not None:
            ex = ex.where(F.col("split") == split_name)
        return (ex.join(F.broadcast(self.classes_df), "label")
                .select("id", F.col("code").alias("grp"), "features"))

    # ----------------------------------------------------------------- train
    def fit(self) -> "ClassifierSuite":
        single_threaded_workers(self.spark)
        self.make_plan()
        if self.plan.n_runs:
            blocks = svm.PersistedBlocks(self.spark, self.rows(self.fit_split), self.width,
                                         f"{self.run_dir}/train_blocks", self.n_fit)
            try:
                state = f"{self.run_dir}/train_state" if self.resumable else None
                self.result = svm.train(self.spark, blocks, self.plan, self.iter_list, self.width,
                                        state_dir=state)
            finally:
                blocks.release()
        else:
            self.result = svm.TrainResult({n: np.zeros((0, self.width)) for n in self.iter_list},
                                          {n: np.zeros(0, dtype=np.int64) for n in self.iter_list},
                                          np.zeros(0, dtype=np.int64))
        return self

    # ----------------------------------------------------------------- slots
    def _point_slots(self):
        """All (task, model_number) models as slots: weights, slot keys."""
        keys, mats = [], []
        for (tidx, ci), r in sorted(self.run_of.items(), key=lambda kv: kv[1]):
            for (mn, ni, s, g) in self.points:
                if self.combo_index[(s, g)] != ci:
                    continue
                keys.append((tidx, mn, ni, r))
                mats.append(self.result.snapshots[ni][r])
        w = np.vstack(mats) if mats else np.zeros((0, self.width))
        return keys, w

    def _gmap(self, slot_task: list[int]) -> dict:
        """Group map for slots owned by the given task indexes."""
        by_task: dict[int, list[int]] = {}
        for s, t in enumerate(slot_task):
            by_task.setdefault(t, []).append(s)
        members: dict[int, list] = {}
        for tidx, code, tl, li in self.task_groups:
            for s in by_task.get(tidx, ()):
                members.setdefault(code, []).append((s, 1.0 if li == 1.0 else -1.0))
        return {c: (np.array([m[0] for m in v], dtype=np.int64),
                    np.array([m[1] for m in v], dtype=np.float64)) for c, v in members.items()}

    # --------------------------------------------------------------- metrics
    def evaluate(self, split_name: str = "test") -> DataFrame:
        """evaluate_models rows for the rows of ``split_name``."""
        keys, w = self._point_slots()
        counts = np.zeros((0, 3), dtype=np.int64)
        if keys:
            gmap = self._gmap([k[0] for k in keys])
            counts = svm.count_pass(self.spark, self.rows(split_name), w, gmap, self.width,
                                    batch_rows=svm.rows_per_block(self.width))
        got = {(k[0], k[1]): int(counts[i, 1]) for i, k in enumerate(keys)}
        sa, sb = _SPLIT_SIDES[split_name]
        out = []
        for t in self.tasks:
            n_test = int(t.counts[sa] + t.counts[sb])
            for (mn, ni, s, g) in self.points:
                nc = got.get((t.idx, mn)) if t.trainable else None
                out.append((t.task, mn, ni, s, g, n_test, nc))
        df = self.spark.createDataFrame(out, "task string, model_number int, num_iter int, "
                                             "step_size double, reg_param double, n_test bigint, "
                                             "n_correct bigint")
        return metrics_from_counts(df)

    def metrics(self) -> DataFrame:
        if not hasattr(self, "_metrics"):
            self._metrics = self.evaluate("test")
        return self._metrics

    def best(self, metrics: DataFrame | None = None) -> DataFrame:
        return select_best_model(metrics if metrics is not None else self.metrics())

    def suite_rows(self, best: DataFrame | None = None) -> DataFrame:
        """task, kind, n_train, n_test, accuracy, num_iter, step_size, reg_param."""
        b = best if best is not None else self.best()
        sides = self.sides_df.select("task", "kind",
                                     (F.col("n_train_a") + F.col("n_train_b")).alias("n_train"))
        return (sides.join(b, "task", "left")
                .select("task", "kind", "n_train", "n_test", "accuracy", "num_iter",
                        "step_size", "reg_param"))

    # ---------------------------------------------------------------- models
    def models(self) -> DataFrame:
        """train_linear_svm rows: task, model_number, num_iter, iterations_run,
        weights; also step_size and reg_param.  Written once to the run
        folder and read back, so later queries do not rebuild them."""
        if self._models_path is None:
            keys, w = self._point_slots()
            path = f"{self.run_dir}/models"
            chunk = max(1, (64 << 20) // (8 * self.width))
            schema = ("task string, model_number int, num_iter int, step_size double, "
                      "reg_param double, iterations_run int, weights array<double>")
            if not keys:
                self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
            for start in range(0, len(keys), chunk):
                part = keys[start:start + chunk]
                pdf = pd.DataFrame({
                    "task": [self.tasks[k[0]].task for k in part],
                    "model_number": np.array([k[1] for k in part], dtype=np.int32),
                    "num_iter": np.array([k[2] for k in part], dtype=np.int32),
                    "step_size": [self.points[k[1] - 1][2] for k in part],
                    "reg_param": [self.points[k[1] - 1][3] for k in part],
                    "iterations_run": np.array([self.result.iterations_run[k[2]][k[3]]
                                                for k in part], dtype=np.int32),
                    "weights": list(w[start:start + chunk]),
                })
                with scoped_conf(self.spark, **{"spark.sql.execution.arrow.pyspark.enabled": "true"}):
                    frame = self.spark.createDataFrame(pdf, schema)
                frame.write.mode("overwrite" if start == 0 else "append").parquet(path)
            self._models_path = path
        return self.spark.read.parquet(self._models_path)

    def best_models(self, best: DataFrame | None = None) -> DataFrame:
        """task, model_number, num_iter, iterations_run, label_0, label_1, weights."""
        b = (best if best is not None else self.best()).where(F.col("model_number").isNotNull())
        m = self.models().select("task", "model_number", "iterations_run", "weights")
        labels = self.sides_df.select("task", "label_0", "label_1")
        return (b.select("task", "model_number", "num_iter")
                .join(m, ["task", "model_number"])
                .join(F.broadcast(labels), "task")
                .select("task", "model_number", "num_iter", "iterations_run", "label_0",
                        "label_1", "weights"))

    def _best_slots(self, best: DataFrame | None = None):
        b = (best if best is not None else self.best()).where(F.col("model_number").isNotNull())
        chosen = {r["task"]: int(r["model_number"]) for r in b.select("task", "model_number").collect()}
        keys, w = self._point_slots()
        pick = [i for i, k in enumerate(keys) if chosen.get(self.tasks[k[0]].task) == k[1]]
        return [keys[i] for i in pick], (w[pick] if pick else np.zeros((0, self.width)))

    # ----------------------------------------------------------- per-row views
    def _slot_table(self, keys) -> DataFrame:
        rows = [(i, self.tasks[k[0]].task, k[0], k[1]) for i, k in enumerate(keys)]
        return self.spark.createDataFrame(rows, "slot int, task string, task_idx int, model_number int")

    def _group_table(self) -> DataFrame:
        rows = [(t, c, tl, li) for (t, c, tl, li) in self.task_groups]
        return self.spark.createDataFrame(rows, "task_idx int, grp int, task_label string, "
                                                "label_index double")

    def predictions(self, split_name: str = "test") -> DataFrame:
        """predict rows: task, model_number, id, margin, label_index,
        label_index_predicted for every test row and grid point."""
        keys, w = self._point_slots()
        gmap = self._gmap([k[0] for k in keys])
        m = svm.margins(self.spark, self.rows(split_name), w, gmap, f"{self.key}-points",
                        self.width)
        return (m.join(F.broadcast(self._slot_table(keys)), "slot")
                .join(F.broadcast(self._group_table()), ["task_idx", "grp"])
                .select("task", "model_number", "id", "margin", "label_index",
                        F.when(F.col("margin") > 0, F.lit(1.0)).otherwise(F.lit(0.0))
                        .alias("label_index_predicted")))

    def best_predictions(self, best: DataFrame | None = None, split_name: str = "test") -> DataFrame:
        """task, id, true_label, predicted_label, margin, correct."""
        keys, w = self._best_slots(best)
        gmap = self._gmap([k[0] for k in keys])
        m = svm.margins(self.spark, self.rows(split_name), w, gmap, f"{self.key}-best",
                        self.width)
        labels = self.sides_df.select("task", "label_0", "label_1")
        pred = F.when(F.col("margin") > 0, F.col("label_1")).otherwise(F.col("label_0"))
        return (m.join(F.broadcast(self._slot_table(keys)), "slot")
                .join(F.broadcast(self._group_table()), ["task_idx", "grp"])
                .join(F.broadcast(labels), "task")
                .select("task", "id", F.col("task_label").alias("true_label"),
                        pred.alias("predicted_label"), "margin",
                        (pred == F.col("task_label")).alias("correct")))

    def train_accuracy(self, best: DataFrame | None = None) -> DataFrame:
        """task, n_train, n_correct, train_accuracy, test_accuracy, gap."""
        b = best if best is not None else self.best()
        keys, w = self._best_slots(b)
        counts = np.zeros((0, 3), dtype=np.int64)
        if keys:
            counts = svm.count_pass(self.spark, self.rows(self.fit_split), w,
                                    self._gmap([k[0] for k in keys]), self.width,
                                    batch_rows=svm.rows_per_block(self.width))
        rows = [(self.tasks[k[0]].task, int(counts[i, 0]), int(counts[i, 1]))
                for i, k in enumerate(keys)]
        df = self.spark.createDataFrame(rows, "task string, n_train bigint, n_correct bigint")
        acc = F.try_divide(F.col("n_correct"), F.col("n_train"))
        return (df.join(b.select("task", F.col("accuracy").alias("test_accuracy")), "task")
                .select("task", "n_train", "n_correct", acc.alias("train_accuracy"),
                        "test_accuracy", (acc - F.col("test_accuracy")).alias("gap")))

    def convergence(self, step_size: float = 1.0, reg_param: float = 0.01) -> DataFrame:
        """task, n_train, stop_iteration, iterations_run, weight_norm,
        n_margin_violations for the runs of one (step_size, reg_param)."""
        ci = self.combo_index.get((float(step_size), float(reg_param)))
        last = self.iter_list[-1]
        runs = [(t, r) for (t, c), r in sorted(self.run_of.items(), key=lambda kv: kv[1]) if c == ci]
        w = (np.vstack([self.result.snapshots[last][r] for _, r in runs]) if runs
             else np.zeros((0, self.width)))
        counts = np.zeros((0, 3), dtype=np.int64)
        if runs:
            counts = svm.count_pass(self.spark, self.rows(self.fit_split), w,
                                    self._gmap([t for t, _ in runs]), self.width,
                                    batch_rows=svm.rows_per_block(self.width))
        out = []
        for i, (tidx, r) in enumerate(runs):
            t = self.tasks[tidx]
            stop = int(self.result.stop_iteration[r])
            out.append((t.task, int(t.counts["n_train_a"] + t.counts["n_train_b"]),
                        stop if 0 < stop <= last else None,
                        int(self.result.iterations_run[last][r]),
                        float(np.linalg.norm(w[i])), int(counts[i, 2])))
        return self.spark.createDataFrame(out, "task string, n_train bigint, stop_iteration int, "
                                               "iterations_run int, weight_norm double, "
                                               "n_margin_violations bigint")

    # ------------------------------------------------------------ multiclass
    def multiclass_weights(self, mode: str, best: DataFrame | None = None):
        """(W, first, second, n_classes) for voting ('votes', one-against-one
        models) or highest margin ('margin', one-against-all models)."""
        keys, w = self._best_slots(best)
        kind = "ovo" if mode == "votes" else "ova"
        sel = [(i, self.tasks[k[0]]) for i, k in enumerate(keys) if self.tasks[k[0]].kind == kind]
        if mode == "votes":
            first = np.array([self.code_of[t.label_1] for _, t in sel], dtype=np.int64)
            second = np.array([self.code_of[t.label_0] for _, t in sel], dtype=np.int64)
            mats = [w[i] for i, _ in sel]
        else:
            sel.sort(key=lambda it: self.code_of[it[1].class_a])
            first = np.array([self.code_of[t.class_a] for _, t in sel], dtype=np.int64)
            second = np.array([1.0 if t.label_1 == t.class_a else -1.0 for _, t in sel])
            mats = [w[i] for i, _ in sel]
        wm = np.vstack(mats) if mats else np.zeros((0, self.width))
        return wm, first, second, len(self.labels)

    def classify(self, rows: DataFrame, mode: str, best: DataFrame | None = None) -> DataFrame:
        """Lazy (id, label, predicted, value) for (id, label, features) rows."""
        if best is None and mode not in self._sent:
            self._sent[mode] = self.spark.sparkContext.broadcast(self.multiclass_weights(mode))
        bc = (self._sent[mode] if best is None else
              self.spark.sparkContext.broadcast(self.multiclass_weights(mode, best)))
        out = rows.select("id", "label", "features").mapInArrow(
            K.multiclass_kernel(bc, self.width, mode),
            "id string, label string, pred int, value double")
        names = self.classes_df.select(F.col("code").alias("pred"), F.col("label").alias("predicted"))
        return out.join(F.broadcast(names), "pred", "left").drop("pred")
