"""Classifiers for training sets that hold one another, trained together.

A run's rows are named by row groups. Here a group is a class and the smallest
training set that takes the row, so that the runs of a larger set take part in
the groups of all smaller ones too. Every pass over the examples then serves the
runs of all sets.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawline import config
from pawline.operators import svm
from pawline.operators.selection import Grid
from pawline.plans.suite import ClassifierSuite
from pawline.session import new_run_dir, single_threaded_workers


class NestedSuites:
    """One fitted :class:`ClassifierSuite` for each of ``sizes``, in ``suites``.

    ``ranked`` has id, label, class_rank and features. The suite of a size trains on
    the rows up to this rank; all suites are tested on the rows beyond ``test_from``.
    """

    def __init__(self, spark: SparkSession, ranked: DataFrame, sizes: tuple[int, ...], test_from: int,
                 grid: Grid = Grid(), width: int = config.WIDTH):
        if max(sizes) > test_from:
            raise ValueError("training rows would be tested on")
        self.spark, self.ranked, self.sizes, self.width = spark, ranked, sorted(set(sizes)), width
        self.suites = {}
        for size in self.sizes:
            split = (F.when(F.col("class_rank") <= size, "train")
                     .when(F.col("class_rank") > test_from, "test").otherwise("unused"))
            self.suites[size] = ClassifierSuite(
                spark, ranked.select("id", "label", split.alias("split"), "features"), grid, width)

    def _group(self, code, level):
        return code * len(self.sizes) + level

    def _joint_plan(self) -> tuple[svm.RunPlan, list[np.ndarray]]:
        """All suites' runs as one plan, and where each suite's runs are in it."""
        plans = [suite.plan for suite in self.suites.values()]
        n_dense, n_runs = sum(p.n_dense for p in plans), sum(p.n_runs for p in plans)
        places, dense, other = [], 0, n_dense
        for p in plans:
            rest = p.n_runs - p.n_dense
            places.append(np.concatenate([np.arange(dense, dense + p.n_dense), np.arange(other, other + rest)]))
            dense, other = dense + p.n_dense, other + rest
        signs = np.zeros((len(plans[0].dense_signs) * len(plans), n_dense))
        members = defaultdict(list)
        for i, (p, at) in enumerate(zip(plans, places)):
            for level in range(i + 1):
                signs[level::len(plans), at[:p.n_dense]] = p.dense_signs
                for code, (runs, side) in p.group_runs.items():
                    members[self._group(code, level)].append((at[runs], side))
        step, reg, n_train = np.zeros((3, n_runs))
        for p, at in zip(plans, places):
            step[at], reg[at], n_train[at] = p.step, p.reg, p.n_train
        groups = {g: tuple(map(np.concatenate, zip(*parts))) for g, parts in members.items()}
        return svm.RunPlan(step, reg, n_train, groups, n_dense, signs), places

    def fit(self) -> "NestedSuites":
        single_threaded_workers(self.spark)
        for suite in self.suites.values():
            suite.make_plan()
        plan, places = self._joint_plan()
        if not plan.n_runs:
            for suite in self.suites.values():
                suite.fit()
            return self
        largest = self.suites[self.sizes[-1]]
        level = sum((F.col("class_rank") > size).cast("int") for size in self.sizes)
        rows = (self.ranked.where(F.col("class_rank") <= self.sizes[-1]).join(F.broadcast(largest.classes_df), "label")
                .select("id", self._group(F.col("code"), level).alias("grp"), "features"))
        blocks = svm.PersistedBlocks(self.spark, rows, self.width, f"{new_run_dir(self.spark, 'nested')}/train_blocks",
                                     largest.n_fit)
        try:
            result = svm.train(self.spark, blocks, plan, largest.iter_list, self.width)
        finally:
            blocks.release()
        for suite, at in zip(self.suites.values(), places):
            suite.result = svm.TrainResult({n: w[at] for n, w in result.snapshots.items()},
                                           {n: i[at] for n, i in result.iterations_run.items()},
                                           result.stop_iteration[at])
        return self
