"""Parameter grid, per-model metrics and selection of the best grid point."""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pawline import config


@dataclass(frozen=True)
class Grid:
    num_iters: tuple = config.NUM_ITERS
    step_sizes: tuple = config.STEP_SIZES
    reg_params: tuple = config.REG_PARAMS

    def points(self):
        """(model_number, num_iter, step_size, reg_param), numbered from 1
        with the last list varying fastest."""
        prod = itertools.product(self.num_iters, self.step_sizes, self.reg_params)
        return [(i + 1, int(n), float(s), float(r)) for i, (n, s, r) in enumerate(prod)]

    def combos(self):
        """Distinct (step_size, reg_param) pairs: one training run each."""
        return [(float(s), float(r)) for s, r in itertools.product(self.step_sizes, self.reg_params)]


def param_grid(spark: SparkSession, grid: Grid = Grid()) -> DataFrame:
    """model_number, num_iter, step_size, reg_param."""
    return spark.createDataFrame(grid.points(),
                                 "model_number int, num_iter int, step_size double, reg_param double")


def metrics_from_counts(counts: DataFrame) -> DataFrame:
    """Add errors, accuracy and error_rate to (task, model_number, grid
    columns, n_test, n_correct); NULL accuracy when there are no test rows."""
    return counts.select(
        "task", "model_number", "num_iter", "step_size", "reg_param", "n_test", "n_correct",
        (F.col("n_test") - F.col("n_correct")).alias("errors"),
        F.try_divide(F.col("n_correct"), F.col("n_test")).alias("accuracy"),
        F.try_divide(F.col("n_test") - F.col("n_correct"), F.col("n_test")).alias("error_rate"))


def select_best_model(metrics: DataFrame) -> DataFrame:
    """One row per task: the grid point with the most correct test rows,
    the earliest point winning ties (so all-zero accuracy picks point 1).
    Tasks without any accuracy keep only n_test."""
    w = Window.partitionBy("task").orderBy(F.col("accuracy").desc_nulls_last(),
                                           F.col("model_number").asc())
    first = metrics.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")
    has = F.col("accuracy").isNotNull()
    cols = ["model_number", "num_iter", "step_size", "reg_param", "n_correct", "errors",
            "accuracy", "error_rate"]
    return first.select("task", *[F.when(has, F.col(c)).alias(c) for c in cols[:4]], "n_test",
                        *[F.when(has, F.col(c)).alias(c) for c in cols[4:]])
