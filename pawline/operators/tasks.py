"""Binary tasks over the class list, and their per-task label indexes.

A one-against-one task ``a_vs._b`` uses the examples of classes a and b; a
one-against-all task ``a_vs._All`` uses every example, the other classes
renamed 'All'.  Everything per task is derived from per-class counts (one
row per class and split), so no step copies the examples once per task
except the queries that list task membership row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pawline import config

REST = config.REST_LABEL


def distinct_classes(examples: DataFrame) -> DataFrame:
    """label, class_rank: distinct labels in code-point order, ranked from 1.

    Spark compares strings by their UTF-8 bytes, which is code-point order.
    The ranking window sees one row per class only.
    """
    labels = examples.select("label").distinct()
    return labels.withColumn("class_rank",
                             F.row_number().over(Window.orderBy("label")).cast("int"))


def one_vs_one_tasks(classes: DataFrame) -> DataFrame:
    """Every unordered pair a < b once: task, kind, class_a, class_b."""
    a = classes.select(F.col("label").alias("class_a"))
    b = classes.select(F.col("label").alias("class_b"))
    pairs = a.join(F.broadcast(b), F.col("class_a") < F.col("class_b"))
    return pairs.select(F.concat("class_a", F.lit("_vs._"), "class_b").alias("task"),
                        F.lit("ovo").alias("kind"), "class_a", "class_b")


def one_vs_all_tasks(classes: DataFrame) -> DataFrame:
    """One task per class against the rest: task, kind, class_a, class_b NULL."""
    return classes.select(F.concat("label", F.lit(f"_vs._{REST}")).alias("task"),
                          F.lit("ova").alias("kind"), F.col("label").alias("class_a"),
                          F.lit(None).cast("string").alias("class_b"))


def all_tasks(classes: DataFrame) -> DataFrame:
    return one_vs_one_tasks(classes).unionByName(one_vs_all_tasks(classes))


def task_membership(tasks: DataFrame, classes: DataFrame) -> DataFrame:
    """task, label, task_label: which class takes part in which task under
    which name.  About 2·K² rows for K classes, so it is broadcast."""
    ovo = tasks.where(F.col("kind") == "ovo")
    side_a = ovo.select("task", F.col("class_a").alias("label"), F.col("class_a").alias("task_label"))
    side_b = ovo.select("task", F.col("class_b").alias("label"), F.col("class_b").alias("task_label"))
    ova = (tasks.where(F.col("kind") == "ova")
           .crossJoin(F.broadcast(classes.select("label")))
           .select("task", "label",
                   F.when(F.col("label") == F.col("class_a"), F.col("label"))
                   .otherwise(F.lit(REST)).alias("task_label")))
    return side_a.unionByName(side_b).unionByName(ova)


def task_examples(split: DataFrame, tasks: DataFrame, classes: DataFrame) -> DataFrame:
    """task, id, task_label, split: one row per example and task it is in."""
    members = task_membership(tasks, classes)
    return (split.join(F.broadcast(members), "label")
            .select("task", "id", "task_label", "split"))


def filter_class_pair(examples: DataFrame, a: str, b: str) -> DataFrame:
    """The examples of classes a and b (exact string equality)."""
    return examples.where(F.col("label").isin(a, b)).select("id", "label", "features")


def relabel_one_vs_all(examples: DataFrame, a: str) -> DataFrame:
    """Every example, with every class but ``a`` renamed to the rest label."""
    return examples.select("id", "label",
                           F.when(F.col("label") == a, F.col("label")).otherwise(F.lit(REST))
                           .alias("task_label"))


def class_split_counts(split: DataFrame) -> DataFrame:
    """label, n_examples, n_train, n_test, n_validation: one row per class."""
    return split.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_examples"),
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"),
        F.count_if(F.col("split") == "validation").alias("n_validation"))


def class_counts(split: DataFrame) -> DataFrame:
    """label, n_examples, n_train, n_test, share of all examples."""
    counts = class_split_counts(split)
    w = Window.partitionBy()
    return counts.select("label", "n_examples", "n_train", "n_test",
                         (F.col("n_examples") / F.sum("n_examples").over(w)).alias("share"))


def task_split_counts(tasks: DataFrame, counts: DataFrame) -> DataFrame:
    """Per task: rows of each side in each split, from the per-class counts.

    Columns: task, kind, class_a, class_b, label_b (class_b or 'All'),
    n_train_a, n_train_b, n_test_a, n_test_b, n_val_a, n_val_b.
    """
    c = counts.select("label", "n_train", "n_test", "n_validation")
    totals = c.agg(F.sum("n_train").alias("t_train"), F.sum("n_test").alias("t_test"),
                   F.sum("n_validation").alias("t_val"))
    ca = c.select(F.col("label").alias("class_a"), F.col("n_train").alias("n_train_a"),
                  F.col("n_test").alias("n_test_a"), F.col("n_validation").alias("n_val_a"))
    cb = c.select(F.col("label").alias("class_b"), F.col("n_train").alias("tb"),
                  F.col("n_test").alias("sb"), F.col("n_validation").alias("vb"))
    df = (tasks.join(F.broadcast(ca), "class_a", "left")
          .join(F.broadcast(cb), "class_b", "left")
          .crossJoin(F.broadcast(totals)))
    ova = F.col("kind") == "ova"

    def other(side_ovo, total, side_a):
        return F.coalesce(F.when(ova, F.col(total) - F.col(side_a)).otherwise(F.col(side_ovo)),
                          F.lit(0)).cast("bigint")

    return df.select(
        "task", "kind", "class_a", "class_b",
        F.coalesce("class_b", F.lit(REST)).alias("label_b"),
        F.coalesce("n_train_a", F.lit(0)).cast("bigint").alias("n_train_a"),
        other("tb", "t_train", "n_train_a").alias("n_train_b"),
        F.coalesce("n_test_a", F.lit(0)).cast("bigint").alias("n_test_a"),
        other("sb", "t_test", "n_test_a").alias("n_test_b"),
        F.coalesce("n_val_a", F.lit(0)).cast("bigint").alias("n_val_a"),
        other("vb", "t_val", "n_val_a").alias("n_val_b"))


def split_counts(side_counts: DataFrame) -> DataFrame:
    """task, n_train, n_test, n_train_a, n_train_b, trainable."""
    return side_counts.select(
        "task", (F.col("n_train_a") + F.col("n_train_b")).alias("n_train"),
        (F.col("n_test_a") + F.col("n_test_b")).alias("n_test"),
        "n_train_a", "n_train_b",
        ((F.col("n_train_a") > 0) & (F.col("n_train_b") > 0)).alias("trainable"))


def fit_label_index(side_counts: DataFrame) -> DataFrame:
    """task, task_label, n_train, label_index.

    The label with more training rows gets 0.0, the other 1.0; on equal
    counts the smaller label in code-point order gets 0.0.  Labels without
    training rows get no row.
    """
    a = side_counts.select("task", F.col("class_a").alias("task_label"),
                           F.col("n_train_a").alias("n_train"))
    b = side_counts.select("task", F.col("label_b").alias("task_label"),
                           F.col("n_train_b").alias("n_train"))
    sides = a.unionByName(b).where(F.col("n_train") > 0)
    w = Window.partitionBy("task").orderBy(F.desc("n_train"), "task_label")
    return sides.withColumn("label_index", (F.row_number().over(w) - 1).cast("double"))


def label_sides(side_counts: DataFrame) -> DataFrame:
    """Per task: label_0 and label_1 (NULL when the task has fewer than two
    labels with training rows) and trainable."""
    idx = fit_label_index(side_counts)
    pivot = idx.groupBy("task").agg(
        F.max(F.when(F.col("label_index") == 0.0, F.col("task_label"))).alias("label_0"),
        F.max(F.when(F.col("label_index") == 1.0, F.col("task_label"))).alias("label_1"))
    return (side_counts.join(pivot, "task", "left")
            .withColumn("trainable", (F.col("n_train_a") > 0) & (F.col("n_train_b") > 0)))


def apply_label_index(task_rows: DataFrame, label_index: DataFrame) -> DataFrame:
    """task, id, split, label_index (NULL for a label without training rows)."""
    li = label_index.select("task", "task_label", "label_index")
    return (task_rows.join(F.broadcast(li), ["task", "task_label"], "left")
            .select("task", "id", "split", "label_index"))
