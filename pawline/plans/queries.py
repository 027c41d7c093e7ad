"""Named queries over a folder of the project's tables.

Each function takes a session and the folder holding ``image_vectors``,
``feature_files``, ``photo_files`` and ``breed_groups`` (one Parquet table
each) and returns a DataFrame.  Training queries share one fitted suite per
session, folder and variant, the way a team shares one trained model run
between its reports.
"""

from __future__ import annotations

import datetime as _dt
import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawline import config
from pawline.functions.hashing import split_bucket
from pawline.operators import profile as prof
from pawline.operators import splits as sp
from pawline.operators import tasks as tk
from pawline.plans.nested import NestedSuites
from pawline.plans.suite import ClassifierSuite
from pawline.session import input_version, job_dir, new_run_dir, ship_package
from pawline.sources import vector_store as vs

AS_OF = _dt.datetime(2026, 7, 1, tzinfo=_dt.timezone.utc)
PAIR = ("glen_harrier", "silver_terrier")
ONE = "silver_terrier"
PAIR_TASK = "glen_harrier_vs._silver_terrier"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_package(spark)
    if name == "image_vectors":
        return vs.read_vector_store(spark, f"{folder}/{name}.parquet")
    return spark.read.parquet(f"{folder}/{name}.parquet")


def examples(spark, folder) -> DataFrame:
    return vs.build_examples(table(spark, folder, "image_vectors"))


def with_split(ex: DataFrame, seed: int = config.SPLIT_SEED,
               train_percent: int = config.TRAIN_PERCENT) -> DataFrame:
    b = split_bucket("id", seed)
    return ex.withColumn("split", F.when(b < train_percent, F.lit("train")).otherwise(F.lit("test")))


def with_validation_split(ex: DataFrame, seed: int = config.SPLIT_SEED) -> DataFrame:
    b = split_bucket("id", seed)
    cut = config.TRAIN_PERCENT - config.VALIDATION_PERCENT
    return ex.withColumn("split", F.when(b < cut, F.lit("train"))
                         .when(b < config.TRAIN_PERCENT, F.lit("validation"))
                         .otherwise(F.lit("test")))


def written(rows: DataFrame, name: str, *parts: str) -> DataFrame:
    """``rows`` as the table ``name``, partitioned by ``parts``, in a new folder under the session's work folder."""
    path = f"{new_run_dir(rows.sparkSession, name)}/{name}"
    rows.write.partitionBy(*parts).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def suite_of(examples: DataFrame, **options) -> ClassifierSuite:
    """A suite over ``examples``, written once: a suite reads them for its counts, its
    training and every scoring, mostly without the features or for one split."""
    return ClassifierSuite(examples.sparkSession, written(examples, "examples", "split"), **options)


# --------------------------------------------------------------- shared fits
_FITS: dict = {}


def clear_fits() -> None:
    """Forget fitted suites (their broadcasts stay until the session ends)."""
    _FITS.clear()


def fitted(spark, folder, variant: str, build, tables=("image_vectors",)):
    """The suite, or suites, fitted by ``build`` from ``tables``; fitted anew once one of them changes."""
    key = (spark.sparkContext.applicationId, folder, variant,
           *(input_version(table(spark, folder, name)) for name in tables))
    if key not in _FITS:
        _FITS[key] = build().fit()
    return _FITS[key]


def standard_suite(spark, folder) -> ClassifierSuite:
    """Both task families over the store's examples, hash split 80/20."""
    return fitted(spark, folder, "standard",
                lambda: suite_of(with_split(examples(spark, folder))))


# ------------------------------------------------------------ vector store
def build_examples(spark, folder):
    return examples(spark, folder)


def quarantine_bad_vectors(spark, folder):
    return written(vs.quarantine_bad_vectors(table(spark, folder, "image_vectors")), "rejected_vectors")


def vectors_as_of(spark, folder):
    return vs.vectors_as_of(table(spark, folder, "image_vectors"), AS_OF)


def compact_vector_store(spark, folder):
    return written(vs.compact_vector_store(table(spark, folder, "image_vectors")), "image_vectors")


def vector_profile(spark, folder):
    return prof.vector_profile(examples(spark, folder))


def approx_norm_quantiles(spark, folder):
    return prof.approx_norm_quantiles(examples(spark, folder))


def approx_distinct_photos(spark, folder):
    return prof.approx_distinct_photos(table(spark, folder, "image_vectors"))


def label_variants(spark, folder):
    return prof.label_variants(examples(spark, folder))


# ------------------------------------------------------------------ splits
def train_test_split(spark, folder):
    return sp.train_test_split(examples(spark, folder))


def validation_split(spark, folder):
    return sp.validation_split(examples(spark, folder))


def split_first_n_per_class(spark, folder):
    return sp.split_first_n_per_class(examples(spark, folder)).select(
        "id", "label", "photo_number", "class_rank", "split")


def class_counts(spark, folder):
    return tk.class_counts(sp.train_test_split(examples(spark, folder)))


# ------------------------------------------------------------------- tasks
def _classes(spark, folder):
    return tk.distinct_classes(examples(spark, folder))


def distinct_classes(spark, folder):
    return _classes(spark, folder)


def one_vs_one_tasks(spark, folder):
    return tk.one_vs_one_tasks(_classes(spark, folder))


def one_vs_all_tasks(spark, folder):
    return tk.one_vs_all_tasks(_classes(spark, folder))


def _task_rows(spark, folder):
    split = sp.train_test_split(examples(spark, folder))
    classes = tk.distinct_classes(split)
    return split, classes, tk.all_tasks(classes)


def task_examples(spark, folder):
    split, classes, tasks = _task_rows(spark, folder)
    return tk.task_examples(split, tasks, classes)


def filter_class_pair(spark, folder):
    return tk.filter_class_pair(examples(spark, folder), *PAIR)


def relabel_one_vs_all(spark, folder):
    return tk.relabel_one_vs_all(examples(spark, folder), ONE)


def _side_counts(spark, folder):
    split, classes, tasks = _task_rows(spark, folder)
    return tk.task_split_counts(tasks, tk.class_split_counts(split))


def split_counts(spark, folder):
    return tk.split_counts(_side_counts(spark, folder))


def fit_label_index(spark, folder):
    return tk.fit_label_index(_side_counts(spark, folder)).select(
        "task", "task_label", "n_train", "label_index")


def apply_label_index(spark, folder):
    split, classes, tasks = _task_rows(spark, folder)
    side = tk.task_split_counts(tasks, tk.class_split_counts(split))
    return tk.apply_label_index(tk.task_examples(split, tasks, classes), tk.fit_label_index(side))


def to_labeled_points(spark, folder):
    split, classes, tasks = _task_rows(spark, folder)
    tasks = tasks.where(F.col("task") == PAIR_TASK)
    side = tk.task_split_counts(tasks, tk.class_split_counts(split))
    idx = tk.apply_label_index(tk.task_examples(split, tasks, classes), tk.fit_label_index(side))
    ex = examples(spark, folder).select("id", "features")
    return (idx.where(F.col("label_index").isNotNull()).join(ex, "id")
            .select("id", "split", "label_index", "features"))


# ---------------------------------------------------------------- training
def train_linear_svm(spark, folder):
    return standard_suite(spark, folder).models().select(
        "task", "model_number", "num_iter", "iterations_run", "weights")


def training_convergence(spark, folder):
    return standard_suite(spark, folder).convergence(1.0, 0.01)


def predict(spark, folder):
    return standard_suite(spark, folder).predictions()


def evaluate_models(spark, folder):
    return standard_suite(spark, folder).metrics()


def select_best_model(spark, folder):
    return standard_suite(spark, folder).best()


def grid_search(spark, folder):
    s = standard_suite(spark, folder)
    m = s.metrics().where(F.col("task") == PAIR_TASK)
    b = s.best().where(F.col("task") == PAIR_TASK).select(F.col("model_number").alias("_best"))
    return (m.crossJoin(b)
            .select("model_number", "num_iter", "step_size", "reg_param", "n_test", "n_correct",
                    "accuracy", "error_rate",
                    F.coalesce(F.col("model_number") == F.col("_best"), F.lit(False)).alias("best")))


def one_vs_one_suite(spark, folder):
    return standard_suite(spark, folder).suite_rows().where(F.col("kind") == "ovo")


def one_vs_all_suite(spark, folder):
    return standard_suite(spark, folder).suite_rows().where(F.col("kind") == "ova")


def best_classifiers(spark, folder):
    return standard_suite(spark, folder).suite_rows()


def report_json(rows: DataFrame) -> DataFrame:
    """One row, one column: the JSON object task -> {Accuracy, numIter,
    stepSize, regParam}.  Built by Spark's JSON writer from a map, so task
    names (which hold a '.') are member names, never paths."""
    value = F.struct(F.col("accuracy").alias("Accuracy"), F.col("num_iter").alias("numIter"),
                     F.col("step_size").alias("stepSize"), F.col("reg_param").alias("regParam"))
    entries = F.sort_array(F.collect_list(F.struct(F.col("task"), value.alias("v"))))
    return rows.agg(F.to_json(F.map_from_entries(entries), {"ignoreNullFields": "false"})
                    .alias("report"))


def write_best_report(spark, folder):
    from pawline.sources.writers import write_report
    report = report_json(best_classifiers(spark, folder))
    write_report(spark, report, f"{new_run_dir(spark, 'report')}/best_classifiers.json")
    return report


def best_models(spark, folder):
    return written(standard_suite(spark, folder).best_models(), "best_models")


def best_predictions(spark, folder):
    return standard_suite(spark, folder).best_predictions()


def misclassified_images(spark, folder):
    return best_predictions(spark, folder).where(~F.col("correct")).drop("correct")


def train_accuracy(spark, folder):
    return standard_suite(spark, folder).train_accuracy()


# -------------------------------------------------------------- multiclass
def _test_rows(spark, folder):
    return with_split(examples(spark, folder)).where(F.col("split") == "test")


def predict_multiclass_votes(spark, folder):
    s = standard_suite(spark, folder)
    out = s.classify(_test_rows(spark, folder), "votes")
    return out.select("id", "label", "predicted",
                      F.when(F.col("predicted").isNull(), F.lit(0))
                      .otherwise(F.col("value")).cast("int").alias("votes"))


def predict_multiclass_margin(spark, folder):
    s = standard_suite(spark, folder)
    out = s.classify(_test_rows(spark, folder), "margin")
    return out.select("id", "label", "predicted",
                      F.when(F.col("predicted").isNotNull(), F.col("value")).alias("score"))


def multiclass_confusion(spark, folder):
    votes = predict_multiclass_votes(spark, folder)
    pairs = votes.groupBy(F.col("label").alias("true_label"),
                          F.col("predicted").alias("predicted_label")).agg(
        F.count(F.lit(1)).alias("n"))
    per_true = votes.groupBy(F.col("label").alias("true_label")).agg(F.count(F.lit(1)).alias("_t"))
    return (pairs.join(F.broadcast(per_true), "true_label")
            .select("true_label", "predicted_label", "n", (F.col("n") / F.col("_t"))
                    .alias("share_of_true")))


# ------------------------------------------------------- documented variants
def split_first_n(spark, folder, n: int = 100) -> DataFrame:
    ex = examples(spark, folder)
    ranks = sp.split_first_n_per_class(ex, n).select("id", "class_rank")
    return ex.join(ranks, "id")


def learning_curve(spark, folder, train_sizes=(10, 25, 50, 100), test_from: int = 100):
    curve = fitted(spark, folder, f"curve-{train_sizes}-{test_from}", lambda: NestedSuites(
        spark, written(split_first_n(spark, folder, test_from), "ranked-examples"), train_sizes, test_from))
    return reduce(DataFrame.unionByName, (
        suite.suite_rows().select(F.lit(size).alias("train_size"), "task", "n_train", "n_test", "accuracy", "num_iter")
        for size, suite in curve.suites.items()))


def coarse_labels(spark, folder):
    ex = examples(spark, folder)
    groups = table(spark, folder, "breed_groups").select(F.col("breed").alias("label"), "species")
    return ex.join(F.broadcast(groups), "label", "left").select("id", "label", "species")


def cat_vs_dog_classifier(spark, folder):
    def build():
        ex = examples(spark, folder)
        groups = table(spark, folder, "breed_groups").select(F.col("breed").alias("label"),
                                                            "species")
        coarse = (ex.join(F.broadcast(groups), "label")
                  .select("id", F.col("species").alias("label"), "features"))
        return suite_of(with_split(coarse), kinds=("ovo",))
    s = fitted(spark, folder, "species", build, ("image_vectors", "breed_groups"))
    m = s.metrics()
    b = s.best().select("task", F.col("model_number").alias("_best"))
    sides = s.sides_df.select("task", (F.col("n_train_a") + F.col("n_train_b")).alias("n_train"))
    return (m.join(sides, "task").join(b, "task", "left")
            .select("model_number", "num_iter", "n_train", "n_test", "accuracy", "error_rate",
                    F.coalesce(F.col("model_number") == F.col("_best"), F.lit(False))
                    .alias("best")))


def grid_search_with_validation(spark, folder):
    def build():
        return suite_of(with_validation_split(examples(spark, folder)))
    s = fitted(spark, folder, "validation", build)
    val = s.evaluate("validation")
    best = s.best(val)
    test = s.evaluate("test").select("task", "model_number", F.col("accuracy").alias("test_accuracy"))
    return (best.join(test, ["task", "model_number"], "left")
            .select("task", "model_number", "num_iter",
                    F.col("accuracy").alias("validation_accuracy"), "test_accuracy"))


def write_feature_files(spark, folder):
    from pawline.sources.file_writer import write_files
    from pawline.sources.writers import feature_file_rows
    return write_files(feature_file_rows(examples(spark, folder)), new_run_dir(spark, "vector-files"))


def merge_files_into_store(spark, folder):
    from pawline.sources.writers import merge_candidates, merge_into_table
    merged = merge_candidates(table(spark, folder, "image_vectors"),
                              table(spark, folder, "feature_files"))
    return merge_into_table(spark, merged, f"{new_run_dir(spark, 'merge')}/store")


def report_dict(df: DataFrame) -> dict:
    return json.loads(df.collect()[0]["report"])
