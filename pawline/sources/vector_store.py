"""The Parquet vector store: one row per extraction of one photo.

Rows are appended by extraction runs, so a photo can appear several times:
exact repeats, later re-extractions and rows that landed late.  These
functions derive the current examples, the quarantine of bad extractions,
the store as of a past instant, and its compacted form.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawline import config
from pawline.functions.names import label_from_path, reject_reserved
from pawline.functions.vectors import as_doubles, is_valid_vector, vector_problem

STORE_SCHEMA = T.StructType([
    T.StructField("image_path", T.StringType()),
    T.StructField("extracted_at", T.TimestampType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("features", T.ArrayType(T.FloatType())),
])


def read_vector_store(spark: SparkSession, path: str) -> DataFrame:
    """Read the store with its declared schema (no inference)."""
    return spark.read.schema(STORE_SCHEMA).parquet(path)


def latest_valid(store: DataFrame, width: int = config.WIDTH) -> DataFrame:
    """One row per image_path: its valid extraction with the greatest
    extracted_at.  Invalid rows never win; repeats collapse.

    A single hash aggregate on image_path: ``max_by`` is combined map-side,
    so only one candidate per photo and partition is shuffled.
    """
    valid = store.where(is_valid_vector("features", width))
    return (valid.groupBy("image_path")
            .agg(F.max_by(F.struct("extracted_at", "written_at", "features"),
                          "extracted_at").alias("w"))
            .select("image_path", "w.extracted_at", "w.written_at", "w.features"))


def build_examples(store: DataFrame, width: int = config.WIDTH,
                   suffix_len: int = config.PHOTO_SUFFIX_LEN) -> DataFrame:
    """Labelled examples: id, label, extracted_at, features (doubles).

    Photos whose label is empty are left out; a label equal to the reserved
    rest label fails the query with an error naming the photo.
    """
    cur = latest_valid(store, width)
    label = label_from_path("image_path", suffix_len)
    return (cur.select(F.col("image_path").alias("id"),
                       reject_reserved(label, config.REST_LABEL, F.col("image_path")).alias("label"),
                       "extracted_at", as_doubles("features").alias("features"))
            .where(F.col("label") != ""))


def quarantine_bad_vectors(store: DataFrame, width: int = config.WIDTH) -> DataFrame:
    """Distinct invalid extractions with the first reason that applies, and
    whether a later valid extraction of the same photo exists."""
    tagged = store.select("image_path", "extracted_at",
                          vector_problem("features", width).alias("reason"),
                          F.size("features").alias("n_values"))
    bad = (tagged.where(F.col("reason").isNotNull())
           .groupBy("image_path", "extracted_at")
           .agg(F.first("reason").alias("reason"), F.first("n_values").alias("n_values")))
    bad = bad.withColumn("n_values", F.when(F.col("reason") == "null_vector", F.lit(None))
                         .otherwise(F.col("n_values")).cast("int"))
    last_good = (tagged.where(F.col("reason").isNull())
                 .groupBy("image_path").agg(F.max("extracted_at").alias("last_good")))
    return (bad.join(last_good, "image_path", "left")
            .select("image_path", "extracted_at", "reason", "n_values",
                    F.coalesce(F.col("last_good") > F.col("extracted_at"), F.lit(False))
                    .alias("superseded")))


def vectors_as_of(store: DataFrame, as_of: _dt.datetime, width: int = config.WIDTH) -> DataFrame:
    """The store as it stood at ``as_of``: among rows landed by then, the
    latest valid extraction per photo."""
    landed = store.where(F.col("written_at") <= F.lit(as_of))
    return (latest_valid(landed, width)
            .select("image_path", "extracted_at", "written_at",
                    as_doubles("features").alias("features")))


def compact_vector_store(store: DataFrame, width: int = config.WIDTH) -> DataFrame:
    """One current row per photo: the latest valid extraction, else the
    latest row.  Counts the photo's input rows and distinct extractions."""
    ranked = store.select(
        "image_path", "extracted_at", "written_at", "features",
        is_valid_vector("features", width).cast("int").alias("ok"))
    return (ranked.groupBy("image_path")
            .agg(F.max_by(F.struct("extracted_at", "written_at", "features"),
                          F.struct("ok", "extracted_at")).alias("w"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("extracted_at").alias("n_extractions"))
            .select("image_path", "w.extracted_at", "w.written_at", "w.features",
                    "n_rows", "n_extractions"))
