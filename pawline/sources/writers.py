"""What is written: vector files beside photos, the merged store, the JSON report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawline import config
from pawline.functions.names import base_name, label_from_name
from pawline.functions.vectors import is_valid_vector
from pawline.session import write_text_file
from pawline.sources import feature_files as ff
from pawline.sources.versioned import VersionedTable


def feature_file_rows(examples: DataFrame) -> DataFrame:
    """path, content: one JSON array per example, written beside its photo.

    Spark's JSON writer prints each double in its shortest round-trip form,
    so parsing the text gives back exactly the same values.
    """
    return examples.select(F.concat("id", F.lit(".json")).alias("path"),
                           F.to_json("features").alias("content"))


def merge_candidates(store: DataFrame, files: DataFrame, width: int = config.WIDTH) -> DataFrame:
    """One row per photo name: the newest candidate among valid store rows
    and accepted vector files.  On equal times a store row beats a file,
    then the greater source path wins.

    Columns: photo_name, source, source_path, time, label, features.
    """
    s = (store.where(is_valid_vector("features", width))
         .select(base_name("image_path").alias("photo_name"), F.lit("store").alias("source"),
                 F.col("image_path").alias("source_path"), F.col("extracted_at").alias("time"),
                 F.col("features").cast("array<double>").alias("features"), F.lit(1).alias("rank")))
    f = (ff.accepted_examples(files, width, fail_on_reserved=False)
         .select(F.regexp_replace("file_name", r"\.json$", "").alias("photo_name"),
                 F.lit("file").alias("source"), F.col("id").alias("source_path"),
                 F.col("modified").alias("time"), "features", F.lit(0).alias("rank")))
    both = s.unionByName(f)
    best = (both.groupBy("photo_name")
            .agg(F.max_by(F.struct("source", "source_path", "time", "features"),
                          F.struct("time", "rank", "source_path")).alias("w")))
    return best.select("photo_name", "w.source", "w.source_path", "w.time",
                       label_from_name("photo_name", config.PHOTO_SUFFIX_LEN).alias("label"),
                       "w.features")


def merge_into_table(spark: SparkSession, merged: DataFrame, table_path: str) -> DataFrame:
    """Upsert ``merged`` rows into the versioned table at ``table_path`` by
    photo name; the newer row wins, so rerunning a merge changes nothing."""
    table = VersionedTable(spark, table_path, ["photo_name"], ["time", "rank", "source_path"])
    table.merge(merged.withColumn("rank", F.when(F.col("source") == "store", 1).otherwise(0)))
    return table.current().select(*merged.columns)


def write_report(spark: SparkSession, report: DataFrame, path: str) -> str:
    """Write the one-row report as one JSON file at ``path``, replacing it."""
    text = report.collect()[0]["report"]
    write_text_file(spark, path, text)
    return text
