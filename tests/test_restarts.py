"""Streams over tables in folders, stops between two versions, and changed inputs."""

from __future__ import annotations

import datetime as dt
import os

from pawline.functions.vectors import parse_vector_text
from pawline.plans import queries
from pawline.session import input_version, write_text_file
from pawline.sources.versioned import VersionedTable
from pawline.sources.writers import merge_into_table

SCHEMA = "image_path string, extracted_at timestamp, written_at timestamp, features array<float>"


def _store(spark, folder, rows, parts=3):
    at = dt.datetime(2026, 5, 1, 23, 30, tzinfo=dt.timezone.utc)
    made = [(f"/data/{name}.jpg", at + dt.timedelta(hours=h), at + dt.timedelta(hours=h), [float(h), 1.0])
            for name, h in rows]
    spark.createDataFrame(made, SCHEMA).repartition(parts).write.mode("append").parquet(f"{folder}/image_vectors.parquet")


def test_an_unfinished_version_is_not_the_table(spark, tmp_dir):
    table = VersionedTable(spark, tmp_dir, ["k"], ["t"])
    table.merge(spark.createDataFrame([("a", 1, "x")], "k string, t int, v string"), 0)
    os.makedirs(f"{tmp_dir}/v1")  # as a stop during the next merge leaves it
    assert [tuple(r) for r in table.current().collect()] == [("a", 1, "x")]
    more = spark.createDataFrame([("b", 1, "y"), ("a", 2, "z")], "k string, t int, v string")
    table.merge(more, 1)
    table.merge(more, 1)
    assert {tuple(r) for r in table.current().collect()} == {("a", 2, "z"), ("b", 1, "y")}


def test_merging_twice_changes_nothing(spark, tmp_dir):
    rows = spark.createDataFrame([("a_1.jpg", "file", "/p", dt.datetime(2026, 1, 1), "a", [1.0])],
                                 "photo_name string, source string, source_path string, time timestamp, "
                                 "label string, features array<double>")
    first = merge_into_table(spark, rows, f"{tmp_dir}/store").collect()
    assert merge_into_table(spark, rows, f"{tmp_dir}/store").collect() == first
    assert os.listdir(tmp_dir) == ["store"]


def test_a_merge_after_a_stop_keeps_what_was_there(spark, tmp_dir):
    def rows(name):
        return spark.createDataFrame([(name, "file", "/p", dt.datetime(2026, 1, 1), "a", [1.0])],
                                     "photo_name string, source string, source_path string, time timestamp, "
                                     "label string, features array<double>")
    merge_into_table(spark, rows("a_1.jpg"), f"{tmp_dir}/store")
    os.makedirs(f"{tmp_dir}/store/v1")  # as a stop during the next merge leaves it
    assert {r.photo_name for r in merge_into_table(spark, rows("b_1.jpg"), f"{tmp_dir}/store").collect()} == {
        "a_1.jpg", "b_1.jpg"}


def test_old_versions_go_once_two_newer_ones_are_written(spark, tmp_dir):
    table = VersionedTable(spark, tmp_dir, ["k"], ["t"])
    for t in range(4):
        table.merge(spark.createDataFrame([("a", t)], "k string, t int"))
    assert sorted(os.listdir(tmp_dir)) == ["v2", "v3"]
    assert [r.t for r in table.current().collect()] == [3]


def test_a_text_file_is_replaced_in_one_step(spark, tmp_dir):
    for text in ("one", "two ö"):
        write_text_file(spark, f"{tmp_dir}/report.json", text)
        with open(f"{tmp_dir}/report.json", encoding="utf-8") as file:
            assert file.read() == text
    assert [n for n in os.listdir(tmp_dir) if not n.startswith(".")] == ["report.json"]


def _breeds(spark, folder, species):
    """Two classes whose vectors point in different directions."""
    at = dt.datetime(2026, 5, 1)
    rows = [(f"/d/{b}_{i}.jpg", at, at, [3.0 * (b == "a"), 3.0 * (b == "b"), 0.1 * i] + [0.0] * 4093)
            for b in "ab" for i in range(20)]
    spark.createDataFrame(rows, SCHEMA).write.mode("ignore").parquet(f"{folder}/image_vectors.parquet")
    spark.createDataFrame(list(species.items()), "breed string, species string").write.mode("overwrite").parquet(
        f"{folder}/breed_groups.parquet")


def test_changed_files_are_another_input(spark, tmp_dir):
    _store(spark, tmp_dir, [("a_1", 0)])
    path = f"{tmp_dir}/image_vectors.parquet"
    before = input_version(spark.read.parquet(path))
    assert before == input_version(spark.read.parquet(path))
    _store(spark, tmp_dir, [("a_2", 0)])
    assert before != input_version(spark.read.parquet(path))


def test_text_after_the_array_is_no_vector(spark):
    texts = ["[1,2]", "[1,2]\n", "[1,2] ", "[1,2]\u0085", "[1,2]\nx"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_vector_text("t")).collect()
    assert [r[0] for r in got] == [[1.0, 2.0]] * 2 + [None] * 3
