"""Label rule, vector text parsing and file validation on made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pawline.functions.names import label_from_name, photo_number
from pawline.functions.vectors import parse_vector_text


def test_label_rule(spark):
    names = ["wheaten_bay_15.jpg.json", "x9y_2.jpeg.json", "a_12 (1).jpg.json", "ab.json",
             "Öland_Ivory_3.jpg.json", "marsh_boxer_7.jpeg.json"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r[0] for r in df.select(label_from_name("name", 9)).collect()]
    assert got == ["wheaten_bay", "xy_.", "a_ ()", "", "Öland_Ivory", "marsh_boxer_."]


def test_photo_number(spark):
    df = spark.createDataFrame([("a_0012.jpg",), ("none.jpg",), ("b_3 (1).jpg",)], "n string")
    assert [r[0] for r in df.select(photo_number("n")).collect()] == [12, None, 1]


def test_vector_text(spark):
    texts = ["[1, 2]", "[1e-3, 2]\n", "[1,\n2]", "[]", "[1,null]", "[NaN]", "[1,2]]",
             "[1,2] x", "[\"1\"]", "[[1]]", "[1,", "", "[Infinity]", " [ 3 ] "]
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    got = [r[0] for r in df.select(parse_vector_text("c")).collect()]
    assert got == [[1.0, 2.0], [0.001, 2.0], [1.0, 2.0], [], None, None, None, None, None,
                   None, None, None, None, [3.0]]
