"""Text statistics against plain Python, and rules learned from made-up labels."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from pawline.llm.decision_lists import judged, learn, text_statistics, verdict

SCHEMA = "doc_id long, text string, n_words string, bad int"


def _statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    twice = {w for w in windows if windows.count(w) > 1}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len({i + k for i, w in enumerate(windows) if w in twice for k in range(5)}), sum(c.isupper() for c in text))


def test_statistics(spark):
    chance = random.Random(2)
    texts = [None, "", " \n\n ", "one", "a b c d e", "a b c d e a b c d e", "A a a a a a a\na\na\n", "😀 é|é <#> \x85 \x0b x",
             "same line\nsame line\r\nsame line\n\n", "x " * 3000]
    texts += [" ".join(chance.choices("abc", k=n)) for n in range(4, 60, 3)]
    rows = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], SCHEMA).select("doc_id", *text_statistics())
    assert {r[0]: tuple(r)[1:] for r in rows.collect()} == {i: _statistics(t) for i, t in enumerate(texts)}


def test_rules_cover_what_is_bad(spark):
    rows = spark.range(6000).select((F.rand(1) * 10).alias("a"), (F.rand(2) * 10).alias("b"), F.rand(3).alias("noise"))
    rows = rows.withColumn("bad", ((F.col("a") > 7) & (F.col("b") < 4)) | (F.col("b") > 9)).cache()
    rules = learn(rows, ["a", "b", "noise"], "bad")
    right = rows.select(F.avg(((verdict(rules) > 0) == F.col("bad")).cast("int"))).first()[0]
    assert right > 0.96 and 2 <= len(rules) <= 8
    assert learn(rows.where("bad"), ["a"], "bad") in ([], [()]) and learn(rows.limit(0), ["a"], "bad") == []


def test_documents_are_judged_by_labels(spark):
    chance = random.Random(4)
    words = [f"word{chr(97 + i % 26)}{i}" for i in range(900)]
    rows = [(i, " ".join(w + "|" * (i % 3 == 0) for w in chance.sample(words, 60)), "", 0) for i in range(300)]
    rows += [(1000, "too short", "", 0), (1001, None, "", 0), (1002, "again and again it says so " * 9, "", 0)]
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(150)] + [(150, None)], "doc_id long, quality int")
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r for r in judged(docs, labels).collect()}
    assert {i for i, r in got.items() if r.kept} == {i for i in range(300) if i % 3}
    assert {i for i, r in got.items() if r.base_failed} == {1000, 1001, 1002}
    assert judged(docs, labels.limit(0)).where("kept").count() == 300
    assert judged(docs.limit(0), labels).count() == 0
