"""Exact deduplication against a direct grouping of normalised texts."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from pawline.llm import exact_dedup
from pawline.llm.cuckoo import CuckooFilter
from pawline.llm.exact_dedup import DigestIndex, drop_exact_copies, exact_groups, summaries, text_digest

SCHEMA = "doc_id long, text string, digest string, keep_id string"
ROWS = [(3, "a b\tc"), (1, "abc"), (2, "abc "), (9, None), (8, ""), (7, "\n"), (4, "ABC"), (5, "a bc"),
        (None, "only"), (None, "abc"), (6, "x" * 200_000), (10, "x" * 200_000 + "\r\n")]


def _expected(rows):
    groups = defaultdict(list)
    for doc, text in rows:
        text = text or ""
        groups["".join(text.translate({ord(c): None for c in " \t\n\x0b\x0c\r"}))].append((-len(text), doc is None, doc))
    return {(doc, hashlib.sha256(key.encode()).hexdigest()): (min(group)[2], len(group))
            for key, group in groups.items() for *_, doc in group}


def test_groups_match_a_direct_grouping(spark):
    docs = spark.createDataFrame([(*r, "x", "y") for r in ROWS], SCHEMA)
    got = exact_groups(docs).collect()
    assert {(r.doc_id, r.text_sha256): (r.keep_id, r.group_size) for r in got} == _expected(ROWS)
    assert len(got) == len(ROWS)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_one_row_of_each_text_stays_with_its_columns(spark):
    docs = spark.createDataFrame([(*r, "x", "y") for r in ROWS + ROWS[:4]], SCHEMA).withColumn("_row_key", F.lit(1))
    left = drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id) for r in left.collect()) == [
        (False, 3), (False, 4), (False, 5), (False, 7), (False, 10), (True, None)]


def test_empty_table(spark):
    assert exact_groups(spark.createDataFrame([], SCHEMA)).collect() == []


def test_index_takes_batches_and_withdrawals(spark):
    def summed(rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        return summaries(docs.select("doc_id", text_digest("text").alias("digest"), F.length("text").alias("chars")))

    big = 2**62 + 1  # would be rounded as a floating-point number
    index = DigestIndex.empty(spark, "bigint", 10).insert(summed([(big, "a"), (big + 1, "b")]))
    index = index.insert(summed([(big - 1, "a"), (5, "c")]))
    withdrawn = spark.createDataFrame([("a",), ("never seen",)], "text string").select(text_digest("text").alias("digest"))
    assert {(r.keep_id, r.group_size) for r in index.groups().collect()} == {(big - 1, 2), (big + 1, 1), (5, 1)}
    index = index.delete(withdrawn)
    assert {(r.keep_id, r.group_size) for r in index.groups().collect()} == {(big + 1, 1), (5, 1)}
    index = index.insert(summed([(big, "a")]))
    assert (big, 1) in {(r.keep_id, r.group_size) for r in index.groups().collect()}


def test_only_buckets_with_a_hit_are_read_and_buckets_split(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BUCKET_ROWS", 20)

    def summed(numbers):
        docs = spark.createDataFrame([(i, f"text {i}") for i in numbers], "doc_id long, text string")
        return summaries(docs.select("doc_id", text_digest("text").alias("digest"), F.length("text").alias("chars")))

    index = DigestIndex.empty(spark, "bigint", 200).insert(summed(range(200)))
    assert (index.buckets, index.buckets_read) == (10, 0)
    index = index.insert(summed([7, *range(200, 210)]))
    assert (index.buckets, index.buckets_read) == (10, 1)
    index = index.insert(summed(range(1000, 1300)))
    assert index.buckets == 26 and index.buckets_read <= 1  # a filter may err
    withdrawn = spark.createDataFrame([(f"text {i}",) for i in range(0, 1300, 2)], "text string")
    index = index.delete(withdrawn.select(text_digest("text").alias("digest")))
    left = {i: 1 + (i == 7) for i in (*range(210), *range(1000, 1300)) if i % 2}
    assert {r.keep_id: r.group_size for r in index.groups().collect()} == left
    index = index.insert(summed([8, 9]))
    assert {r.keep_id: r.group_size for r in index.groups().collect()} == left | {8: 1, 9: 2}


def test_cuckoo_filter_finds_all_members_and_forgets_deleted_ones():
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(20_000)]
    table = CuckooFilter.of(digests[:10_000])
    table = CuckooFilter.from_bytes(table.to_bytes())
    assert all(map(table.contains, digests[:10_000]))
    assert sum(map(table.contains, digests[10_000:])) < 20
    for d in digests[:5_000]:
        table.delete(d)
    assert all(map(table.contains, digests[5_000:10_000]))
    assert sum(map(table.contains, digests[:5_000])) < 20


def test_full_filter_says_so():
    table, chance = CuckooFilter(1), random.Random(1)
    assert [table.insert(chance.randbytes(32)) for _ in range(5)] == [True] * 4 + [False]
