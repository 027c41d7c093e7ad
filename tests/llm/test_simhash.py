"""SimHash grouping against brute force over all pairs."""

from __future__ import annotations

import random
import re

import xxhash
from pyspark.sql import functions as F

from pawline.llm.components import _to_least, connected_components
from pawline.llm.simhash import drop_near_copies, near_copies, near_links

SCHEMA = "doc_id long, text string, print string, anchor int"


def _print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _roots(nodes, near):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    nodes = sorted(nodes)
    for i, a in enumerate(nodes):
        for b in nodes[i + 1:]:
            if near(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


def _signed(x):
    return x - (1 << 64) if x >> 63 else x


def test_fingerprints_and_groups_match_brute_force(spark):
    chance = random.Random(5)
    words = [f"W{i}é" for i in range(300)]
    texts = {0: None, 1: "", 2: " \n", 3: "one", 4: "One two", 5: "a b c", 6: "A b\tc"}
    for i in range(10, 40, 3):  # originals with two edited copies each
        text = chance.choices(words, k=400)
        texts[i] = " ".join(text)
        for k in (1, 2):
            text = list(text)
            text[chance.randrange(400)] = "edited"
            texts[i + k] = "\n".join(text)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], SCHEMA)
    got = {r.doc_id: r for r in near_copies(docs).collect()}
    prints = {i: _print(t) for i, t in texts.items()}
    roots = _roots(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == roots
    assert len(set(roots.values())) < len(texts)
    assert sorted(r.doc_id for r in drop_near_copies(docs).collect()) == sorted(set(roots.values()))


def test_links_connect_all_prints_four_bits_apart(spark):
    chance = random.Random(3)
    prints = set()
    for _ in range(150):
        at = chance.getrandbits(64)
        for _ in range(5):  # a walk of steps of three to five bits
            prints.add(at)
            for bit in chance.sample(range(64), chance.choice((3, 4, 4, 5))):
                at ^= 1 << bit
    centre = chance.getrandbits(64)  # one large group around a common centre
    prints |= {centre ^ (1 << a) ^ (1 << b) for a in range(64) for b in range(a)}
    links = near_links(spark.createDataFrame([(_signed(p),) for p in prints], "print long"))
    rows = links.collect()
    assert all(((r.u ^ r.v) & (1 << 64) - 1).bit_count() <= 4 for r in rows)
    assert len(rows) < 60 * len(prints)
    got = {r.node: r.root for r in connected_components(links).collect()}
    roots = _roots({_signed(p) for p in prints}, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 4)
    assert {p: got.get(p, p) for p in roots} == roots


def test_components_of_a_long_chain_and_a_star(spark):
    chain = spark.range(1, 500).select(F.col("id").alias("u"), (F.col("id") - 1).alias("v"))
    star = spark.range(1001, 1500).select(F.lit(1000).cast("long").alias("u"), F.col("id").alias("v"))
    got = {r.node: r.root for r in connected_components(chain.union(star)).collect()}
    assert got == {i: 0 for i in range(500)} | {i: 1000 for i in range(1000, 1500)}


def test_rows_without_an_id_stay_and_an_empty_table_works(spark):
    docs = spark.createDataFrame([(None, "a b c d", "", 0), (4, "a b c d", "", 0), (5, "a b c d", "", 0)], SCHEMA)
    assert [r.component_id for r in near_copies(docs).collect()] == [4, 4, 4]
    assert {r.doc_id for r in drop_near_copies(docs).collect()} == {None, 4}
    assert near_copies(spark.createDataFrame([], SCHEMA)).collect() == []


def test_no_table_that_grows_with_the_texts_is_broadcast(spark):
    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    prints = spark.createDataFrame([(1,), (3,), (1 << 40,)], "print long")
    docs = spark.createDataFrame([(1, "a b c d", "", 0), (2, "a b c d", "", 0)], SCHEMA)
    edges = spark.createDataFrame([(2, 1), (3, 2)], "u long, v long")
    for df in (near_links(prints), near_copies(docs), drop_near_copies(docs), _to_least(edges)):
        assert "Join" in plan(df) and "Broadcast" not in plan(df)
