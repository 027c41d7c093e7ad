"""Near vectors against the cosines of all pairs."""

from __future__ import annotations

import numpy as np

from pawline.llm import vector_copies
from pawline.llm.vector_copies import HashTables, near_vectors

SCHEMA = "vec_id long, embedding array<float>, n_links string"


def _plain(rows, cosine=0.9):
    """{id: (n_links, component_id)} by comparing all pairs."""
    ids, vectors = zip(*rows)
    units = [None if v is None or None in v or not np.isfinite(v).all() or not np.any(v) else
             np.array(v) / np.linalg.norm(v) for v in vectors]
    links = {i: set() for i in ids}
    for i, x in enumerate(units):
        for j in range(i):
            if x is not None and units[j] is not None and len(x) == len(units[j]) and x @ units[j] >= cosine:
                links[ids[i]].add(ids[j])
                links[ids[j]].add(ids[i])
    found = {}
    for i in sorted(ids):
        todo = [] if i in found else [i]
        while todo:
            at = todo.pop()
            if at not in found:
                found[at] = i
                todo += links[at]
    return {i: (len(links[i]), found[i]) for i in ids}


def _vectors(seed, size=16):
    chance = np.random.default_rng(seed)
    for centre in chance.standard_normal((60, size)):
        yield from centre + chance.standard_normal((5, size)) * chance.uniform(0.05, 0.5)
    yield from np.outer(chance.uniform(0.5, 9, 80), chance.standard_normal(size)) + 0.01 * chance.random((80, size))


def _check(spark, rows):
    got = near_vectors(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), tables=HashTables(40, 3)).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == _plain(rows)
    assert len(got) == len(rows) and all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_links_and_components_match_brute_force(spark):
    vectors = [np.float32(v).tolist() for v in _vectors(1)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0],
           [1.0, 2.0], [2.0, 4.0], [1.0], [-1.0], [1e-30] * 16, [1e30] * 16]
    _check(spark, [(1000 - i, v) for i, v in enumerate(vectors + vectors[:40] + vectors[:5] * 3 + odd)])


def test_a_bucket_of_several_blocks_gives_the_same(spark, monkeypatch):
    monkeypatch.setattr(vector_copies, "BLOCK", 20)
    _check(spark, [(i, np.float32(v).tolist()) for i, v in enumerate(_vectors(2))])


def test_default_tables_find_most_pairs_just_above_the_threshold(spark):
    chance = np.random.default_rng(3)
    a = chance.standard_normal((3000, 64))
    b = chance.standard_normal(a.shape)
    b -= a * (a * b).sum(1, keepdims=True) / (a * a).sum(1, keepdims=True)
    b *= np.linalg.norm(a, axis=1, keepdims=True) / np.linalg.norm(b, axis=1, keepdims=True)
    c = 0.902 * a + np.sqrt(1 - 0.902 ** 2) * b
    rows = [(i, v.tolist(), "") for i, v in enumerate(np.float32(np.concatenate((a, c))))]
    got = near_vectors(spark.createDataFrame(rows, SCHEMA)).groupBy("n_links").count().collect()
    found = {r.n_links: r["count"] for r in got}
    assert set(found) <= {0, 1} and found[1] > 0.97 * len(rows)


def test_an_empty_table_gives_an_empty_result(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
