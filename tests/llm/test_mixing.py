"""Source targets against stepwise resharing, and the rounding of copies."""

from __future__ import annotations

from collections import defaultdict

import pytest

from pawline.llm.mixing import mixed, take_mix

SCHEMA = "doc_id long, text string, source string, size int, copies string"


def _targets(sizes):
    """Share by weight, cut what is above its limit, share the excess again, until none is above."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    total, full = sum(sizes.values()), set()
    while True:
        rest = total - sum(3 * sizes[s] for s in full)
        free = sum(weight[s] for s in order if s not in full)
        targets = {s: 3 * sizes[s] if s in full else rest * weight[s] / free for s in order}
        above = {s for s in order if targets[s] > 3 * sizes[s]}
        if not above:
            return targets
        full |= above


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "w " * (i * 7919 % 90 + 1), f"s{i % 40 % 7}", 1, "x") for i in range(9000)]
    rows += [(10_000 + i, "v " * 3000, "big", 1, "x") for i in range(3)]
    rows += [(20_000, None, "s1", 1, "x"), (20_001, " \n", None, 1, "x"), (20_002, "no source", None, 1, "x"),
             (None, "no id here", "s2", 1, "x"), (20_003, "", "empty source", 1, "x")]
    return spark.createDataFrame(rows + rows[:1], SCHEMA)  # the first row occurs twice


def test_words_taken_are_near_the_targets(docs):
    rows = mixed(docs).collect()
    assert len(rows) == docs.count()
    sizes, taken, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        longest[r.source] = max(longest[r.source], r.size)
        assert 0 <= r.copies <= 3
    targets = _targets(sizes)
    for r in rows:
        assert r.target == pytest.approx(targets[r.source]) and r.source_size == sizes[r.source]
    for source, target in targets.items():  # one document is left to chance
        assert abs(taken[source] - target) <= longest[source] + 1e-6


def test_runs_agree_and_do_not_depend_on_partitions(docs):
    first = {(r.id, r.source, r.copies) for r in mixed(docs).collect()}
    assert first == {(r.id, r.source, r.copies) for r in mixed(docs.repartition(13)).collect()}


def test_every_size_of_document_has_the_same_chance(docs):
    rows = [r for r in mixed(docs).collect() if r.source == "s3"]
    expected = rows[0].target / rows[0].source_size
    for part in (rows[::2], rows[1::2], [r for r in rows if r.size > 45], [r for r in rows if r.size <= 45]):
        assert sum(r.copies for r in part) / len(part) == pytest.approx(expected, abs=0.1)


def test_rows_are_taken_as_often_as_the_mix_says(docs):
    mix = take_mix(docs)
    assert mix.columns == docs.columns
    assert mix.count() == sum(r.copies for r in mixed(docs).collect())
    assert take_mix(docs.limit(0)).count() == 0
