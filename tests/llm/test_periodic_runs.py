"""Periodic runs against their definition, word by word."""

from __future__ import annotations

import hashlib
import random
import re
from fractions import Fraction

import numpy as np

from pawline.llm import periodic_runs as p


def _plain_runs(words):
    """Every maximal run with its smallest period, by comparing words q apart."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            if words[i] != words[i + q]:
                i += 1
                continue
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            if length >= max(24, 3 * q):
                found.setdefault((start, length), q)
    return sorted((s, n, q) for (s, n), q in found.items())


def _texts(chance):
    yield from (None, "", " \n\t", "one", "a " * 23, "a " * 24, "a\x0bb\x0c" * 12, "x " * 3000, "é ü " * 40 + "\xa0 é")
    for size, letters in ((200, 2), (400, 2), (300, 3), (500, 40)):
        for _ in range(40):
            words = [str(chance.randrange(letters)) for _ in range(size)]
            for _ in range(chance.randrange(4)):  # write a repeating passage somewhere
                at, period = chance.randrange(size), chance.randrange(1, 40)
                for i in range(at + period, min(size, at + period * chance.randrange(2, 9))):
                    words[i] = words[i - period]
            yield " ".join(words)


def _expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    rows = _plain_runs(words)
    gone = {i for s, n, q in rows for i in range(s + q, s + n)}
    best = min(rows, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
    return (len(rows), *best, rows and 1000 * best[1] // best[2] or None,
            hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in rows).encode()).hexdigest(),
            hashlib.sha256(" ".join(w for i, w in enumerate(words) if i not in gone).encode()).hexdigest())


def test_runs_match_the_definition(spark):
    texts = list(_texts(random.Random(4)))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(0, None, 2)],
                                 "doc_id long, text string, start int")
    rows = p.periodic_runs(docs).collect()
    assert len(rows) == len(texts) + 1
    assert {r.doc_id: tuple(r)[1:] for r in rows} == {i: _expected(t) for i, t in enumerate(texts)}
    assert sum(r.n_runs > 1 for r in rows) > 20


def test_texts_searched_together_stay_apart():
    words = np.array([1] * 20 + [1] * 20 + [1, 2] * 30)
    text = np.repeat([0, 1, 2], [20, 20, 60])
    assert p.runs(words, text).tolist() == [[40, 60, 2]]


def test_an_empty_table_gives_an_empty_result(spark):
    assert p.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
