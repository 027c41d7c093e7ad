"""Id matrices as an exact round trip, and packing against a plain search."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pawline.llm.matrices import best_fit_decreasing, id_matrices

SCHEMA = "doc_id long, text string, n_rows int"
PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_best_fit_decreasing_matches_a_plain_search():
    chance = random.Random(1)
    for length in (1, 7, 64, 100):
        sizes = [chance.randint(1, length) for _ in range(300)]
        rooms = []
        for size in sorted(sizes, reverse=True):
            fits = [r for r in rooms if r >= size]
            room = min(fits) if fits else length
            if fits:
                rooms.remove(room)
            rooms.append(room - size)
        rows = best_fit_decreasing(sizes, length)
        assert sorted(i for row in rows for i in row) == list(range(300))
        assert sorted(length - sum(sizes[i] for i in row) for row in rows) == sorted(rooms)


@pytest.mark.skipif(not os.path.isfile(PATH), reason="TOKENIZER_DIR has no vocabulary")
def test_every_document_can_be_read_back(spark):
    texts = {i: "some words " * (i * 31 % 150) for i in range(200)} | {500: None, 501: "", 502: "very long " * 20_000}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], SCHEMA).repartition(3)
    found, used, total = defaultdict(list), 0, 0
    for m in id_matrices(docs, PATH, end_id=1, length=128, rows=8).collect():
        ids, positions = np.frombuffer(m.token_ids, "<u4"), np.frombuffer(m.position_ids, "<u4")
        assert len(ids) == len(positions) == m.n_rows * 128 == m.segment_ends[-1] and m.n_rows <= 8
        for doc, start, a, b in zip(m.doc_ids, m.starts, m.segment_ends, m.segment_ends[1:]):
            assert positions[a:b].tolist() == list(range(b - a)) and a // 128 == (b - 1) // 128
            if start >= 0:
                found[doc].append((start, ids[a:b].tolist()))
                used += b - a
        total += len(ids)
    encode = Tokenizer.from_file(PATH).encode
    assert {doc: [i for _, part in sorted(parts) for i in part] for doc, parts in found.items()} == {
        doc: encode(t or "", add_special_tokens=False).ids + [1] for doc, t in texts.items()}
    assert used / total > 0.97
    assert id_matrices(docs.limit(0), PATH, end_id=1).collect() == []
