"""Packing as an exact round trip of every document's ids."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pawline.llm.packing import packed
from pawline.llm.tokens import WordTokenizer

SCHEMA = "doc_id long, text string, start int, part string"
PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.isfile(PATH), reason="TOKENIZER_DIR has no vocabulary")
ODD = ["", "  two  spaces\n\nlines ", "tab\tand no-break", "ΣΑΣ ΟΔΟΣ it's 'll", "é ́x", "日本語 texts 😀",
       "<|endoftext|> a<|startoftext|>b", "\x1c\x00 \x1fcontrol", "ab12, 3.5%%%\r\nnext",
       "It's, DON'T. ÉTÉ!! x's' 'S a'... ª² THE&&& <|endoftext|>. ß,µ. --a-- _b_ J\u030c. \xa0. \x85, a\xad."]


def _ids(text):
    return Tokenizer.from_file(PATH).encode(text or "", add_special_tokens=False).ids


def test_ids_by_word_are_those_of_the_whole_text():
    got = WordTokenizer(PATH).encode(ODD + ODD)
    assert [np.frombuffer(x, "<u4").tolist() for x in got] == [_ids(t) for t in ODD + ODD]


def test_every_id_lies_in_one_piece_and_padding_is_nil(spark):
    texts = {i: "word " * (i * 37 % 400) + str(i) for i in range(300)}
    texts |= {1000 + i: t for i, t in enumerate(ODD)} | {2000: "long text " * 9000, 2001: None}
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in texts.items()], SCHEMA).repartition(5)
    rows = packed(docs, PATH, end_id=1, length=256, open_windows=4).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.length > 0 and len(r.token_ids) == 4 * r.length
        pieces[r.doc_id].append((r.start, r.token_ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc, text in texts.items():
        parts = sorted(pieces[doc])
        ids = np.frombuffer(b"".join(p[1] for p in parts), "<u4").tolist()
        assert ids == _ids(text) + [1] and {p[2] for p in parts} == {len(ids)}
        assert [p[0] for p in parts] == np.cumsum([0] + [len(p[1]) // 4 for p in parts])[:-1].tolist()
    lengths = []
    for parts in sequences.values():
        parts.sort()
        assert [p[0] for p in parts] == np.cumsum([0] + [p[1] for p in parts])[:-1].tolist()
        lengths.append(sum(p[1] for p in parts))
    assert all(n <= 256 and n & n - 1 == 0 for n in lengths)
    assert sum(n < 256 for n in lengths) <= 8


def test_empty_table_and_rows_without_an_id(spark):
    assert packed(spark.createDataFrame([], SCHEMA), PATH, end_id=1).collect() == []
    docs = spark.createDataFrame([(None, "a", 0, ""), (None, "a", 0, "")], SCHEMA)
    assert sum(r.length for r in packed(docs, PATH, end_id=1).collect()) == 4
