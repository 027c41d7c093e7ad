"""The trie of conversations against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from pawline.llm.prefix_trie import numbered_turns, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def _plain_trie(conversations):
    """Rows of `prefix_trie` for {id: [(role, text), ...]}."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    rows = {}
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows[min(convs), len(node)] = (min(members[node[:-1]]) if node else None, len(convs), len(children),
                                       len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest())
    return rows


def _rows(trie):
    found = trie.collect()
    got = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256)
           for r in found}
    assert len(got) == len(found)
    return got


def test_trie_matches_one_built_turn_by_turn(spark):
    chance = random.Random(2)  # invented turns
    conversations = {c: [(chance.choice("ab"), chance.choice(("é", "yes"))) for _ in range(chance.randrange(1, 9))]
                     for c in range(100, 300)}
    conversations |= {c: [("a", "long")] * 21 + [("b", "x")] * (c % 4) for c in range(9990, 10030)}
    conversations |= {3: [("", ""), ("", "é")], 4: [("", "")], 5: [], 6: []}
    turns = [(c, t * 700, role or None, text or None, 1) for c, told in conversations.items()
             for t, (role, text) in enumerate(told)]
    chance.shuffle(turns)
    trie = prefix_trie(numbered_turns(spark.createDataFrame(turns, SCHEMA)),
                       spark.createDataFrame([(5,), (6,), (6,), (100,)], "conv_id long"))
    assert _rows(trie) == _plain_trie(conversations)


def test_turns_are_numbered_by_turn_with_null_first(spark):
    rows = [(1, 5000, "b", "late", 0), (1, None, "a", "first", 0), (1, 7, "b", "second", 0), (1, 7, "a", "second", 0),
            (None, 1, "a", "left out", 0), (1, 7, "a", "second", 0)]
    got = numbered_turns(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.bytes for r in sorted(got, key=lambda r: r.at)] == [5, 6, 6, 6, 4]
    assert sorted(r.at for r in got) == [0, 1, 2, 3, 4]
    assert len({r.name for r in got}) == 4


def test_without_turns_or_conversations(spark):
    none = numbered_turns(spark.createDataFrame([], SCHEMA))
    assert prefix_trie(none).collect() == []
    both = spark.createDataFrame([(8,), (12,)], "conv_id long")
    assert _rows(prefix_trie(none, both)) == _plain_trie({8: [], 12: []})
