"""Preference pairs against their definition. The conversations are made up for the test."""

from __future__ import annotations

from pawline.llm.preferences import formatted_pairs, parted_pairs

SCHEMA = "pair_id long, chosen boolean, turn int, role string, text string, part string, pair int"


def _rows(pair, chosen, *turns):
    return [(pair, chosen, i, role, text, "", 0) for i, (role, text) in enumerate(turns)]


def _parts(spark, rows):
    out = {}
    for r in sorted(formatted_pairs(spark.createDataFrame(rows, SCHEMA)).collect(), key=lambda r: (r.turn is None, r.turn)):
        trained = None if r.trained_from is None else r.text[r.trained_from:]
        out.setdefault((r.pair_id, r.part), []).append((r.text, trained))
    return out


def test_common_turns_are_the_prompt_and_only_later_answers_are_trained(spark):
    start = [("system", "Be brief."), ("user", "Hi"), ("assistant", "Hello"), ("user", "Why?")]
    rows = _rows(1, True, *start, ("assistant", "So."), ("user", "Ok"), ("assistant", "Bye"))
    rows += _rows(1, False, *start, ("assistant", "No."), ("user", "Ok"))
    got = _parts(spark, rows + rows[:2])
    assert [t for t, _ in got[1, "prompt"]] == [f"<|{r}|>\n{t}<|end|>\n" for r, t in start]
    assert all(trained is None for _, trained in got[1, "prompt"])
    assert [x for _, x in got[1, "chosen"]] == ["So.<|end|>\n", None, "Bye<|end|>\n"]
    assert [x for _, x in got[1, "rejected"]] == ["No.<|end|>\n", None]


def test_odd_pairs(spark):
    same = [("user", "a"), ("assistant", "b" * 300_000)]
    rows = _rows(1, True, *same) + _rows(1, False, *same) + _rows(2, True, *same)
    rows += _rows(None, True, ("user", None), ("assistant", "x")) + _rows(None, False, ("user", ""), (None, "x"))
    rows += [(3, True, None, "assistant", "last", "", 0), (3, True, 5, "user", "first", "", 0), (3, None, 5, "user", "first", "", 0)]
    got = _parts(spark, rows)
    assert {k: len(v) for k, v in got.items()} == {(1, "prompt"): 2, (2, "chosen"): 2, (None, "prompt"): 1,
                                                   (None, "chosen"): 1, (None, "rejected"): 1, (3, "prompt"): 1, (3, "chosen"): 1}
    assert formatted_pairs(spark.createDataFrame([], SCHEMA)).collect() == []


def test_pairs_are_parted_where_two_answers_differ(spark):
    ask, yes, no = ("user", "Shall I?"), ("assistant", "Yes"), ("assistant", "yes")
    pairs = {1: ([ask, yes, ask, no], [ask, yes, ask, yes, ask]), 2: ([yes], [no]), 3: ([ask, yes], [ask, yes]),
             4: ([ask, yes], [ask]), 5: ([ask, yes], [("user", "Shall I? "), no]), 6: (None, [yes]), 7: ([], []),
             8: ([ask, yes, None], [ask, no]), 9: ([ask, yes], [ask, ("assistant", None)]), 10: ([ask, yes], [ask, ask])}
    turn = "array<struct<role: string, content: string>>"
    rows = [(k, *v, "x", 7) for k, v in pairs.items()]
    df = spark.createDataFrame(rows + rows[:2], f"pair_id long, chosen {turn}, rejected {turn}, prompt string, parts_at int")
    got = {r.pair_id: (r.parts_at, *([tuple(t) for t in side] for side in r[2:])) for r in parted_pairs(df).collect()}
    assert got == {1: (3, [ask, yes, ask], [no], [yes, ask]), 2: (0, [], [yes], [no])}
