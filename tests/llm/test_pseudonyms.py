"""Pseudonyms keep formats, validity and links. All personal data here is made up for the test."""

from __future__ import annotations

import datetime
import re

import pytest
from pyspark.sql import functions as F

from pawline.llm.pseudonyms import permuted, pseudonymised

SCHEMA = "doc_id long, text string, n_found string, a int"


def _luhn(number):
    digits = [int(c) for c in re.sub(r"\D", "", number)][::-1]
    return sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])


def _texts(spark, texts, key="key"):
    docs = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], SCHEMA)
    return [(r.text, sum(r[2:])) for r in pseudonymised(docs, key).orderBy("doc_id").collect()]


def test_every_kind_keeps_its_format(spark):
    values = ["4111111111111111", "4111 1111 1111 1111", "1985-02-28", "192.0.2.255", "+1 (974) 555-3436",
              "jane.Doe7@mail.example.com", "0123456789abcdef0123456789abcdef01234567"]
    got = [t for t, _ in _texts(spark, [f"see {v}, or {v}." for v in values])]
    made = [re.fullmatch(r"see (.*), or (.*)\.", t).groups() for t in got]
    assert all(a == b != v for (a, b), v in zip(made, values))
    card, spaced, date, network, phone, mail, secret = (a for a, _ in made)
    assert re.fullmatch(r"\d{16}", card) and _luhn(card) % 10 == 0
    assert re.fullmatch(r"(\d{4} ){3}\d{4}", spaced) and _luhn(spaced) % 10 == 0
    assert 1900 <= datetime.date.fromisoformat(date).year < 2100
    assert all(0 <= int(o) <= 255 for o in network.split(".")) and network.count(".") == 3
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", phone)
    assert re.fullmatch(r"[a-z]{4}\.[A-Z][a-z]{2}\d@mail\.example\.com", mail)
    assert re.fullmatch(r"[0-9a-f]{40}", secret)
    assert [t for t, _ in _texts(spark, [f"see {v}, or {v}." for v in values], "other")] != got


def test_national_numbers_and_dates_are_replaced_by_valid_ones(spark):
    values = ["123-45-6789", "(555) 123-4567", "555.123.4567", "31.12.1980", "12/31/1980", "31/12/1980"]
    made = [t for t, _ in _texts(spark, values)]
    assert all(a != b for a, b in zip(made, values))
    shapes = [r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", r"\(\d{3}\) \d{3}-\d{4}", r"\d{3}\.\d{3}\.\d{4}"]
    assert all(re.fullmatch(p, t) for p, t in zip(shapes, made))
    assert len({datetime.datetime.strptime(t, f) for t, f in zip(made[3:], ("%d.%m.%Y", "%m/%d/%Y", "%d/%m/%Y"))}) == 1


def test_earlier_kinds_win_and_only_replaced_values_count(spark):
    kinds = ("email", "card", "ip", "ssn", "phone")
    texts = {"+378282246310005": "card", "+49 378282246310005": "card", "+371449635398432": "phone", "+123-45-6789": "ssn",
             "+49 (0)30 1234567": "phone", "4111 1111 1111 1111 123": "card", "a+1@b-c.de.": "email", "+192.168.100.200": "ip",
             "x4111111111111111": None, "4111111111111112": None, "000-45-6789": None, "1985-02-28": None, "5551234567": None,
             "x@y": None, "+1234567": None}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for r in pseudonymised(docs, "k", kinds=kinds).collect():
        before, kind = list(texts.items())[r.doc_id]
        assert {k for k in kinds if r[f"n_{k}"]} == ({kind} if kind else set()), before
        assert (r.text != before) == bool(kind) and len(r.text) >= len(before) - 8


def test_a_very_long_host_is_no_trouble(spark):
    host = "b." * 50_000
    assert _texts(spark, [f"a@{host}c1", f"jane@{host}com"])[0] == (f"a@{host}c1", 0)


def test_different_values_stay_apart(spark):
    dates = spark.range(73049).select("id", F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int"))
                                      .cast("string").alias("text"))
    made = pseudonymised(dates, "k", "id")
    assert made.select("text").distinct().count() == 73049 and made.agg(F.min("text"), F.max("text")).first()[:] == (
        "1900-01-01", "2099-12-31")
    strings = spark.range(10_000).select(permuted(F.lpad(F.col("id").cast("string"), 4, "0"), "k").alias("text"))
    assert strings.distinct().count() == 10_000


def test_what_is_no_personal_value_stays(spark):
    texts = ["", None, "Version 2.0, 3.5%", "4111111111111112", "1.2.3.4.5 and 300.1.1.1", "2023-02-30", "12345",
             "plain " * 40_000]
    got = _texts(spark, texts)
    assert [t for t, _ in got] == texts
    assert got[1][1] == 0
    assert pseudonymised(spark.createDataFrame([], SCHEMA), "k").collect() == []
    with pytest.raises(ValueError):
        pseudonymised(spark.createDataFrame([], SCHEMA), "")
