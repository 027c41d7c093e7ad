"""Class names that differ in letter case only, and the reserved one."""

from __future__ import annotations

import datetime as dt

import pytest

from pawline.operators.profile import label_variants


def test_variants_map_each_letter_to_one_letter(spark):
    labels = ["İnu", "inu", "AΣ", "aσ", "aς", "Öland", "öland", "beagle", "beagle"]
    rows = label_variants(spark.createDataFrame([(x,) for x in labels], "label string")).collect()
    assert {(r.canonical, r.label, r.n_variants) for r in rows} == {
        ("inu", "İnu", 2), ("inu", "inu", 2), ("aσ", "AΣ", 2), ("aσ", "aσ", 2),
        ("öland", "Öland", 2), ("öland", "öland", 2)}
