"""Column expressions over file and photo names.

The class of a photo is not stored: it is derived from the file name
``<breed>_<number>.<ext>`` by a fixed rule, kept exactly as the project does
it (digits anywhere are removed, then a fixed-length suffix, then leading and
trailing underscores).  Case, spaces and Unicode form are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def base_name(path: Column | str) -> Column:
    """Text after the last '/' of a path."""
    return F.substring_index(_col(path), "/", -1)


def label_from_name(name: Column | str, suffix_len: int) -> Column:
    """Class label of a file name.

    Removes every ASCII digit, then the last ``suffix_len`` characters (code
    points), then leading and trailing '_'.  Names shorter than the suffix
    once digits are gone give the empty string.
    """
    no_digits = F.regexp_replace(_col(name), "[0-9]", "")
    n = F.char_length(no_digits)
    cut = F.when(n >= suffix_len, no_digits.substr(F.lit(1), n - suffix_len)).otherwise(F.lit(""))
    return F.btrim(cut, F.lit("_"))


def label_from_path(path: Column | str, suffix_len: int) -> Column:
    return label_from_name(base_name(path), suffix_len)


def is_hidden(name: Column | str) -> Column:
    """Names starting with '_' or '.', which folder scans leave out."""
    c = _col(name)
    return c.startswith("_") | c.startswith(".")


def photo_number(name: Column | str) -> Column:
    """Integer value of the last run of digits in a name, NULL without one."""
    digits = F.regexp_extract(_col(name), "([0-9]+)[^0-9]*$", 1)
    stripped = F.ltrim(digits, F.lit("0"))
    value = F.when(stripped == "", F.lit(0).cast("bigint")).otherwise(stripped.try_cast("bigint"))
    return F.when(digits == "", F.lit(None).cast("bigint")).otherwise(value)


def reject_reserved(label: Column, reserved: str, what: Column) -> Column:
    """Pass ``label`` through, failing the query if it equals ``reserved``."""
    return F.when(label == F.lit(reserved),
                  F.raise_error(F.concat(F.lit(f"class name '{reserved}' is reserved for the rest "
                                               "side of one-against-all tasks; found at "), what))
                  ).otherwise(label)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
