"""Reproducible hash buckets for splitting examples."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_bucket(id_col: Column | str, seed: int) -> Column:
    """0..99 bucket of an id: the first 8 hex digits of md5('<seed>:<id>')
    read as an unsigned integer, modulo 100.

    It depends only on the seed and the id's UTF-8 bytes, so every task,
    run and partitioning sees the same split.
    """
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(f"{seed}:"), c))
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (h % 100).cast("int")
