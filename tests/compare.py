"""Compare a Spark result with a DuckDB result row by row."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("image_vectors", "feature_files", "photo_files", "breed_groups")


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [dict(zip(cols, r)) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, tuple):
        return list(v)
    return v


def same(a, b, rel=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(same(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, duck_rows, key, cols):
    got = {tuple(_norm(r[k]) for k in key): r for r in spark_rows}
    want = {tuple(_norm(r[k]) for k in key): r for r in duck_rows}
    assert len(got) == len(spark_rows), "duplicate keys in the result"
    assert set(got) == set(want), list(set(got) ^ set(want))[:5]
    for k, w in want.items():
        g = got[k]
        for c in cols:
            assert same(g[c], w[c]), (k, c, g[c], w[c])
