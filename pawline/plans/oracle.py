"""DuckDB SQL that states what some queries return, for checking them.

Each query's SQL lives in a ``.sql`` file beside this module, named after
the query; the views it reads are the tables under their own names.
"""

from __future__ import annotations

import os

_HERE = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def sql_checks() -> dict[str, str]:
    out = {}
    if os.path.isdir(_HERE):
        for f in sorted(os.listdir(_HERE)):
            if f.endswith(".sql"):
                with open(os.path.join(_HERE, f), encoding="utf-8") as fh:
                    out[f[:-4]] = fh.read()
    return out
