"""Column expressions over feature vectors and their text form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A clean vector file holds one JSON array: optional JSON white space, '[',
# numbers and commas with white space between them, ']', white space.  The
# character class keeps out nesting, strings, null, NaN and Infinity; the
# JSON parser then checks the number syntax and the commas.
_ARRAY_TEXT = r"^[ \t\r\n]*\[[0-9eE+\-., \t\r\n]*\][ \t\r\n]*\z"


def parse_vector_text(content: Column | str) -> Column:
    """JSON array of numbers as array<double>; NULL for anything else."""
    c = F.col(content) if isinstance(content, str) else content
    parsed = F.from_json(c, "array<double>", {"allowNonNumericNumbers": "false",
                                               "mode": "PERMISSIVE"})
    ok = (c.rlike(_ARRAY_TEXT) & parsed.isNotNull()
          & F.forall(parsed, lambda x: x.isNotNull()))
    return F.when(ok, parsed)


def vector_problem(features: Column | str, width: int) -> Column:
    """Why a stored vector is unusable: 'null_vector', 'null_element',
    'width', or NULL when it is a valid ``width``-wide vector."""
    v = F.col(features) if isinstance(features, str) else features
    return (F.when(v.isNull(), F.lit("null_vector"))
            .when(F.exists(v, lambda x: x.isNull()), F.lit("null_element"))
            .when(F.size(v) != width, F.lit("width")))


def is_valid_vector(features: Column | str, width: int) -> Column:
    v = F.col(features) if isinstance(features, str) else features
    return (v.isNotNull() & (F.size(v) == width)
            & F.forall(v, lambda x: x.isNotNull()))


def as_doubles(features: Column | str) -> Column:
    v = F.col(features) if isinstance(features, str) else features
    return v.cast("array<double>")
