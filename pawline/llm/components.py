"""Connected components of a large graph by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawline.llm.storage import stored


def _pairs(df: DataFrame, u, v) -> DataFrame:
    return df.select(F.col(u).alias("u"), F.col(v).alias("v"))


def _to_least(edges: DataFrame) -> DataFrame:
    """Each edge with `least`, the smallest of u and u's neighbours. Only one
    row per node meets the edges, so a node's edges are never gathered. Nodes are
    many, so the join shuffles them: a broadcast would pass all through the driver."""
    least = edges.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("least"))
    return edges.join(least.hint("merge"), "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of `edges` (u, v): root is the smallest node
    it is linked to, directly or through others.

    Rounds of large-star and small-star contraction keep the components and
    bring every node nearer to its root. Their number grows with the logarithm
    of the number of nodes; each round is written to the checkpoint folder.
    """
    now = stored(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                 .distinct(), "links")
    seen = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == seen:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                now.select("v", "v").distinct())
        seen = mark
        both = now.union(_pairs(now, "v", "u"))
        large = _to_least(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        small = _to_least(large)
        now = stored(_pairs(small.where("v > least"), "v", "least").union(_pairs(small, "u", "least")).distinct(),
                     "links")
