"""Mixing sources to target weights by pivotal rounding of copy numbers.

Every document of a source should appear target / source size times. The whole
part is given to all; the fractional parts are rounded so that the source's
words stay at the target: two documents trade probability, weighted by their
sizes, until one of them is certain, and the other goes on to the next. Blocks of
documents are reduced so in parallel, then what each block leaves over, until a
source has one uncertain document left.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pawline.llm.storage import stored

#: Documents whose probabilities one block rounds, on average.
BLOCK = 64


def n_words(text: Column | str) -> Column:
    """Number of runs without ASCII white space; null has none."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most_copies: float) -> DataFrame:
    """`sizes` (source, source_size, docs) with the target size of each source.

    Sources in code-point order, null last, take `weights` in turn and share the
    total size by them. A target stops at `most_copies` times its source's size
    and the excess goes to the others by weight, until none is above. So every
    target is the smaller of its limit and weight x level: with sources in the
    order in which they reach their limits, the first that stays below its own
    tells the level. One row per source passes through one task here.
    """
    everything, by_name = W.partitionBy(), W.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    sized = (sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most_copies))
             .withColumn("place", F.row_number().over(W.orderBy(F.col("limit") / F.col("weight"), "weight", "source"))))
    order = W.orderBy("place")
    full = F.coalesce(F.sum("limit").over(order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, W.unboundedFollowing))
    sized = sized.withColumn("level", (F.sum("source_size").over(everything) - full) / rest)
    first = F.min(F.when(F.col("limit") >= F.col("level") * F.col("weight"), F.struct("place", "level")))
    return sized.withColumn("first", first.over(everything)).select(
        *sizes.columns, F.least("limit", F.col("first.level") * F.col("weight")).alias("target"))


def _meet(seed: int):
    """One step in a block: the open document of `state` trades words with `x` until one is certain.

    Either way keeps the words expected of the two together, and the chance of
    each way keeps what is expected of each document.
    """
    def step(state: Column, x: Column) -> Column:
        a = state["open"]
        gain = F.least((1 - a["p"]) * a["size"], x["p"] * x["size"])
        loss = F.least(a["p"] * a["size"], (1 - x["p"]) * x["size"])
        gains = _draw(seed, a["id"], x["id"]) * (gain + loss) < loss
        certain = F.when(gains, (1 - a["p"]) * a["size"] <= x["p"] * x["size"]).otherwise(
            a["p"] * a["size"] <= (1 - x["p"]) * x["size"])
        moved = F.when(gains, gain).otherwise(-loss)

        def left(doc, p):
            return F.struct(doc["id"].alias("id"), doc["size"].alias("size"),
                            F.greatest(F.lit(0.0), F.least(F.lit(1.0), p)).alias("p"))

        done = F.struct(F.when(certain, a["id"]).otherwise(x["id"]).alias("id"), (certain == gains).alias("more"))
        rest = F.when(certain, left(x, x["p"] - moved / x["size"])).otherwise(left(a, a["p"] + moved / a["size"]))
        return F.struct(rest.alias("open"), F.concat(state["done"], F.array(done)).alias("done"))
    return step


def _draw(seed: int, *cols: Column) -> Column:
    """A number from 0 to 1 that depends on the seed and the values only."""
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(1 << 53)) / float(1 << 53)


def rounded(units: DataFrame, largest: int, seed: int) -> DataFrame:
    """(source, id, more): whether each of `units` (source, docs, id, size, p) gets one copy more.

    `docs` is the number of documents in the source and `largest` its maximum,
    which tells how many levels the reduction needs.
    """
    kind = units.schema["id"].dataType.simpleString()
    made = []
    for level in range(1, max(1, math.ceil(math.log(max(1, largest), BLOCK) - 1e-9)) + 1):
        block = F.pmod(F.xxhash64(F.lit(seed + level), "id"), F.ceil(F.col("docs") / float(BLOCK ** level)))
        start = F.struct(F.col("rows")[0].alias("open"), F.expr(f"CAST(array() AS array<struct<id:{kind},more:boolean>>)")
                         .alias("done"))
        met = (units.groupBy("source", "docs", block.alias("block"))
               .agg(F.sort_array(F.collect_list(F.struct("id", "size", "p"))).alias("rows"))
               .select("source", "docs", F.aggregate(F.expr("slice(rows, 2, size(rows))"), start, _meet(seed)).alias("s")))
        met = stored(met, "mix-level")
        made.append(met.select("source", F.expr("inline(s.done)")))
        units = met.select("source", "docs", "s.open.*")
    made.append(units.select("source", "id", (_draw(seed, F.col("id")) < F.col("p")).alias("more")))
    return reduce(DataFrame.union, made)


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
          weights: Sequence[float] = (5.0, 2.0, 1.0), most_copies: float = 3.0, seed: int = 17) -> DataFrame:
    """How often each document enters a mix in which sources have their target sizes.

    Returns one row per row of `docs`: id, source, `size` in words, `source_size`,
    `target` of its source, and `copies`. Rows that share id and source get the
    same number of copies. A document without words, such as a null text, gets
    one copy, which adds nothing to its source. The same input always gives the
    same mix; an empty table gives an empty one.
    """
    key = F.struct("source", "id")
    sized = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                               n_words(text_col).alias("size")), "mix-sizes")
    sources = stored(source_targets(sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("docs")), weights, most_copies), "mix-sources")
    named = sources.withColumnRenamed("source", "name")
    ratio = F.col("target") / F.col("source_size")
    units = (sized.where("size > 0").groupBy("id", "source").agg(F.sum("size").alias("size"))
             .join(named, F.col("source").eqNullSafe(F.col("name")))
             .select("source", "docs", "id", "size", (ratio - F.floor(ratio)).alias("p")))
    more = rounded(units, sources.agg(F.max("docs")).first()[0] or 1, seed).select(key.alias("unit"), "more")
    return (sized.withColumn("unit", key).join(more, "unit", "left")
            .join(named, F.col("source").eqNullSafe(F.col("name")))
            .select("id", "source", "size", "source_size", "target",
                    F.when(F.col("size") == 0, 1).otherwise(F.floor(ratio) + F.col("more").cast("int"))
                    .cast("int").alias("copies")))


def take_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             **options) -> DataFrame:
    """`docs` with each row as often as `mixed` says; all columns stay."""
    def unit(source, doc):
        return F.struct(F.col(source).alias("source"), F.col(doc).alias("id"))

    copies = (mixed(docs, id_col, text_col, source_col, **options).where("copies > 0")
              .select(unit("source", "id").alias("_unit"), F.expr("sequence(1, copies)").alias("_copies")).distinct())
    return (docs.withColumn("_unit", unit(source_col, id_col)).join(copies, "_unit")
            .withColumn("_copies", F.explode("_copies")).select(*docs.columns))
