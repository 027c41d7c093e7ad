"""The trie of conversations that open with the same turns.

The trie is built as van Emde Boas laid trees out: all sequences are cut at half the
greatest depth, equal halves get one name, and the halves are tries again: an upper
one of the distinct cut prefixes, and below each of them a lower one of what follows.
All tries of a level are cut in the same Spark jobs, so a depth of d takes log2(d)
levels. Then totals are grafted upward: each lower trie adds its sum to the node it
hangs from, largest tries first.

Sequences are rows of one turn, never arrays, so neither a long conversation nor
one that many copies share has to fit into a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pawline.llm.storage import stored, stored_texts

#: Turns of a conversation that are put in order together.
TURNS_TOGETHER = 1024
#: Conversation ids that are joined into one text at once.
IDS_TOGETHER = 4096


def _digest(*parts: Column) -> Column:
    return F.unhex(F.sha2(F.concat(*parts), 256))


def numbered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, at, name, bytes) for rows of (conv_id, turn, role, text).

    `at` numbers a conversation's turns from 0 by `turn`, null first, then by role
    and text; `name` is the same for turns with equal role and text, and `bytes`
    the text's size in UTF-8. A null role or text counts as empty. Rows without a
    conversation are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", role.alias("role"), F.substring(text, 1, 64).alias("opening"),
        _digest(F.octet_length(role).cast("string"), F.lit(":"), role, text).alias("name"),
        F.octet_length(text).cast("long").alias("bytes"),
        F.coalesce(F.floor(F.col("turn") / TURNS_TOGETHER), F.lit(-1 << 62)).alias("part"))
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("conv_id", "part").agg(F.count("*").alias("n"))
             .select("conv_id", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    order = Window.partitionBy("conv_id", "part").orderBy(F.asc_nulls_first("turn"), "role", "opening", "name")
    return rows.join(parts, ["conv_id", "part"]).select(
        "conv_id", (F.col("first") + F.row_number().over(order) - 1).alias("at"), "name", "bytes")


def _blocks(turns: DataFrame, levels: int) -> list[DataFrame]:
    """For each level k the names of all whole, aligned stretches of 2**k turns."""
    found = [turns.select("conv_id", F.col("at").alias("block"), F.col("name").alias("part"))]
    for _ in range(1, levels):
        pairs = found[-1].groupBy("conv_id", F.expr("block div 2").alias("block")).agg(
            F.min_by("part", "block").alias("a"), F.max_by("part", "block").alias("b"), F.count("*").alias("n"))
        found.append(stored(pairs.where("n = 2").select("conv_id", "block", _digest(F.col("a"), F.col("b")).alias("part")),
                            "turn-blocks"))
    return found


def _cut(now: DataFrame, blocks: DataFrame, half: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Cut all tries of a level at `half` their depth.

    A row of `now` is a sequence in a trie: `path` lists the cuts it lies below,
    the trie's root last; `n` conversations share it down to `length`; `whole`
    marks those that stand for themselves and end there.

    Returns the rows of the next level, the named nodes at the cuts, and the
    conversations that end at them.
    """
    top, cut = F.element_at("path", -1), F.element_at("path", -1)["depth"] + half
    rows = stored(
        now.withColumn("block", F.floor(top["depth"] / half)).join(blocks, ["conv_id", "block"], "left")
        .select("path", "conv_id", "n", "whole", "length", cut.alias("depth"),
                _digest(top["key"], F.col("part")).alias("key")), "cut-tries")
    long = rows.where("key IS NOT NULL")
    named = stored(long.groupBy("path", "depth", "key").agg(F.min("conv_id").alias("conv_id"), F.sum("n").alias("n")),
                   "cut-prefixes")
    columns = ["path", "conv_id", "n", "whole", "length"]
    upper = named.select("path", "conv_id", "n", F.lit(False).alias("whole"), F.col("depth").alias("length"))
    lower = long.where("length > depth").withColumn("path", F.array_append("path", F.struct("depth", "key")))
    return (upper.union(rows.where("key IS NULL").select(columns)).union(lower.select(columns)),
            named.select("depth", "key", "conv_id"),
            long.where("whole AND length = depth").select("depth", "key", "conv_id"))


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of texts that come in parts, the parts of a node in order."""
    at, running = None, None

    def done(rows: list[tuple]) -> pa.RecordBatch:
        depth, key, digest = zip(*rows) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(depth, pa.int64()), pa.array(key, pa.binary()),
                                           pa.array(digest, pa.string())], ["depth", "key", "ends_sha256"])

    for batch in batches:
        found = []
        for depth, key, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if (depth, key) == at:
                running.update(b"," + ids.encode())
                continue
            if running:
                found.append((*at, running.hexdigest()))
            at, running = (depth, key), hashlib.sha256(ids.encode())
        yield done(found)
    if running:
        yield done([(*at, running.hexdigest())])


def _end_hashes(ends: DataFrame) -> DataFrame:
    """For each node the hash of the ids that end there, ascending and joined by commas."""
    parts = (ends.groupBy("depth", "key", F.floor(F.col("conv_id") / IDS_TOGETHER).alias("part"))
             .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    return stored_texts(parts.repartition("depth", "key").sortWithinPartitions("depth", "key", "part")
                        .select("depth", "key", "ids")
                        .mapInArrow(_hashes, "depth long, key binary, ends_sha256 string"), "trie-ends")


def _grafted(nodes: DataFrame, levels: int) -> DataFrame:
    """`nodes` with `n_leaves` and `saved_tokens` summed over each node's subtree."""
    for level in reversed(range(levels)):
        half = 1 << level
        # The cut of this level that a node lies below, if it lies below one.
        cut = F.filter("path", lambda p: F.expr(f"{half}L") == p["depth"].bitwiseAND(-p["depth"]))
        sums = (nodes.withColumn("cut", F.get(cut, F.lit(0))).where("cut IS NOT NULL")
                .groupBy(F.col("cut.depth").alias("depth"), F.col("cut.key").alias("key"))
                .agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved")))
        nodes = stored(nodes.join(sums, ["depth", "key"], "left")
                       .withColumn("n_leaves", F.expr("n_leaves + coalesce(more_leaves, 0)"))
                       .withColumn("saved_tokens", F.expr("saved_tokens + coalesce(more_saved, 0)"))
                       .drop("more_leaves", "more_saved"), "trie-totals")
    return nodes


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of conversations, given `numbered_turns`.

    A node at depth d stands for a distinct sequence of d first turns. `conv_id` is
    its smallest conversation, which with `depth` names the node, and
    `parent_conv_id` its parent's, null for the root. `n_convs` conversations open
    with it, `n_children` nodes follow it and `n_leaves` of those below it, itself
    included, have none. `saved_tokens` counts the bytes of text that its subtree
    holds once and the conversations again. `ends_sha256` hashes the ids, ascending
    and joined by commas, of the conversations that end there.

    `conversations` (conv_id) names those without any turn, which end at the root;
    each id counts once. Without conversations there is no root either.
    """
    turns = stored(turns, "numbered-turns")
    lengths = turns.groupBy("conv_id").agg(F.count("*").alias("length"))
    levels = (lengths.agg(F.max("length")).first()[0] or 0).bit_length()
    now = lengths.select(F.expr("array(named_struct('depth', 0L, 'key', X''))").alias("path"), "conv_id",
                         F.lit(1).cast("long").alias("n"), F.lit(True).alias("whole"), "length")
    every = turns.select("conv_id")
    every = (every.union(conversations.select("conv_id")) if conversations else every).distinct()
    empty = every.join(lengths, "conv_id", "left_anti")
    ends, names = [empty.select(F.lit(0).cast("long").alias("depth"), F.expr("X''").alias("key"), "conv_id")], []
    blocks = _blocks(turns, levels)
    for level in reversed(range(levels)):
        now, named, ended = _cut(now, blocks[level], 1 << level)
        names.append(named)
        ends.append(ended)
    hashes = _end_hashes(reduce(DataFrame.union, ends))
    top = every.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = top.select(F.lit(0).cast("long").alias("depth"), F.expr("X''").alias("key"), "conv_id", "n_convs",
                      F.lit(None).cast("long").alias("parent_conv_id"))
    if not names:
        nodes = root.selectExpr("*", "0L AS n_children", "1L AS n_leaves", "0L AS saved_tokens")
    else:
        nodes = _nodes(now, reduce(DataFrame.union, names), turns, root, levels)
    none = hashlib.sha256(b"").hexdigest()
    return nodes.join(hashes, ["depth", "key"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256"))


def _nodes(found: DataFrame, names: DataFrame, turns: DataFrame, root: DataFrame, levels: int) -> DataFrame:
    """All nodes with their parents and totals, from the tries of one turn that all cuts lead to."""
    parent = F.element_at("path", -1)
    rows = stored(found.select("path", "conv_id", F.col("n").alias("n_convs"), (parent["depth"] + 1).alias("depth"),
                               parent["depth"].alias("above"), parent["key"].alias("above_key")), "trie-nodes")
    children = rows.groupBy(F.col("above").alias("depth"), F.col("above_key").alias("key")).agg(
        F.count("*").alias("n_children"))
    parents = names.union(root.select("depth", "key", "conv_id")).select(
        F.col("depth").alias("above"), F.col("key").alias("above_key"), F.col("conv_id").alias("parent_conv_id"))
    sizes = turns.select("conv_id", (F.col("at") + 1).alias("depth"), "bytes")
    nodes = stored(
        rows.join(names, ["depth", "conv_id"]).join(sizes, ["depth", "conv_id"]).join(parents, ["above", "above_key"])
        .join(children, ["depth", "key"], "left")
        .select("depth", "key", "path", "conv_id", "parent_conv_id", "n_convs",
                F.coalesce("n_children", F.lit(0)).alias("n_children"),
                F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("n_leaves"),
                ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens")), "trie-nodes")
    nodes = _grafted(nodes, levels)
    sums = nodes.where("depth = 1").agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
                                        F.sum("saved_tokens").alias("saved_tokens"))
    columns = ["depth", "key", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return nodes.select(columns).union(root.crossJoin(sums).select(columns))
