"""Near-duplicate detection by SimHash fingerprints and covering-code anchors.

Two 64-bit fingerprints at most four bits apart differ in at most two bits in
one of their 32-bit halves. Anchors of a half are the words of a Hamming code on
31 bits, beside the free last bit: every half lies within one bit, the covering
radius, of an anchor. Halves two bits apart share a midpoint one bit from each,
whose anchor is thus within radius plus one bit of both. So each fingerprint
goes to all anchors at that distance, 17 for a half, and only fingerprints
that meet at an anchor are compared.

Anchors, fingerprints and groups are as many as the texts. Their joins ask for a
merge: as broadcasts, tables that are small when compressed would fill the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawline.llm.components import connected_components
from pawline.llm.storage import stored, stored_texts
from pawline.session import ship_package

SEED = 42
MAX_BITS = 4
#: Fingerprints that are compared at once; an anchor with more is dealt out in pairs of blocks.
BLOCK = 4096


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the word shingles of a text, ASCII letters in lower case; without words zero."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends)], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[at:at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """The id and `print`, the fingerprint as a signed long, of every row."""
    ship_package(docs.sparkSession)

    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    made = F.pandas_udf(of_texts, "long")
    return stored_texts(docs.select(F.col(id_col), made(F.col(text_col)).alias("print")), "fingerprints")


def anchored(prints: DataFrame) -> DataFrame:
    """One row per fingerprint and anchor within reach: (anchor, print)."""
    halves = prints.select("print", F.expr("""inline(array(struct(0L AS side, print & 4294967295L AS half),
                                                     struct(1L AS side, shiftrightunsigned(print, 32) AS half)))"""))
    # Position of the bit between a half and its nearest code word; 0: it is one.
    off = " + ".join(f"{1 << k} * (bit_count(half & {sum(1 << i - 1 for i in range(1, 32) if i >> k & 1)}L) % 2)"
                     for k in range(5))
    flip = "CASE WHEN {0} = 0 THEN 0L ELSE shiftleft(1L, {0} - 1) END"
    near = f"""concat(array(half ^ ({flip.format("off")}), half ^ ({flip.format("off")}) ^ 2147483648L),
                      transform(filter(sequence(1, 31), i -> i < (i ^ off)),
                                i -> half ^ shiftleft(1L, i - 1) ^ shiftleft(1L, (i ^ off) - 1)))"""
    return (halves.withColumn("off", F.expr(f"CAST({off} AS INT)"))
            .select("print", "side", F.explode(F.expr(near)).alias("anchor"))
            .select((F.col("anchor") + F.col("side") * F.lit(1 << 32)).alias("anchor"), "print"))


def _forest(prints: np.ndarray, bits: int) -> tuple[list, list]:
    """Links that connect what is within `bits` of each other, one per print joined."""
    left, a, b = np.unique(prints), [], []
    while len(left):
        todo, left = [left[0]], left[1:]
        while todo and len(left):
            at = todo.pop()
            near = np.bitwise_count(left ^ at) <= bits
            if near.any():
                a += [at] * int(near.sum())
                b += left[near].tolist()
                todo += list(left[near])
                left = left[~near]
    return a, b


def _links(keys: np.ndarray, prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within groups of equal, adjacent keys: small groups side by side, large ones singly."""
    starts = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]).any(axis=1))))
    sizes = np.diff(np.append(starts, len(keys)))
    a, b = [], []
    group = np.repeat(np.where(sizes <= 16, np.arange(len(sizes)), -1), sizes)
    for step in range(1, 16):
        at = np.flatnonzero((group[:-step] == group[step:]) & (group[step:] >= 0)) if len(group) > step else []
        if not len(at):
            break
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= bits]
        a.append(prints[near])
        b.append(prints[near + step])
    for at in np.flatnonzero(sizes > 16):
        x, y = _forest(prints[starts[at]:starts[at] + sizes[at]], bits)
        a.append(np.array(x, "u8"))
        b.append(np.array(y, "u8"))
    return (np.concatenate(a), np.concatenate(b)) if a else (prints[:0], prints[:0])


def near_links(prints: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """Links (u, v) that connect all distinct fingerprints at most `bits` (up to 4) apart.

    Within a group of many near copies the links form a tree, not all pairs.
    An anchor with many fingerprints is dealt out over tasks: its rows fall into
    blocks, and each pair of blocks is compared by itself.
    """
    if not 0 <= bits <= MAX_BITS:
        raise ValueError(f"bits must be from 0 to {MAX_BITS}")
    ship_package(prints.sparkSession)
    rows = anchored(prints)
    shared = rows.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    met = (rows.join(shared.hint("merge"), "anchor").withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
           .withColumn("own", F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int"))
           .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
           .select("anchor", F.least("own", "other").cast("long").alias("low"),
                   F.greatest("own", "other").cast("long").alias("high"), "print"))
    keys = ["anchor", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((0, 4), np.int64)
        for batch in batches:
            rows = np.concatenate((rest, np.stack([c.to_numpy() for c in batch.columns], axis=1)))
            before = np.flatnonzero((rows[:, :3] != rows[-1:, :3]).any(axis=1))
            cut = before[-1] + 1 if len(before) else 0
            rest = rows[cut:]  # the last group may go on in the next batch
            if cut:
                yield linked(rows[:cut])
        if len(rest):
            yield linked(rest)

    def linked(rows: np.ndarray) -> pa.RecordBatch:
        u, v = _links(rows[:, :3], rows[:, 3].astype("u8"), bits)
        return pa.RecordBatch.from_arrays([pa.array(u.astype("i8")), pa.array(v.astype("i8"))], ["u", "v"])

    return met.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "u long, v long").distinct()


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                bits: int = MAX_BITS) -> DataFrame:
    """Groups of documents whose fingerprints are linked by steps of at most `bits` differing bits.

    Returns one row per row of `docs`: the id, `fingerprint` as 16 hex digits
    and `component_id`, the smallest id in the group. Texts without words, null
    among them, have the fingerprint zero and are linked like any other. A row
    without an id takes part; the group's id is null only if no row has one.
    An empty table gives an empty result.
    """
    prints = fingerprints(docs, id_col, text_col, shingle_words)
    distinct = stored(prints.groupBy("print").agg(F.min(id_col).alias("least_id")), "distinct-fingerprints")
    roots = connected_components(near_links(distinct.select("print"), bits))
    placed = (distinct.join(roots.hint("merge"), distinct["print"] == roots["node"], "left")
              .select("print", "least_id", F.coalesce("root", "print").alias("root")))
    named = placed.groupBy("root").agg(F.min("least_id").alias("component_id"))
    groups = stored(placed.join(named.hint("merge"), "root").select("print", "component_id"), "near-copy-groups")
    return prints.join(groups.hint("merge"), "print").select(
        id_col, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                     bits: int = MAX_BITS) -> DataFrame:
    """`docs` without those that `near_copies` groups with a smaller id; all columns stay.

    Rows without an id stay, as nothing names them; rows that share an id stay or go together.
    """
    groups = near_copies(docs, id_col, text_col, shingle_words, bits)
    gone = groups.where(F.col(id_col) > F.col("component_id")).select(id_col).distinct()
    return docs.join(gone.hint("merge"), id_col, "left_anti").select(*docs.columns)
