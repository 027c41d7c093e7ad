"""Packing documents into training sequences with a few open windows.

Each partition keeps a fixed number of windows open. A document's rest goes
whole into the window where it leaves the least room. When it fits in none, its
head completes the fullest window, which is emitted. What stays open at the end of
all partitions is merged into further sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawline.llm.storage import stored_texts
from pawline.llm.tokens import WordTokenizer
from pawline.session import ship_package

WIDTH = 4  # bytes of an id
#: Partitions whose open windows one task merges.
MERGED = 64


class Windows:
    """Open windows of `length` ids; complete ones come out as rows with their sequence number."""

    def __init__(self, length: int, most_open: int, first_id: int):
        self.length, self.most_open, self.next_id = length, most_open, first_id
        self.open: list[list] = []  # [room, pieces]
        self.rows: list[tuple] = []

    def emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            self.rows.append((*piece, self.next_id, offset))
            offset += len(piece[-1]) // WIDTH
        self.next_id += 1

    def add(self, doc, start: int, total: int, ids: bytes) -> None:
        """Place a document's ids, of which `start` came before."""
        while ids:
            n = len(ids) // WIDTH
            fits = [w for w in self.open if w[0] >= n]
            if fits:
                window = min(fits, key=lambda w: w[0])
            elif n >= self.length:
                window = [self.length, []]
            elif len(self.open) < self.most_open:
                window = [self.length, []]
                self.open.append(window)
            else:
                window = min(self.open, key=lambda w: w[0])
            put = min(n, window[0])
            window[0] -= put
            window[1].append((doc, start, total, ids[:put * WIDTH]))
            if not window[0]:
                self.emit(window[1])
                self.open = [w for w in self.open if w is not window]
            ids, start = ids[put * WIDTH:], start + put

    def merge(self) -> None:
        """Emit all that is open: full sequences, then ever shorter ones whose
        lengths are powers of two and so need no padding."""
        pieces = [p for _, window in sorted(self.open, key=lambda w: w[0]) for p in window]
        left = sum(len(p[-1]) for p in pieces) // WIDTH
        self.open = []
        while left:
            room = min(self.length, 1 << left.bit_length() - 1)
            left, taken = left - room, []
            while room:
                doc, start, total, ids = pieces.pop(0)
                put = min(room, len(ids) // WIDTH)
                taken.append((doc, start, total, ids[:put * WIDTH]))
                if put * WIDTH < len(ids):
                    pieces.insert(0, (doc, start + put, total, ids[put * WIDTH:]))
                room -= put
            self.emit(taken)


def packed(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
           length: int = 2048, open_windows: int = 32) -> DataFrame:
    """`docs` as pieces of sequences of at most `length` ids (a power of two).

    A document's ids are those of its text by the file `tokenizer`, which every
    executor can read, and `end_id`; a null text has only the latter. Returns one
    row per piece: the id, `start` (ids of the document before it), `length`,
    `doc_tokens`, `sequence_id`, `offset` in the sequence and `token_ids`, as
    little-endian unsigned 32-bit numbers. Repeated rows are packed as often as
    they occur. Only the last sequences are shorter than `length`.
    """
    if length & length - 1:
        raise ValueError("length must be a power of two")
    ship_package(docs.sparkSession)
    columns = [id_col, "start", "doc_tokens", "token_ids", "sequence_id", "offset"]
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, start long, doc_tokens long, token_ids binary, sequence_id long, offset long, part int"

    def frame(rows: list[tuple], part: int) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=columns, dtype=object).assign(part=part)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        encoder, windows = WordTokenizer.shared(tokenizer), Windows(length, open_windows, part << 32)
        end = end_id.to_bytes(WIDTH, "little")
        for batch in batches:
            for doc, ids in zip(batch["id"], encoder.encode([t or "" for t in batch["text"]])):
                windows.add(doc, 0, len(ids) // WIDTH + 1, ids + end)
            yield frame(windows.rows, part)
            windows.rows = []
        yield frame([(*piece, None, None) for _, pieces in windows.open for piece in pieces], part)

    def merge(left: pd.DataFrame) -> pd.DataFrame:
        group = int(left["part"].iloc[0]) // MERGED
        windows = Windows(length, open_windows, (1 << 62) + (group << 32))
        windows.open = [[0, list(zip(left[id_col], left["start"], left["doc_tokens"], left["token_ids"]))]]
        windows.merge()
        return frame(windows.rows, group)

    made = stored_texts(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                        .mapInPandas(pack, schema), "packed")
    merged = made.where("sequence_id IS NULL").groupBy(F.floor(F.col("part") / MERGED)).applyInPandas(merge, schema)
    return made.where("sequence_id IS NOT NULL").union(merged).select(
        id_col, "start", (F.octet_length("token_ids") / WIDTH).cast("long").alias("length"), "doc_tokens",
        "sequence_id", "offset", "token_ids")
