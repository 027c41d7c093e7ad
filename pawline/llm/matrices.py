"""Packing documents into matrices of token ids by best-fit decreasing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawline.llm.storage import TEXT_ROWS
from pawline.llm.tokens import WordTokenizer
from pawline.session import ship_package

#: Ids that a task sorts and packs at once.
BUFFER = 2_000_000


class Rooms:
    """Open rows by the room they have left, in a segment tree over all room sizes."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        at = room + self.leaves
        while at:
            self.count[at] += by
            at >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """The row with the least room for `size`, which it leaves, and that room."""
        at = size + self.leaves
        while not self.count[at]:
            while at & 1:  # a right child: go on above
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at + (not self.count[2 * at])
        room = at - self.leaves
        self._change(room, -1)
        return self.rows[room].pop(), room


def best_fit_decreasing(sizes: list[int], length: int) -> list[list[int]]:
    """Items, each of 1 to `length`, by the row they go to: largest first, each where it leaves the least room."""
    rooms, rows = Rooms(length), []
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        found = rooms.take(sizes[item])
        if found is None:
            found = len(rows), length
            rows.append([])
        row, room = found
        rows[row].append(item)
        if room > sizes[item]:
            rooms.add(room - sizes[item], row)
    return rows


def id_matrices(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                length: int = 2048, rows: int = 64, pad_id: int = 0) -> DataFrame:
    """`docs` as matrices of at most `rows` x `length` ids.

    Documents, each ended by `end_id`, are cut every `length` ids, and the pieces
    packed. One row per matrix: `matrix_id`, `n_rows`, `token_ids` and
    `position_ids` (little-endian 32-bit numbers, row by row; positions start at 0
    in every piece), `segment_ends` (cumulative lengths of the pieces, from 0) and, for each
    piece, `doc_ids` and `starts` (ids of the document before it). What pads a row is a
    piece of its own, with the start -1. A null text has only its end. An empty table gives no matrix.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    columns = ["matrix_id", "n_rows", "token_ids", "position_ids", "segment_ends", "doc_ids", "starts"]
    schema = f"""matrix_id long, n_rows int, token_ids binary, position_ids binary, segment_ends array<int>,
                 doc_ids array<{kind}>, starts array<long>"""

    def matrix(number: int, packed: list[list[int]], pieces: list[tuple]) -> tuple:
        ids, ends, owners, starts, positions = [], [0], [], [], []
        for row in packed:
            pad = length - sum(len(pieces[i][2]) for i in row)
            for doc, start, part in [pieces[i] for i in row] + [(None, -1, np.full(pad, pad_id, "<u4"))] * (pad > 0):
                ids.append(part)
                positions.append(np.arange(len(part), dtype="<u4"))
                ends.append(ends[-1] + len(part))
                owners.append(doc)
                starts.append(start)
        return number, len(packed), np.concatenate(ids).tobytes(), np.concatenate(positions).tobytes(), ends, owners, starts

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, number, pieces, held = WordTokenizer.shared(tokenizer), TaskContext.get().partitionId() << 32, [], 0

        def flush() -> Iterator[pd.DataFrame]:
            nonlocal number
            packed = best_fit_decreasing([len(p[2]) for p in pieces], length)
            for at in range(0, len(packed), rows):
                yield pd.DataFrame([matrix(number, packed[at:at + rows], pieces)], columns=columns, dtype=object)
                number += 1

        for batch in (b[at:at + TEXT_ROWS] for b in batches for at in range(0, len(b), TEXT_ROWS)):
            for doc, ids in zip(batch["id"], encoder.encode([t or "" for t in batch["text"]])):
                ids = np.append(np.frombuffer(ids, "<u4"), np.uint32(end_id))
                pieces += [(doc, at, ids[at:at + length]) for at in range(0, len(ids), length)]
                held += len(ids)
                if held >= BUFFER:
                    yield from flush()
                    pieces, held = [], 0
        if pieces:
            yield from flush()

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(pack, schema)
