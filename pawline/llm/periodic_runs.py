"""Passages that repeat with a period, found in the suffix arrays of whole texts.

A run is a stretch of words that repeats at least three times with the same period
and that no neighbouring word extends. The last two periods of a run of period d
start at suffixes i and i + d that share exactly d words: a branching square. Both
lie in the same interval of the longest-common-prefix (LCP) array, on two sides of
a boundary of depth d. So for every boundary only the suffixes of its smaller side
are looked at, and the inverse suffix array (ISA) tells whether i + d or i - d lies
on the other side. Rotating a square to the left as far as it goes gives its run.

Suffix arrays are built for many texts at once by prefix doubling. The ranks of
each step are kept: they compare passages of any length, so LCP values and
rotations need no search over words.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawline.llm.storage import stored_texts
from pawline.session import ship_package

#: A run has this many words and this many periods at least.
LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Texts are searched together until they have this many words; a longer text is searched alone.
WORDS_AT_ONCE = 500_000
#: Suffixes of smaller sides that are looked up at once.
SUFFIXES_AT_ONCE = 2_000_000

SCHEMA = ("n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, "
          "collapsed_sha256 string")


def _groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts by `keys`, and for each place in it where its group of equal keys starts."""
    order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0], kind="stable")
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.any([k[order[1:]] != k[order[:-1]] for k in keys], axis=0)
    return order, np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))


def _stretches(piece: np.ndarray, word: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The stretches of words that can hold a run, each as a piece of its own.

    Every word of a run occurs in it once a period, so a word that its piece holds
    less often than that ends a stretch.
    """
    while len(word):
        order, first = _groups(piece * (int(word.max()) + 1) + word)
        often = np.empty(len(word), bool)
        often[order] = np.bincount(first, minlength=len(order))[first] >= LEAST_PERIODS
        new = np.ones(len(word), bool)
        new[1:] = (piece[1:] != piece[:-1]) | ~often[1:] | ~often[:-1]
        cut = np.cumsum(new) - 1
        keep = often & (np.bincount(cut)[cut] >= LEAST_WORDS)
        if keep.all():
            return cut, word, at
        piece, word, at = cut[keep], word[keep], at[keep]
    return piece, word, at


class _Suffixes:
    """Suffix array of words in pieces; a suffix ends with its piece."""

    def __init__(self, piece: np.ndarray, word: np.ndarray):
        n = len(word)
        order, first = _groups(piece * (int(word.max()) + 1) + word)
        rank = np.empty(n + 1, np.int32)
        rank[order], rank[n] = first, -1
        self.array, self.ranks = order.astype(np.int32), [rank]
        ends = np.append(np.flatnonzero(np.diff(piece)) + 1, n)
        end = ends[np.searchsorted(ends, np.arange(n), side="right")].astype(np.int32)
        open_ = order[np.bincount(first, minlength=n)[first] > 1]
        step = 1
        while len(open_):
            rank = self.ranks[-1]
            after = open_ + step
            after = np.where(after < end[open_], rank[np.minimum(after, n)], -1)
            moved, first = _groups(rank[open_].astype(np.int64) * (n + 1) + after + 1)
            open_ = open_[moved]
            # Suffixes that agreed so far hold adjacent places, from their old rank on.
            old = rank[open_]
            start = np.maximum.accumulate(np.where(np.append(True, old[1:] != old[:-1]), np.arange(len(old)), 0))
            self.array[old + np.arange(len(old)) - start] = open_
            rank = rank.copy()
            rank[open_] = old + first - start
            self.ranks.append(rank)
            open_ = open_[np.bincount(first, minlength=len(first))[first] > 1]
            step *= 2

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words the suffixes a and b share at their start."""
        n, length = len(self.array), np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.ranks))):
            rank = self.ranks[k]
            x, y = rank[np.minimum(a + length, n)], rank[np.minimum(b + length, n)]
            length += np.where((x == y) & (x >= 0), 1 << k, 0)
        return length

    def shared_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words just before a equal those just before b, a < b."""
        length = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.ranks))):
            x = a - length - (1 << k)
            same = self.ranks[k][np.maximum(x, 0)] == self.ranks[k][np.maximum(x + b - a, 0)]
            length += np.where((x >= 0) & same, 1 << k, 0)
        return length


def _sides(depth: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each boundary of an LCP array, where the interval that it splits in two starts and ends.

    Boundaries of one depth split their interval one after the other, so two
    suffixes are parted by exactly one boundary, whose depth is what they share.
    """
    start, end, waiting = [0] * len(depth), [len(depth)] * len(depth), []
    for at, d in enumerate(depth):
        same = None
        while waiting and depth[waiting[-1]] >= d:
            last = waiting.pop()
            end[last] = at
            if depth[last] == d:
                same = start[last]
        start[at] = same if same is not None else waiting[-1] if waiting else 0
        waiting.append(at)
    return np.array(start, np.int64), np.array(end, np.int64)


def _squares(suffixes: _Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every branching square."""
    array, isa = suffixes.array, suffixes.ranks[-1]
    n = len(array)
    depth = np.zeros(n, np.int64)
    depth[1:] = suffixes.shared(array[:-1], array[1:])
    low, high = _sides(depth.tolist())
    middle = np.flatnonzero(depth)
    low, high, depth = low[middle], high[middle], depth[middle]
    left = middle - low <= high - middle
    first, size = np.where(left, low, middle), np.where(left, middle - low, high - middle)
    other, other_end = np.where(left, middle, low), np.where(left, high, middle)
    starts, periods, total, a = [], [], np.cumsum(size), 0
    while a < len(size):
        b = max(a + 1, int(np.searchsorted(total, (total[a - 1] if a else 0) + SUFFIXES_AT_ONCE, side="right")))
        of = np.repeat(np.arange(a, b), size[a:b])
        place = np.arange(len(of)) - np.repeat(np.cumsum(size[a:b]) - size[a:b], size[a:b]) + first[of]
        i, d = array[place].astype(np.int64), depth[of]
        for j in (i + d, i - d):
            met = np.where((j >= 0) & (j < n), isa[np.clip(j, 0, n - 1)], -1)
            found = (met >= other[of]) & (met < other_end[of])
            starts.append(np.minimum(i, j)[found])
            periods.append(d[found])
        a = b
    return (np.concatenate(starts), np.concatenate(periods)) if starts else (low, low)


def runs(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """All runs of texts laid end to end: rows (first word, length, smallest period), in order.

    `words` holds a number for each word, equal for equal words; `text` the number
    of the text that it is in, never falling.
    """
    piece, word, at = _stretches(text.astype(np.int64), words.astype(np.int64), np.arange(len(words)))
    if not len(word):
        return np.empty((0, 3), np.int64)
    suffixes = _Suffixes(piece, word)
    start, period = _squares(suffixes)
    before = suffixes.shared_before(start, start + period)
    length = before + 2 * period
    found = np.stack([at[start - before], length, period], axis=1)
    found = found[length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)]
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    # A run also repeats with the multiples of its period.
    new = np.ones(len(found), bool)
    new[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    found = found[new]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def _described(words: list[bytes], found: np.ndarray) -> tuple:
    """The columns of `SCHEMA` for one text and its runs."""
    if not len(found):
        return 0, None, None, None, None, _sha256(b""), _sha256(b" ".join(words))
    rows = found.tolist()
    start, length, period = min(rows, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]))
    kept = np.ones(len(words), bool)
    for a, n, p in rows:
        kept[a + p:a + n] = False
    listed = "".join(f"{a},{n},{p}\n" for a, n, p in rows)
    return (len(rows), start, length, period, 1000 * length // period, _sha256(listed.encode()),
            _sha256(b" ".join([words[i] for i in np.flatnonzero(kept)])))


def _searched(texts: list[list[bytes]]) -> list[tuple]:
    number = defaultdict(count().__next__)
    sizes = np.array([len(t) for t in texts])
    words = np.fromiter(map(number.__getitem__, chain.from_iterable(texts)), np.int64, int(sizes.sum()))
    found = runs(words, np.repeat(np.arange(len(texts)), sizes))
    starts = np.cumsum(sizes) - sizes
    cuts = np.searchsorted(found[:, 0], np.append(starts, sizes.sum())) if len(texts) else []
    return [_described(t, found[a:b] - [s, 0, 0]) for t, s, a, b in zip(texts, starts, cuts, cuts[1:])]


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in SCHEMA.split(", ")]

    def searched(ids: pa.Array, texts: list[list[bytes]]) -> pa.RecordBatch:
        columns = zip(*_searched(texts))
        types = [pa.string() if n.endswith("sha256") else pa.int64() for n in names]
        return pa.RecordBatch.from_arrays([ids, *(pa.array(c, t) for c, t in zip(columns, types))], ["id", *names])

    for batch in batches:
        texts, size, first = [], 0, 0
        for text in batch.column(1):
            texts.append((text.as_py() or "").encode("utf-8", "surrogatepass").split())
            size += len(texts[-1])
            if size >= WORDS_AT_ONCE:
                yield searched(batch.column(0).slice(first, len(texts)), texts)
                texts, size, first = [], 0, first + len(texts)
        if texts:
            yield searched(batch.column(0).slice(first, len(texts)), texts)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs` with what repeats periodically in its whole text.

    Words are what ASCII white space parts. Returned are the id, `n_runs`, and of
    the run with most periods `start` (number of its first word), `length`,
    `period` and `exponent_milli` (a thousand times length by period); of runs
    with as many periods the first counts, and without a run these four are null.
    `runs_sha256` is the digest of all runs as lines `start,length,period`,
    `collapsed_sha256` that of the text with one period of each run, its words
    joined by single spaces. A null text counts as empty. Rows with the same id
    are separate texts, and an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return stored_texts(rows.mapInArrow(_batches, f"id {id_type}, {SCHEMA}"), "periodic-runs").withColumnRenamed(
        "id", id_col)
