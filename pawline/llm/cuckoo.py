"""A cuckoo filter: an approximate set of digests that also supports deletion."""

from __future__ import annotations

import random
from collections.abc import Iterable

import numpy as np

SLOTS = 4
MAX_KICKS = 200


class CuckooFilter:
    """Short tags of digests in buckets of four, each tag in one of two buckets.

    `contains` never misses a digest that was inserted; it errs the other way
    for about one absent digest in 8,000, so a hit has to be verified.
    """

    def __init__(self, buckets: int = 64):
        self.buckets = buckets
        self.tags = [0] * (buckets * SLOTS)

    @classmethod
    def of(cls, digests: Iterable[bytes], buckets: int = 64) -> "CuckooFilter":
        """A filter of all `digests`, doubled until every one has a place."""
        digests = list(digests)
        while buckets * SLOTS * 0.9 < len(digests):
            buckets *= 2
        while True:
            made = cls(buckets)
            if all(made.insert(d) for d in digests):
                return made
            buckets *= 2

    @classmethod
    def from_bytes(cls, data: bytes) -> "CuckooFilter":
        tags = np.frombuffer(data, "<u2").tolist()
        made = cls(len(tags) // SLOTS)
        made.tags = tags
        return made

    def to_bytes(self) -> bytes:
        return np.array(self.tags, "<u2").tobytes()

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        tag = int.from_bytes(digest[:2], "little") or 1
        first = int.from_bytes(digest[2:10], "little") % self.buckets
        return tag, first, self._other(first, tag)

    def _other(self, bucket: int, tag: int) -> int:
        return bucket ^ (tag * 0x5BD1E995 % self.buckets)  # the number of buckets is a power of two

    def contains(self, digest: bytes) -> bool:
        tag, a, b = self._places(digest)
        return tag in self.tags[a * SLOTS:(a + 1) * SLOTS] or tag in self.tags[b * SLOTS:(b + 1) * SLOTS]

    def _put(self, bucket: int, tag: int) -> bool:
        for i in range(bucket * SLOTS, (bucket + 1) * SLOTS):
            if not self.tags[i]:
                self.tags[i] = tag
                return True
        return False

    def insert(self, digest: bytes) -> bool:
        """Add a digest. False: the filter is full, and has to be made anew,
        larger, from the digests themselves."""
        tag, a, b = self._places(digest)
        if self._put(a, tag) or self._put(b, tag):
            return True
        chance, at = random.Random(tag), b
        for _ in range(MAX_KICKS):
            i = at * SLOTS + chance.randrange(SLOTS)
            tag, self.tags[i] = self.tags[i], tag
            at = self._other(at, tag)
            if self._put(at, tag):
                return True
        return False

    def delete(self, digest: bytes) -> None:
        """Remove one inserted digest."""
        tag, a, b = self._places(digest)
        for bucket in (a, b):
            for i in range(bucket * SLOTS, (bucket + 1) * SLOTS):
                if self.tags[i] == tag:
                    self.tags[i] = 0
                    return
