"""Token ids of many texts, computed once for each word."""

from __future__ import annotations

import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words after which those not met since the last such point are forgotten.
KEPT_WORDS = 400_000


class WordTokenizer:
    """Ids of a lower-casing tokenizer whose tokens never span a space, a line
    break, or the end of a word and the punctuation after it. Ids are
    little-endian unsigned 32-bit numbers."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {"": b""}
        self.before: dict[str, bytes] = {}
        # Lower-case letters that normalising and splitting leave as they are, as the model reads them.
        letters = [chr(i) for i in range(256) if chr(i).isalpha() and chr(i).islower()]
        self.letters = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters}

    @classmethod
    @lru_cache(1)
    def shared(cls, path: str) -> "WordTokenizer":
        """One for all tasks of a worker, which so know each other's words."""
        return cls(path)

    def encode(self, texts: list[str]) -> list[bytes]:
        spaced = pc.replace_substring(pa.array(texts, "string"), "\n", " ")
        words = pc.split_pattern(spaced, " ")
        coded = words.values.dictionary_encode()
        if len(self.known) > KEPT_WORDS:
            self.before, self.known = self.known, {"": b""}
        made = [self.known.get(w) or self._word(w) for w in coded.dictionary.to_pylist()]
        # Lay out each word's ids where its occurrences stand.
        sizes = np.array([len(m) // 4 for m in made], np.int64)
        codes = coded.indices.to_numpy()
        lengths = sizes[codes]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        at = np.repeat((np.cumsum(sizes) - sizes)[codes] - ends[:-1], lengths) + np.arange(ends[-1])
        ids = np.frombuffer(b"".join(made), "<u4")[at].tobytes()
        bounds = (ends[words.offsets.to_numpy()] * 4).tolist()
        return [ids[a:b] for a, b in zip(bounds, bounds[1:])]

    def _word(self, word: str) -> bytes:
        """In Latin-1, a word in lower case and the punctuation after it, which many words share, can go apart."""
        found = self.before.get(word)
        if found is None and word:
            body = word.rstrip(string.punctuation)
            if body and body[-1].isalpha() and max(word) <= "\xff" and "<|" not in word:
                found = self._part(body.lower()) + self._part(word[len(body):])
        self.known[word] = found = self._ids(word) if found is None else found
        return found

    def _part(self, part: str) -> bytes:
        found = self.known.get(part)
        if found is None:
            found = self.known[part] = self.before.get(part) or self._ids(part)
        return found

    def _ids(self, part: str) -> bytes:
        if part.isalpha() and part.islower() and max(part) <= "\xff":
            ids = [t.id for t in self.tokenizer.model.tokenize(part.translate(self.letters))]
        else:
            ids = self.tokenizer.encode(part, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()
