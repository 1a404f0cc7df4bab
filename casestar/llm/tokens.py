"""Token ids of whole texts, with each distinct word encoded once a worker.

The tokenizers this serves drop white space and split at it before they merge,
so a text's ids are those of its words in a row.  Words are told apart by
64-bit hashes under a random key of the worker, the tokenizers library encodes
the ones not met before, and the ids are laid out with NumPy.  ``TextEncoder`` checks on loading that
the tokenizer is of this kind and otherwise encodes every text as it is.
"""

from __future__ import annotations

import os
import secrets
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from casestar.llm.words import SPACED, WordRule, words_of

# Words kept with their ids in a worker; when full, the memory starts anew.
MOST_WORDS = 2_000_000
_FOLDED = WordRule(SPACED.separators, lower=True)
_AT_ONCE = 10_000
_SAMPLES = ("Two wörds, it's", " a\tb\n12 3.5e-7 ", "x<|y|> ", "ﬁ É ǅ z", "don't  STOP!")


def _gather(ids: np.ndarray, first: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the given rows one after the other, and where each begins."""
    count = first[rows + 1] - first[rows]
    ends = np.concatenate([[0], np.cumsum(count)])
    return ids[np.arange(ends[-1]) + np.repeat(first[rows] - ends[:-1], count)], ends


class TextEncoder:
    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.by_word = all(self._ids(t) == [i for w in t.split() for i in self._ids(w)] for t in _SAMPLES)
        self.folds = self.by_word and self._ids("ABC De") == self._ids("abc de")
        self.stops_apart = self.by_word and self._ids("Abc.,") == self._ids("Abc") + self._ids(".,")
        self.key = secrets.randbits(64)
        self._forget()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        # Hashes of the words met, ascending, and each one's place in ``first``.
        self.hashes = np.zeros(0, np.uint64)
        self.places = np.zeros(0, np.int64)
        self.first = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _rows(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each word, -1 for words not met."""
        if not len(self.hashes):
            return np.full(len(hashes), -1, np.int64)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.places[at], -1)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [np.zeros(0, np.uint32)], [0]
        # Few at a time: an encoding holds much more than the ids.
        for k in range(0, len(texts), _AT_ONCE):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts[k : k + _AT_ONCE], add_special_tokens=False)]
            counts += map(len, found)
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
        return np.concatenate(ids), np.cumsum(counts, dtype=np.int64)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_encode``; a stop or comma behind a letter is a word of its own, so its stem is encoded once."""
        if not self.stops_apart:
            return self._encode(words)
        stems = [w.rstrip(".,") for w in words]
        stems = [s if s and s[-1].isalpha() else w for s, w in zip(stems, words, strict=True)]
        parts = [(s, w[len(s) :]) for s, w in zip(stems, words, strict=True)]
        place = {x: k for k, x in enumerate(dict.fromkeys(chain.from_iterable(parts)))}
        ids, first = self._encode(list(place))
        part = np.fromiter((place[x] for x in chain.from_iterable(parts)), np.int64, 2 * len(parts))
        ids, ends = _gather(ids, first, part)
        return ids, ends[::2]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row and where each text's begin; null is empty."""
        texts = texts.cast(pa.large_string()).fill_null("")
        if not self.by_word:
            return self._encode(texts.to_pylist())
        # Folding case only makes words meet; it must not make up a special token.
        folded = self.folds and not pc.any(pc.match_substring(texts, "<|")).as_py()
        words = words_of(texts, _FOLDED if folded else SPACED, self.key)
        distinct, sample, place = np.unique(words.hashes, return_index=True, return_inverse=True)
        rows = self._rows(distinct)
        if len(self.hashes) + np.count_nonzero(rows < 0) > MOST_WORDS:
            self._forget()
            rows = self._rows(distinct)
        new = np.flatnonzero(rows < 0)
        if len(new):
            spans = zip(words.starts[sample[new]], words.ends[sample[new]], strict=True)
            ids, first = self._encode_words([words.data[a:b].tobytes().decode() for a, b in spans])
            rows[new] = len(self.first) - 1 + np.arange(len(new))
            self.first = np.concatenate([self.first, first[1:] + self.first[-1]])
            self.ids = np.concatenate([self.ids, ids])
            hashes, places = np.concatenate([self.hashes, distinct[new]]), np.concatenate([self.places, rows[new]])
            order = np.argsort(hashes)
            self.hashes, self.places = hashes[order], places[order]
        ids, ends = _gather(self.ids, self.first, rows[place])
        return ids, ends[words.first]


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, loaded once a worker process."""
    return TextEncoder(path)
