"""Words of Arrow text columns as 64-bit hashes, computed on whole batches.

Texts are scanned as one byte buffer with NumPy, so a batch costs a few array
passes and no Python object per word.  A word is a maximal run of bytes of a
``WordRule``; bytes above 0x7F always belong to words, so UTF-8 characters
are never cut.

Hashes with the same key are equal in all workers.  Where they only serve one
worker, a random key keeps anyone from writing words that share a hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

# Bytes of text handled at a time; bounds the working arrays to some ten times this.
SLICE_BYTES = 4 << 20
BATCH_ROWS = 1000
_GRAM_FACTOR = np.uint64(0xD6E8FEB86659FD93)
# Words of more bytes are hashed one by one.
_LONG_WORD = 64
# Keeps the first n of eight bytes.
_FIRST_BYTES = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def limit_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of ``BATCH_ROWS``; whole documents are far longer than usual rows."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


@dataclass(frozen=True)
class WordRule:
    """Which bytes form words, and whether A-Z count as a-z."""

    separators: frozenset[int]
    lower: bool = False

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """For each byte, whether it belongs to words, and the byte it counts as."""
        inside = np.ones(256, dtype=bool)
        inside[list(self.separators)] = False
        folded = np.arange(256, dtype=np.uint8)
        if self.lower:
            folded[65:91] = folded[97:123]
            inside[65:91] = inside[97:123]
        return inside, folded


# Runs without ASCII white space, unchanged.
SPACED = WordRule(frozenset([0x20, *range(0x09, 0x0E)]))
# Lower-cased runs of ASCII letters, digits and all characters beyond ASCII.
NORMALISED = WordRule(
    frozenset([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]), lower=True
)


class Words(NamedTuple):
    """Words of some texts: ``first[i]:first[i + 1]`` are those of text i.

    ``offsets`` has where the texts begin in ``data``.
    """

    first: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of each text; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(texts) == 0 or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of a piece have about ``size`` bytes; a longer text stands alone."""
    pa.default_memory_pool().release_unused()
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < len(offsets) - 1:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def _hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, key: int) -> np.ndarray:
    """A hash of data[start:end] for each run, whatever its position; takes eight bytes of all runs at a time."""
    chunks = np.ndarray(len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    left = ends - starts
    hashes = mix(left.astype(np.uint64) ^ np.uint64(key))
    long = np.flatnonzero(left > _LONG_WORD)
    rows = np.flatnonzero(left <= _LONG_WORD) if len(long) else np.arange(len(left))
    at, left = starts[rows], left[rows]
    while len(rows):
        hashes[rows] = mix(hashes[rows] ^ (chunks[at] & _FIRST_BYTES[np.minimum(left, 8)]))
        more = np.flatnonzero(left > 8)
        rows, at, left = rows[more], at[more] + 8, left[more] - 8
    for i in long:
        digest = blake2b(data[starts[i] : ends[i]], digest_size=8, key=key.to_bytes(8, "little"))
        hashes[i] = int.from_bytes(digest.digest(), "little")
    return hashes


def words_of(texts: pa.Array, rule: WordRule, key: int = 0) -> Words:
    """All words of a text column with their hashes and byte positions."""
    inside, folded = rule.tables()
    data, offsets = text_bytes(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(len(offsets), np.int64), np.zeros(0, np.uint64), none, none, data, offsets)
    word = inside[data]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = word[edges]
    ends[edges - 1] = word[edges - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = _hash_runs(folded[data] if rule.lower else data, starts, stops, key)
    return Words(np.searchsorted(starts, offsets), hashes, starts, stops, data, offsets)


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive values, by its first position."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:count].copy()
    for k in range(1, size):
        out *= _GRAM_FACTOR
        out += hashes[k : k + count]
    return mix(out)


def gram_rows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the word runs of ``size`` that lie inside one text, and each one's text number."""
    count = np.maximum(np.diff(words.first) - size + 1, 0)
    owner = np.repeat(np.arange(len(count)), count)
    inner = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    return words.first[:-1][owner] + inner, owner
