"""Passages that an earlier document already holds, found by relative Lempel-Ziv parsing.

Every document is a reference for the documents with larger ids.  Its text is
indexed in blocks: each window of ``WINDOW`` words picks the run of
``ANCHOR`` words with the smallest hash in it, and neighbouring windows with
the same pick make one block, so equal passages are cut into equal blocks
wherever they stand.  The first copy of each block is its place in the reference.

A document is parsed from left to right into factors: a block found in the
reference starts one, and each next block lengthens it as long as the reference
goes on in the same way.  Where a factor ends inside a block, the block's
anchor is known elsewhere but the whole block is not; the windows of such blocks
are looked up one by one, and lengthen the factor to its last common word.
Factors have at least ``WINDOW`` words, and every window with an earlier copy
lies in one, so their words are exactly the repeated passages of that length.

Blocks already met in the same slice of input are settled there as factors, and only the
first copy of each goes on to the shuffle; a passage that a third of all
documents hold sends one row a slice, not one a document.

Null texts have no words.  Documents without an id keep all their words and
are no reference.  Rows that repeat an id are no copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casestar.llm.words import SPACED, Words, gram_rows, grams, mix, slices, words_of
from casestar.session import materialize

WINDOW = 13
ANCHOR = 5
# Larger slices settle more copies before the shuffle.
SLICE_BYTES = 8 << 20

_BLOCKS = "anchor long, spread long, block long, doc_id long, text_key long, at int, windows int, source_id long, source_at int"
_WINDOWS = "window long, doc_id long, text_key long, at int"


def _minima(values: np.ndarray, width: int) -> np.ndarray:
    """The position of the smallest (leftmost on ties) of each ``width`` consecutive values."""
    count = len(values) - width + 1
    best, at = values[:count].copy(), np.zeros(count, np.int64)
    for k in range(1, width):
        smaller = values[k : k + count] < best
        best[smaller] = values[k : k + count][smaller]
        at[smaller] = k
    return at + np.arange(count)


def _window_blocks(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Blocks of windows with one anchor: text number, first window, windows, anchor and content hash."""
    rows, owner = gram_rows(words, WINDOW)
    if not len(rows):
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    runs = grams(words.hashes, ANCHOR)
    picked = _minima(runs, WINDOW - ANCHOR + 1)[rows]
    new = np.ones(len(rows), bool)
    new[1:] = (picked[1:] != picked[:-1]) | (owner[1:] != owner[:-1])
    begin = np.flatnonzero(new)
    count = np.diff(np.append(begin, len(rows)))
    # The first and last window and the count fix the block's words: together the two cover all of them.
    windows = grams(words.hashes, WINDOW)
    content = np.stack([windows[rows[begin]], windows[rows[begin + count - 1]], count.astype(np.uint64)], axis=1)
    content = grams(content.reshape(-1), 3)[::3]
    return owner[begin], rows[begin], count, runs[picked[begin]], content


def _factor_heads(owner: np.ndarray, at: np.ndarray, count: np.ndarray, source: np.ndarray, source_at: np.ndarray) -> np.ndarray:
    """Whether each span, in text order, starts a factor: it does not follow the last one both here and in the source."""
    head = np.ones(len(owner), bool)
    head[1:] = (
        (owner[1:] != owner[:-1])
        | (at[1:] != at[:-1] + count[:-1])
        | (source[1:] != source[:-1])
        | (source_at[1:] != source_at[:-1] + count[:-1])
    )
    return head


def _index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in slices(batch, size=SLICE_BYTES):
            words = words_of(piece.column("text"), SPACED)
            owner, at, count, anchor, content = _window_blocks(words)
            if not len(owner):
                continue
            ids = piece.column("doc_id").to_numpy(zero_copy_only=False)
            doc, at = ids[owner], at - words.first[owner]
            order = np.lexsort((doc, content, anchor))
            same = np.zeros(len(order), bool)
            same[1:] = (anchor[order][1:] == anchor[order][:-1]) & (content[order][1:] == content[order][:-1])
            leader = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
            source = np.empty(len(order), np.int64)
            source[order] = leader
            settled = doc > doc[source]
            # Settled neighbours become one factor; factors need no comparison and are spread out.
            head = _factor_heads(owner, at, count, doc[source], at[source])
            head = np.flatnonzero(head | ~settled | ~np.append(False, settled[:-1]))
            count = np.add.reduceat(count, head)
            done, source = settled[head], source[head]
            spread = mix(doc[head].astype(np.uint64) + content[head]) | np.uint64(1)
            yield pa.record_batch(
                [
                    pa.array(np.where(done, np.uint64(0), anchor[head]).view(np.int64)),
                    pa.array(np.where(done, spread, np.uint64(0)).view(np.int64)),
                    pa.array(content[head].view(np.int64)),
                    pa.array(doc[head]),
                    piece.column("text_key").take(pa.array(owner[head])),
                    pa.array(at[head].astype(np.int32)),
                    pa.array(count.astype(np.int32)),
                    pa.array(doc[source], mask=~done),
                    pa.array(at[source].astype(np.int32), mask=~done),
                ],
                names=["anchor", "spread", "block", "doc_id", "text_key", "at", "windows", "source_id", "source_at"],
            )


def _boundary_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each window in the blocks listed in ``spans``."""
    for batch in batches:
        for piece in slices(batch):
            words = words_of(piece.column("text"), SPACED)
            hashes = grams(words.hashes, WINDOW)
            owner, begin, count, _, _ = _span_arrays(piece.column("spans"))
            each = np.repeat(np.arange(len(owner)), count)
            at = begin[each] + np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
            owner = owner[each]
            yield pa.record_batch(
                [
                    pa.array(hashes[words.first[owner] + at].view(np.int64)),
                    piece.column("doc_id").take(pa.array(owner)),
                    piece.column("text_key").take(pa.array(owner)),
                    pa.array(at.astype(np.int32)),
                ],
                names=["window", "doc_id", "text_key", "at"],
            )


def _span_arrays(spans: pa.Array) -> tuple[np.ndarray, ...]:
    """Row number, first window, window count, source and place in it of all spans in a list column, in text order."""
    size = spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    owner, flat = np.repeat(np.arange(len(spans)), size), spans.flatten()
    values = [
        flat.field(name).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        for name in ("at", "windows", "source_id", "source_at")
    ]
    order = np.lexsort((values[0], owner))
    return owner[order], *[column[order] for column in values]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in slices(batch):
            words = words_of(piece.column("text"), SPACED)
            owner, begin, count, source, source_at = _span_arrays(piece.column("spans"))
            head = np.flatnonzero(_factor_heads(owner, begin, count, source, source_at))
            count = np.add.reduceat(count, head) if len(head) else count
            owner, begin, source, source_at = owner[head], begin[head], source[head], source_at[head]
            length = count + WINDOW - 1
            change = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(change, words.first[owner] + begin, 1)
            np.add.at(change, words.first[owner] + begin + length, -1)
            removed = np.cumsum(change)[:-1] > 0
            total = np.concatenate([[0], np.cumsum(removed)])[words.first]
            kept = []
            raw = words.data.tobytes()
            for i in range(len(piece)):
                lo, hi = int(words.first[i]), int(words.first[i + 1])
                text = raw[words.starts[lo] : words.ends[hi - 1]] if hi > lo else b""
                found = text.split()
                if total[i + 1] > total[i]:
                    found = [found[k] for k in np.flatnonzero(~removed[lo:hi])]
                kept.append(b" ".join(found))
            factors = pa.StructArray.from_arrays(
                [pa.array(begin.astype(np.int32)), pa.array(length.astype(np.int32)), pa.array(source), pa.array(source_at.astype(np.int32))],
                names=["start", "words", "source_id", "source_start"],
            )
            bounds = np.searchsorted(owner, np.arange(len(piece) + 1)).astype(np.int32)
            yield pa.record_batch(
                [
                    piece.column("doc_id"),
                    pa.array(np.diff(words.first).astype(np.int64)),
                    pa.array(np.diff(total).astype(np.int64)),
                    pa.array(kept, pa.binary()).cast(pa.string()),
                    pa.ListArray.from_arrays(pa.array(bounds), factors),
                ],
                names=["doc_id", "n_words", "n_removed", "kept_text", "factors"],
            )


def remove_repeated_spans(documents: DataFrame) -> DataFrame:
    """Cut every passage of ``WINDOW`` words or more that a document with a smaller id also holds.

    Takes ``doc_id`` and ``text``; returns one row per input row with
    ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (the words left,
    joined by single spaces) and ``factors``: the repeated passages as first word,
    length, and the earlier document and word where they are copied from.
    """
    # Keys without nulls give both joins below the same plan for the texts, so they are shuffled once.
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "text",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_key"),
        F.xxhash64("text").alias("text_key"),
    )
    group = Window.partitionBy("anchor", "spread")
    first = F.min(F.struct("doc_id", "at")).over(Window.partitionBy("anchor", "spread", "block"))
    blocks = (
        texts.where("doc_id IS NOT NULL")
        .mapInArrow(_index_blocks, _BLOCKS)
        .withColumn("varied", F.min("block").over(group) != F.max("block").over(group))
        .withColumn("first", first)
        .withColumn("known", F.col("source_id").isNotNull() | (F.col("doc_id") > F.col("first.doc_id")))
        .where("known OR varied")
        .withColumn("source_at", F.coalesce("source_at", "first.at"))
        .withColumn("source_id", F.coalesce("source_id", "first.doc_id"))
        .select("doc_id", "text_key", "at", "windows", "source_id", "source_at", "known")
    )
    blocks = materialize(blocks, "repeated-blocks")
    windows = _with_spans(texts, blocks.where("NOT known"), "inner").mapInArrow(_boundary_windows, _WINDOWS)
    earliest = windows.groupBy("window").agg(
        F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_doc"), F.min_by("at", "doc_id").alias("source_at")
    )
    crossing = (
        windows.join(earliest.where("source_id < last_doc").drop("last_doc"), "window")
        .where("doc_id > source_id")
        .select("doc_id", "text_key", "at", F.lit(1).alias("windows"), "source_id", "source_at")
    )
    spans = blocks.where("known").drop("known").unionByName(crossing)
    return _with_spans(texts, spans, "left").mapInArrow(
        _cut,
        "doc_id long, n_words long, n_removed long, kept_text string, "
        "factors array<struct<start: int, words: int, source_id: long, source_start: int>>",
    )


def _with_spans(texts: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Texts with the spans found in them."""
    lists = spans.groupBy(F.col("doc_id").alias("doc_key"), "text_key").agg(
        F.collect_list(F.struct("at", "windows", "source_id", "source_at")).alias("spans")
    )
    return texts.join(lists, ["doc_key", "text_key"], how).select("doc_id", "text_key", "text", "spans")
