"""Pack token sequences into training sequences of several permitted lengths.

Documents longer than the longest permitted length are cut into pieces of that
length and a rest; no token is dropped.  Pieces are packed by best fit: a bin is
opened for the longest piece left and filled with the longest pieces that still
fit.  Every permitted length that can hold the first piece is tried, and the one
with the least cost for each token placed is opened.  At the end a bin shrinks
to the shortest permitted length that holds its contents.

Pieces are dealt at random into groups that hold the tokens of about
``GROUP_BYTES`` of text, each packed by one task, so the work spreads and only the
last few bins of a group have gaps.  The ids move once, with their pieces.
Every document has at least its end mark, so null and empty texts are packed too.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casestar.llm.tokens import text_encoder
from casestar.llm.words import slices

LENGTHS = (1024, 2048, 4096)
# Fixed cost of a training sequence, in tokens.
SEQUENCE_COST = 16
GROUP_BYTES = 8 << 20


def _cut_tokens(tokenizer: str, longest: int, end_id: int):
    """The ids of each text and its end mark, in pieces of at most ``longest``.

    Ids move between tasks as bytes, two for each if all ids of the tokenizer fit.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        kind = np.min_scalar_type(max(1 << 8, end_id, *encoder.tokenizer.get_vocab().values()))
        for batch in batches:
            for texts in slices(batch, size=2 << 20):
                ids, first = encoder.encode(texts.column("text"))
                ids = np.insert(ids.astype(kind), first[1:], end_id)
                total = np.diff(first) + 1
                count = (total - 1) // longest + 1
                owner = np.repeat(np.arange(len(total)), count)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
                n_tokens = np.minimum(longest, total[owner] - piece * longest)
                offsets = (np.concatenate([[0], np.cumsum(n_tokens)]) * kind.itemsize).astype(np.int64)
                yield pa.record_batch(
                    [
                        texts.column("doc_id").take(pa.array(owner)),
                        pa.array(piece, pa.int32()),
                        pa.array(piece * longest),
                        pa.array(n_tokens),
                        pa.Array.from_buffers(
                            pa.large_binary(), len(owner), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
                        ).cast(pa.binary()),
                    ],
                    names=["doc_id", "piece", "start", "n_tokens", "ids"],
                )

    return cut


def _fill(room: int, lengths: list[int], left: dict[int, int]) -> list[int]:
    """The longest pieces that fit one after the other into ``room``."""
    taken: list[int] = []
    at = bisect_right(lengths, room)
    while at:
        length = lengths[at - 1]
        count = min(left[length], room // length)
        taken += [length] * count
        room -= length * count
        at = min(at - 1, bisect_right(lengths, room))
    return taken


def pack_lengths(pieces: list[int], permitted: tuple[int, ...] = LENGTHS, cost: int = SEQUENCE_COST) -> list[tuple[int, list[int]]]:
    """Bins as ``(permitted length, numbers of the pieces in it)``."""
    permitted = tuple(sorted(permitted))
    waiting: dict[int, list[int]] = defaultdict(list)
    for number in reversed(range(len(pieces))):
        waiting[pieces[number]].append(number)
    lengths, left = sorted(waiting), {k: len(v) for k, v in waiting.items()}
    bins = []
    while lengths:
        best: tuple[float, int, list[int]] | None = None
        for size in permitted[bisect_left(permitted, lengths[-1]) :]:
            taken = _fill(size, lengths, left)
            price = (size + cost) / sum(taken)
            if best is None or price < best[0]:
                best = (price, size, taken)
        _, _, taken = best
        numbers = []
        for length in taken:
            numbers.append(waiting[length].pop())
            left[length] -= 1
            if not left[length]:
                lengths.pop(bisect_left(lengths, length))
        bins.append((permitted[bisect_left(permitted, sum(taken))], numbers))
    return bins


def _pack(permitted: tuple[int, ...]):
    """The bins of one group of pieces, with their ids and pieces in the order they are filled."""

    def pack(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        order = pc.sort_indices(group, [(name, "ascending") for name in ("doc_id", "start", "n_tokens")])
        bins = pack_lengths(group["n_tokens"].take(order).to_pylist(), permitted)
        group = group.take(order.take(pa.array(np.concatenate([members for _, members in bins])))).combine_chunks()
        first = np.concatenate([[0], np.cumsum([len(members) for _, members in bins])])
        token = np.concatenate([[0], np.cumsum(group["n_tokens"].to_numpy())])
        data = b"".join(group["ids"].to_pylist())
        ids = np.frombuffer(data, f"u{len(data) // token[-1]}").astype(np.int32)
        pieces = {"bin_start": pa.array((token[:-1] - np.repeat(token[first[:-1]], np.diff(first))).astype(np.int32))}
        pieces |= {name: group[name].combine_chunks() for name in ("n_tokens", "doc_id", "piece", "start")}
        return pa.table(
            {
                "bin_id": pa.array((key[0].as_py() << 32) + np.arange(len(bins))),
                "bin_length": pa.array([length for length, _ in bins], pa.int32()),
                "ids": pa.ListArray.from_arrays(pa.array(token[first], pa.int32()), pa.array(ids)),
                "pieces": pa.ListArray.from_arrays(
                    pa.array(first, pa.int32()), pa.StructArray.from_arrays(list(pieces.values()), list(pieces))
                ),
            }
        )

    return pack


def pack_sequences(documents: DataFrame, tokenizer: str, end_id: int, permitted: tuple[int, ...] = LENGTHS) -> DataFrame:
    """The training sequences, one row each.

    Takes ``doc_id`` and ``text``; returns ``bin_id``, ``bin_length`` (the
    permitted length), ``ids`` (the token ids, at most ``bin_length`` and not
    padded; ``end_id`` ends each document) and ``pieces``, the documents' pieces in
    the order of their ids: ``bin_start``, ``n_tokens``, ``doc_id``, ``piece`` and
    ``start``, the piece's place in its document.

    Pieces are dealt by their rows' order, so ``documents`` should be read from
    files: after the loss of an executor they are read again in the same order.
    """
    size = documents.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0] or 0
    groups = max(1, round(size / GROUP_BYTES))
    pieces = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _cut_tokens(tokenizer, max(permitted), end_id), "doc_id long, piece int, start long, n_tokens long, ids binary"
    )
    return (
        pieces.withColumn("part", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
        .groupBy("part")
        .applyInArrow(
            _pack(tuple(permitted)),
            "bin_id long, bin_length int, ids array<int>, "
            "pieces array<struct<bin_start: int, n_tokens: long, doc_id: long, piece: int, start: long>>",
        )
    )


def pack_documents(documents: DataFrame, tokenizer: str, permitted: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Where each piece of each document goes.

    Takes ``doc_id`` and ``text``; returns ``bin_id``, ``bin_length``, and for each
    piece ``bin_start`` (its place in the bin), ``n_tokens`` (the last of a document
    is an end mark), ``doc_id``, ``piece`` (from 0) and ``start`` (its place in the
    document).
    """
    return pack_sequences(documents, tokenizer, 0, permitted).select("bin_id", "bin_length", F.inline("pieces"))
