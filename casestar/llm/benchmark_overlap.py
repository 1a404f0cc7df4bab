"""Benchmark passages in training documents, found with a suffix automaton of the test items.

The automaton reads normalised words and holds every word sequence that occurs
in an item.  Streaming a document through it gives, at each word, the longest
run ending there that some item contains; runs of ``SPAN`` words or more are
overlaps, and so is an item of fewer words when it occurs whole.  Words that no
item has end every run, so only stretches of known words are streamed.

Items are read in slices of about ``SLICE_WORDS`` words, one automaton each.  The
automata of ``PASS_SLICES`` slices are sent to the executors packed, and each
task unpacks one at a time for the texts it holds, so one pass over the documents
serves a benchmark of about a million words and a larger one takes more passes,
never more memory.  Long items are cut into parts that share ``SPAN - 1`` words,
so each run of ``SPAN`` words lies whole in one part.

Words are lower-cased runs of letters and digits.  Null texts have none, and an
item without words overlaps with nothing.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casestar.llm.words import NORMALISED, Words, slices, words_of
from casestar.session import materialize

SPAN = 10
SLICE_WORDS = 50_000
PART_WORDS = 5_000
PASS_SLICES = 40
# Texts a task holds while several automata read them one after another.
HELD_BYTES = 16 << 20
# A document that overlaps in more than this share of its words is dropped whole when cleaning.
MOST_COVERED = 0.5
Finish = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class ItemAutomaton:
    """Generalised suffix automaton over the word hashes of test items."""

    def __init__(self, items: list[tuple[str, list[int]]], span: int) -> None:
        self.span, self.least = span, span
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.seen = [-1], [0], [set()]
        self.whole: list[list[tuple[int, int]]] = [[]]
        self.names: list[str] = []
        vocabulary: set[int] = set()
        for name, words in items:
            if not words:
                continue
            number, last = len(self.names), 0
            self.names.append(name)
            vocabulary.update(words)
            for word in words:
                last = self._extend(last, word)
                self._mark(last, number)
            if len(words) < span:
                self.least = min(self.least, len(words))
                state = self._state_of(words)
                self.whole[state].append((len(words), number))
        self.words = np.array(sorted(vocabulary), np.uint64)

    def knows(self, hashes: np.ndarray) -> np.ndarray:
        """Whether any item has each word."""
        if not len(self.words):
            return np.zeros(len(hashes), bool)
        return self.words[np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)] == hashes

    def _new(self, length: int, copied: int | None = None) -> int:
        self.next.append({} if copied is None else dict(self.next[copied]))
        self.link.append(-1 if copied is None else self.link[copied])
        self.seen.append(set() if copied is None else set(self.seen[copied]))
        # Whole items shorter than the split stay with the shorter strings.
        short = [] if copied is None else [x for x in self.whole[copied] if x[0] <= length]
        if copied is not None:
            self.whole[copied] = [x for x in self.whole[copied] if x[0] > length]
        self.whole.append(short)
        self.length.append(length)
        return len(self.length) - 1

    def _split(self, state: int, target: int, word: int) -> int:
        clone = self._new(self.length[state] + 1, target)
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        self.link[target] = clone
        return clone

    def _extend(self, last: int, word: int) -> int:
        target = self.next[last].get(word)
        if target is not None:
            return target if self.length[target] == self.length[last] + 1 else self._split(last, target, word)
        fresh, state = self._new(self.length[last] + 1), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = fresh
            state = self.link[state]
        if state < 0:
            self.link[fresh] = 0
        else:
            target = self.next[state][word]
            tight = self.length[target] == self.length[state] + 1
            self.link[fresh] = target if tight else self._split(state, target, word)
        return fresh

    def _mark(self, state: int, number: int) -> None:
        """Note the item at all suffixes that end here and do not know it yet."""
        while state > 0 and number not in self.seen[state]:
            self.seen[state].add(number)
            state = self.link[state]

    def _state_of(self, words: list[int]) -> int:
        state = 0
        for word in words:
            state = self.next[state][word]
        return state

    def overlaps(self, words: list[int]) -> Iterator[tuple[int, int, set[int]]]:
        """``(end, length, items)`` for each word at which a long enough run or a whole short item ends."""
        state = run = 0
        for end, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                run = self.length[state]
            if word in self.next[state]:
                state, run = self.next[state][word], run + 1
            if run < self.least:
                continue
            at, covered, items = state, 0, set()
            if run >= self.span:
                while self.length[self.link[at]] >= self.span:
                    at = self.link[at]
                covered, items = self.span, set(self.seen[at])
            while at > 0:
                for length, number in self.whole[at]:
                    if length <= run:
                        covered = max(covered, length)
                        items.add(number)
                at = self.link[at]
            if covered:
                yield end, covered, items


class _Found:
    """A piece of a batch and the overlaps found in it so far."""

    def __init__(self, piece: pa.RecordBatch) -> None:
        self.piece = piece
        self.words: Words = words_of(piece.column("text"), NORMALISED)
        self.hits = piece.column("hits").to_pylist()
        self.items = [set(x) for x in piece.column("items").to_pylist()]

    def search(self, index: ItemAutomaton) -> None:
        words, owner = self.words, self.words.owners()
        known = index.knows(words.hashes)
        begins, ends = known.copy(), known.copy()
        other = owner[1:] != owner[:-1]
        begins[1:] &= ~known[:-1] | other
        ends[:-1] &= ~known[1:] | other
        begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        long = ends - begins >= index.least
        for a, b in zip(begins[long], ends[long], strict=True):
            doc = int(owner[a])
            hits = self.hits[doc]
            for end, covered, found in index.overlaps(words.hashes[a:b].tolist()):
                stop = int(a - words.first[doc]) + end
                last = hits[-1] if hits else None
                if last and last["start"] <= stop - covered <= last["end"]:
                    last["end"] = max(last["end"], stop)
                else:
                    hits.append({"start": stop - covered, "end": stop})
                self.items[doc].update(index.names[k] for k in found)

    def batch(self) -> pa.RecordBatch:
        columns = {name: self.piece.column(name) for name in self.piece.schema.names}
        columns["hits"] = pa.array(self.hits, self.piece.schema.field("hits").type)
        columns["items"] = pa.array([sorted(x) for x in self.items], pa.list_(pa.string()))
        columns["n_words"] = pa.array(np.diff(self.words.first).astype(np.int64))
        return pa.record_batch(list(columns.values()), names=list(columns))


def _held(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[list[_Found]]:
    """Pieces of the batches, together until their texts have ``size`` bytes."""
    held, total = [], 0
    for batch in batches:
        for piece in slices(batch):
            held.append(_Found(piece))
            total += len(held[-1].words.data)
            if total >= size:
                yield held
                held, total = [], 0
    if held:
        yield held


def _match(packed: Broadcast, finish: Finish):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        only = pickle.loads(packed.value[0]) if len(packed.value) == 1 else None
        for held in _held(batches, 0 if only else HELD_BYTES):
            for automaton in packed.value:
                index = only or pickle.loads(automaton)
                for found in held:
                    found.search(index)
            while held:
                yield held.pop(0).batch()

    return lambda batches: finish(match(batches))


def _packed_automata(items: DataFrame, span: int, wanted: range, count: int) -> list[bytes]:
    """The automata of some of ``count`` slices of the items."""
    number = F.pmod(F.xxhash64("item", "words"), F.lit(count))
    rows = defaultdict(list)
    for r in items.withColumn("slice", number).where(F.col("slice").between(wanted[0], wanted[-1])).toLocalIterator():
        rows[r.slice].append((r.item, [w % 2**64 for w in r.words]))
    return [pickle.dumps(ItemAutomaton(sorted(rows.pop(k, [])), span)) for k in wanted]


def _item_words(span: int):
    """The word hashes of items, long ones in parts."""
    step = max(PART_WORDS - span, 0) + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                words = words_of(piece.column("text"), NORMALISED)
                names, parts = [], []
                for name, a, b in zip(piece.column("item").to_pylist(), words.first[:-1], words.first[1:], strict=True):
                    for at in range(a, max(a + 1, b - span + 1), step) if b > a else ():
                        names.append(name)
                        parts.append(words.hashes[at : min(b, at + step + span - 1)].view(np.int64))
                yield pa.record_batch([pa.array(names, pa.string()), pa.array(parts, pa.list_(pa.int64()))], names=["item", "words"])

    return cut


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, span: int = SPAN, slice_words: int = SLICE_WORDS, finish: Finish = iter
) -> DataFrame:
    """Add to each document the benchmark passages in it.

    ``documents`` keeps its columns and gains (or has replaced) ``n_words``, ``hits`` (word
    ranges, end exclusive, that may touch or overlap between passes) and
    ``items`` (ids of the items that occur, as text).  ``benchmark`` has
    ``item_id`` and ``text``.  ``finish`` is applied to the resulting batches in the
    workers that found the last passages.
    """
    spark = documents.sparkSession
    items = materialize(
        benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
        .mapInArrow(_item_words(span), "item string, words array<long>"),
        "benchmark-items",
    )
    total = items.agg(F.sum(F.size("words"))).first()[0] or 0
    count = 1 if total <= slice_words else -(-2 * total // slice_words)
    frame = documents.withColumns(
        {
            "n_words": F.lit(0).cast("long"),
            "hits": F.expr("CAST(array() AS array<struct<start: int, end: int>>)"),
            "items": F.expr("CAST(array() AS array<string>)"),
        }
    )
    schema = frame.schema
    for first in range(0, count, PASS_SLICES):
        now = range(first, min(first + PASS_SLICES, count))
        packed = spark.sparkContext.broadcast(_packed_automata(items, span, now, count))
        last = now.stop == count
        frame = frame.mapInArrow(_match(packed, finish if last else iter), schema)
        if not last:
            frame = materialize(frame, "overlaps")
    return frame


def hit_words() -> Column:
    """Words of a document that lie in any of its ``hits``."""
    ordered = F.array_sort(F.col("hits"))
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))

    def add(state: Column, hit: Column) -> Column:
        return F.struct(
            (state["words"] + F.greatest(F.lit(0), hit["end"] - F.greatest(hit["start"], state["end"]))).alias("words"),
            F.greatest(state["end"], hit["end"]).alias("end"),
        )

    return F.aggregate(ordered, start, add)["words"].cast("long")


def _without_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in slices(batch):
            words = words_of(piece.column("text"), NORMALISED)
            texts = piece.column("text").to_pylist()
            for i, hits in enumerate(piece.column("hits").to_pylist()):
                if not hits:
                    continue
                at, stop = words.offsets[i], words.offsets[i + 1]
                kept = []
                for hit in sorted(hits, key=lambda h: (h["start"], h["end"])):
                    kept.append(words.data[at : max(at, words.starts[words.first[i] + hit["start"]])].tobytes())
                    at = max(at, words.ends[words.first[i] + hit["end"] - 1])
                texts[i] = b"".join([*kept, words.data[at:stop].tobytes()]).decode()
            column = piece.schema.get_field_index("text")
            yield piece.set_column(column, piece.schema.field(column), pa.array(texts, piece.schema.field(column).type))


def remove_overlaps(documents: DataFrame, benchmark: DataFrame, most_covered: float = MOST_COVERED) -> DataFrame:
    """Cut benchmark passages out of the texts; drop documents that mostly consist of them.

    All other columns stay as they are, whatever their names.
    """
    others = [F.col(f"`{name}`") for name in documents.columns if name != "text"]
    found = find_overlaps(documents.select("text", F.struct(*others).alias("others")), benchmark, finish=_without_hits)
    kept = found.where((F.size("hits") == 0) | (hit_words() <= F.col("n_words") * most_covered))
    return kept.select(*[F.col("text") if name == "text" else F.col("others")[name].alias(name) for name in documents.columns])
