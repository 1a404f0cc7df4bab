"""How the words of each source differ from those of its language and of other sources.

Texts are cut with one translation table: ``bytes.translate`` lowers A-Z and
turns every separator into a blank, ``bytes.split`` gives the terms and a
``Counter`` per document their counts.  Each task adds its documents up and
emits sparse sums, which Spark merges by language, source and term.

A term's share is ``1 + floor(SCALE * (count + 1) / (N + V))``: N is the sum of
the counts of all V kept terms, those in at least ``LEAST_DOCUMENTS`` documents of
the language.  The divergence of share p from share q is
``floor((p - q) ** 2 / q)``.  All of it is integer arithmetic and exact up to
9e15 occurrences in a language.

A null text, language or source counts as the empty string.  Rows that repeat
an id are documents of their own; other columns are ignored.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from heapq import nsmallest

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casestar.session import materialize

SCALE = 10**9
LEAST_DOCUMENTS = 3
TOP_TERMS = 200
# Counts (terms times sources) that one task compares at a time.
BLOCK_CELLS = 1 << 20
# Entries a task holds before it emits them, and bytes of text cut at a time.
HELD_TERMS = 200_000
PIECE = 4 << 20
_LETTERS = bytes(range(0x41, 0x5B)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
TABLE = bytes(byte if byte in _LETTERS else 0x20 for byte in range(256)).lower()

COUNTED = "lang string, source string, term string, n long, documents long"
VALUES = "lang string, source string, part string, item string, value long"


def document_terms(text: bytes) -> Counter[bytes]:
    """The terms of one document and how often each occurs."""
    text = text.translate(TABLE)
    found: Counter[bytes] = Counter()
    at = 0
    while at < len(text):
        to = text.find(b" ", at + PIECE)
        to = len(text) if to < 0 else to
        found.update(text[at:to].split())
        at = to
    return found


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, summed over a task's documents."""
    occurrences: defaultdict[tuple[str, str], Counter[bytes]] = defaultdict(Counter)
    documents: defaultdict[tuple[str, str], Counter[bytes]] = defaultdict(Counter)

    def emit() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in occurrences.items():
            yield pa.record_batch(
                [
                    pa.repeat(pa.scalar(lang), len(terms)),
                    pa.repeat(pa.scalar(source), len(terms)),
                    pa.array(list(terms), pa.binary()).cast(pa.string()),
                    pa.array(list(terms.values()), pa.int64()),
                    pa.array([documents[lang, source][term] for term in terms], pa.int64()),
                ],
                ["lang", "source", "term", "n", "documents"],
            )
        occurrences.clear()
        documents.clear()

    for batch in batches:
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"].cast(pa.binary())):
            terms = document_terms(text.as_py() or b"")
            occurrences[lang, source].update(terms)
            documents[lang, source].update(terms.keys())
        if sum(map(len, occurrences.values())) > HELD_TERMS:
            yield from emit()
    yield from emit()


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(SCALE * (counts + 1) / total)``, three decimal digits at a time so that nothing overflows."""
    result, left = np.divmod(counts + 1, total)
    for _ in range(3):
        digits, left = np.divmod(left * 1000, total)
        result = result * 1000 + digits
    return result + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def compare_block(key: tuple, terms: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """Part sums of every pair of sources over a block of terms, and each source's most typical terms of it.

    ``terms`` has one row per (term, source) of the block, ``groups`` one per
    source of the language with its N (``total``) and V (``kept``).
    """
    names = groups["source"].to_numpy()
    total, kept = groups["total"].to_numpy(np.int64), int(groups["kept"].iloc[0])
    place, words = pd.factorize(terms["term"])
    counts = np.zeros((len(names), len(words)), np.int64)
    counts[pd.Index(names).get_indexer(terms["source"]), place] = terms["n"].to_numpy(np.int64)
    p = shares(counts, (total + kept)[:, None]) if len(words) else counts
    whole = shares(counts.sum(axis=0), total.sum() + kept) if len(words) else counts[:0].sum(axis=0)
    found = []
    for at, source in enumerate(names):
        others = np.arange(len(names)) != at
        sums = divergence(p[at], p[others]).sum(axis=1)
        found.append(pd.DataFrame({"source": source, "part": "pair", "item": names[others], "value": sums}))
        typical = np.flatnonzero((counts[at] > 0) & (p[at] > whole))
        ranked = zip((-divergence(p[at, typical], whole[typical])).tolist(), words[typical])
        first = pd.DataFrame(nsmallest(TOP_TERMS, ranked), columns=["value", "item"])
        found.append(first.assign(source=source, part="term", value=-first["value"]))
    return pd.concat(found).assign(lang=key[0])[["lang", "source", "part", "item", "value"]]


def source_divergence(documents: DataFrame) -> DataFrame:
    """Rank, for each language and source, the other sources and the source's typical terms by divergence.

    Takes ``text``, ``lang`` and ``source``; returns ``lang``, ``source``, ``part``
    (``pair``: ``item`` is another source of the language; ``term``: a kept term
    commoner than in the language), ``item``, ``value`` and ``rank``.  All pairs
    are listed and the first ``TOP_TERMS`` terms.
    """
    read = documents.select("text", *[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")])
    counted = read.mapInArrow(count_terms, COUNTED).groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    by_term = counted.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("sources"))
    kept = materialize(by_term.where(F.col("documents") >= LEAST_DOCUMENTS).select("lang", "term", "sources"), "kept-terms")

    each = kept.select("lang", "term", F.inline("sources"))
    groups = materialize(
        read.select("lang", "source")
        .distinct()
        .join(each.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(kept.groupBy("lang").agg(F.count("*").alias("kept")), "lang", "left")
        .na.fill(0, ["total", "kept"]),
        "term-groups",
    )
    cells = groups.groupBy("lang").agg((F.count("*") * F.max("kept")).alias("cells")).agg(F.max("cells")).first()[0]
    blocks = 1 + (cells or 0) // BLOCK_CELLS
    spread = groups.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    placed = each.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int"))
    values = placed.groupBy("lang", "block").cogroup(spread.groupBy("lang", "block")).applyInPandas(compare_block, VALUES)
    summed = values.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return summed.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))
