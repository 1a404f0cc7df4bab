"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

Documents with equal n-gram sets form one class, represented by its smallest
id.  Representatives are found to be candidates by MinHash banding: the
numbers of bands and rows are chosen for a target recall at the threshold,
and documents meet when all rows of a band agree.  Each bucket links its
members to its smallest one, never all pairs, and the components of these
links bound which documents can be similar.  Inside a component, blocks of
documents are compared on their full n-gram sets with matrix products, which
give every document its exact number of links and a few edges that hold each
group of truly similar documents together.

Words are lower-cased runs of letters and digits.  A text with fewer words
than an n-gram has is one n-gram of all its words; a text without words is
similar to nothing.  Rows that repeat an id count as one document when their
texts are equal; documents without an id are linked to nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casestar.llm.components import connected_components
from casestar.llm.words import NORMALISED, Words, gram_rows, grams, mix, slices, words_of
from casestar.operators.known_keys import mark_known
from casestar.session import materialize

GRAM = 5
SIMILARITY = 0.8
RECALL = 0.999
# Documents and n-grams in a block of a pairwise comparison, on average; they bound one task's memory, not what is compared.
BLOCK = 512
BLOCK_GRAMS = 4_000_000
_COLUMNS = 4096


def band_plan(similarity: float = SIMILARITY, recall: float = RECALL, most: int = 128) -> tuple[int, int]:
    """Bands and rows a band: the most selective plan that reaches the recall with ``most`` hashes."""
    best = (1, 1)
    for rows in range(1, most + 1):
        bands = max(1, math.ceil(math.log(1 - recall) / math.log1p(-(similarity**rows)))) if similarity < 1 else 1
        if bands * rows <= most:
            best = (bands, rows)
    return best


def gram_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text, ascending, as one array and the offsets of the texts."""
    at, owner = gram_rows(words, size)
    values = grams(words.hashes, size)[at] if len(at) else np.zeros(0, np.uint64)
    length = np.diff(words.first)
    short = np.flatnonzero((length > 0) & (length < size))
    whole = [grams(words.hashes[words.first[i] : words.first[i + 1]], int(length[i])) for i in short]
    values, owner = np.concatenate([values, *whole]), np.concatenate([owner, short])
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    values, owner = values[new], owner[new]
    return values, np.searchsorted(owner, np.arange(len(words.first)))


def _marks(values: np.ndarray, heads: np.ndarray, salt: int) -> np.ndarray:
    """A fingerprint of each set of values, by where the sets begin."""
    return np.add.reduceat(mix(values ^ np.uint64(salt)), heads).view(np.int64) if len(heads) else np.zeros(0, np.int64)


def _signatures(bands: int, rows: int, size: int):
    factors = np.random.default_rng(7).integers(0, 2**63, (2, bands * rows), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, size=1 << 20):
                values, first = gram_sets(words_of(piece.column("text"), NORMALISED), size)
                full = np.flatnonzero(np.diff(first))
                if not len(full):
                    continue
                heads = first[full]
                least = np.empty((len(full), bands * rows), np.uint64)
                for k in range(bands * rows):
                    least[:, k] = np.minimum.reduceat(values * factors[0, k] + factors[1, k], heads)
                band = grams(least.reshape(-1), rows)[::rows] if rows > 1 else mix(least.reshape(-1))
                band = mix(band.reshape(len(full), bands) + np.arange(bands, dtype=np.uint64))
                marks = [_marks(values, heads, salt) for salt in (1, 2)]
                yield pa.record_batch(
                    [
                        piece.column("doc_id").take(pa.array(full)),
                        pa.array(marks[0]),
                        pa.array(marks[1]),
                        pa.array(np.diff(first)[full].astype(np.int64)),
                        pa.ListArray.from_arrays(
                            pa.array(np.arange(0, band.size + 1, bands, dtype=np.int32)), pa.array(band.reshape(-1).view(np.int64))
                        ),
                    ],
                    names=["doc_id", "mark", "mark2", "size", "bands"],
                )

    return sign


def _sets(size: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                values, first = gram_sets(words_of(piece.column("text"), NORMALISED), size)
                full = np.flatnonzero(np.diff(first))
                meant = piece.column("mark").to_numpy()[full] == _marks(values, first[full], 1)
                full = full[meant]
                sets = [values[first[i] : first[i + 1]].tobytes() for i in full]
                kept = piece.drop_columns(["text"]).take(pa.array(full))
                yield pa.record_batch([*kept.columns, pa.array(sets, pa.binary())], names=[*kept.schema.names, "grams"])

    return encode


def _shared(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The number of common values of each pair of sets."""
    values = np.concatenate([*left, *right])
    _, column, count = np.unique(values, return_inverse=True, return_counts=True)
    common = count > 1
    column = np.where(common[column], (np.cumsum(common) - 1)[column], -1)
    width = int(common.sum())
    row = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in [*left, *right]])
    row, column = row[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(left), len(right)), np.float32)
    for low in range(0, width, _COLUMNS):
        a, b = np.searchsorted(column, [low, low + _COLUMNS])
        held = np.zeros((len(left) + len(right), min(_COLUMNS, width - low)), np.float32)
        held[row[a:b], column[a:b] - low] = 1
        total += held[: len(left)] @ held[len(left) :].T
    return total.astype(np.float64)


def _forest(similar: np.ndarray) -> list[tuple[int, int]]:
    """Edges that connect whatever the symmetric relation connects, one fewer than nodes at most."""
    left, edges = np.ones(len(similar), bool), []
    while left.any():
        todo = [int(np.flatnonzero(left)[0])]
        left[todo[0]] = False
        while todo:
            at = todo.pop()
            reached = np.flatnonzero(similar[at] & left)
            left[reached] = False
            edges += [(at, int(x)) for x in reached]
            todo += reached.tolist()
    return edges


def _compare(similarity: float):
    def compare(block: pd.DataFrame) -> pd.DataFrame:
        """Links of the documents of one pair of blocks: ``links`` per document, and edges that join them."""
        block = block.drop_duplicates("doc_id")
        ids, copies = block["doc_id"].to_numpy(), block["copies"].to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in block["grams"]]
        size = np.array([len(x) for x in sets])
        side = block["part"].to_numpy() == block["low"].to_numpy()
        a, b = np.flatnonzero(side), np.flatnonzero(~side)
        inner = not len(b) and block["low"].iat[0] == block["high"].iat[0]
        b = a if inner else b
        common = _shared([sets[i] for i in a], [sets[i] for i in b])
        similar = common >= similarity * (size[a][:, None] + size[b][None, :] - common) - 1e-9
        if inner:
            np.fill_diagonal(similar, False)
        links = np.zeros(len(ids), np.int64)
        links[a] += similar @ copies[b]
        if inner:
            edges = _forest(similar)
        else:
            links[b] += similar.T @ copies[a]
            whole = np.zeros((len(ids), len(ids)), bool)
            whole[np.ix_(a, b)] = similar
            edges = _forest(whole | whole.T)
        found = [(ids[i], None, links[i]) for i in np.flatnonzero(links)]
        found += [(ids[i], ids[j], 0) for i, j in edges]
        return pd.DataFrame(found, columns=["src", "dst", "links"]).astype({"src": "Int64", "dst": "Int64", "links": "int64"})

    return compare


def similar_documents(
    documents: DataFrame, similarity: float = SIMILARITY, size: int = GRAM, recall: float = RECALL
) -> DataFrame:
    """Group documents whose n-gram sets have a Jaccard similarity of at least ``similarity``.

    Takes ``doc_id`` and ``text``; returns one row per distinct ``doc_id``
    with ``class_id`` (smallest id of its group, linked directly or through
    others), ``copy_id`` (smallest id with the same n-grams), and ``n_links``
    (other documents similar to it, copies included).
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    bands, rows = band_plan(similarity, recall)
    signed = materialize(
        texts.mapInArrow(_signatures(bands, rows, size), "doc_id long, mark long, mark2 long, size long, bands array<long>"),
        "signatures",
    )
    # Of rows that repeat an id with other texts, the one with the smallest n-gram mark stands for it.
    one = signed.groupBy("doc_id").agg(F.min(F.struct("mark", "mark2", "size")).alias("m")).select("doc_id", "m.*")
    classes = one.groupBy("mark", "mark2").agg(F.min("doc_id").alias("copy_id"), F.count("*").alias("copies"))
    members = materialize(one.join(classes, ["mark", "mark2"]), "copy-classes")
    heads = members.where("doc_id = copy_id").select("doc_id", "mark", "mark2", "size", "copies")

    met = signed.drop("size").join(heads, ["doc_id", "mark", "mark2"]).select("doc_id", F.explode("bands").alias("band")).distinct()
    hubs = met.groupBy("band").agg(F.min("doc_id").alias("dst"), F.max("doc_id").alias("last")).where("dst < last")
    candidates = connected_components(met.join(hubs, "band").select(F.col("doc_id").alias("src"), "dst"))
    candidates = materialize(candidates.join(heads, F.col("node") == F.col("doc_id")), "candidate-groups")

    parts = F.greatest(F.ceil(F.count("*") / BLOCK), F.ceil(F.sum("size") / BLOCK_GRAMS)).cast("int")
    placed = (
        candidates.join(candidates.groupBy("component").agg(parts.alias("parts")), "component")
        .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))
        .select("doc_id", "mark", "copies", "component", "parts", "part")
    )
    # Written first, so that the planner knows how small the list is.  Where it is too long to be sent to every task,
    # only the texts that can be on it are shuffled to meet it.
    placed = materialize(placed, "candidate-blocks")
    sets = mark_known(texts, placed, ["doc_id"]).where("_known").join(placed, "doc_id").select("text", *placed.columns).mapInArrow(
        _sets(size), "doc_id long, mark long, copies long, component long, parts int, part int, grams binary"
    )
    blocks = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "component",
        F.least("part", "other").alias("low"),
        F.greatest("part", "other").alias("high"),
        "part",
        "doc_id",
        "copies",
        "grams",
    )
    found = materialize(
        blocks.groupBy("component", "low", "high").applyInPandas(_compare(similarity), "src long, dst long, links long"),
        "similar-documents",
    )
    groups = connected_components(found.where("dst IS NOT NULL").select("src", "dst"))
    links = found.where("dst IS NULL").groupBy("src").agg(F.sum("links").alias("links"))

    heads = heads.select(F.col("doc_id").alias("copy_id")).join(links.withColumnRenamed("src", "copy_id"), "copy_id", "left")
    heads = heads.join(groups.withColumnRenamed("node", "copy_id"), "copy_id", "left")
    known = members.join(heads, "copy_id").select(
        "doc_id",
        F.coalesce("component", "copy_id").alias("class_id"),
        "copy_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    return texts.select("doc_id").distinct().join(known, "doc_id", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("copy_id", "doc_id").alias("copy_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )


def drop_similar(documents: DataFrame) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones; rows that share an id stay together."""
    gone = similar_documents(documents).where("doc_id <> class_id").select("doc_id")
    gone = materialize(gone, "similar-documents")
    # Only documents that can be on the list meet it; the others stay where they are.
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"))
    marked = mark_known(rows, gone, ["doc_id"])
    kept = marked.where("_known").join(gone, "doc_id", "left_anti")
    return marked.where("NOT _known").unionByName(kept).select("row.*")
