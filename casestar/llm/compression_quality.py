"""Text quality from how well a text compresses with dictionaries of good and of bad text.

Two zstandard dictionaries are trained on labelled documents, one on good and
one on bad ones.  A text is cut into pieces, all of it, and every piece is
compressed with both; a piece shares more with the dictionary that makes it
smaller.  The difference of the two total sizes over their sum is turned into
the probability of a good label by a logistic curve fitted on labelled
documents that no dictionary has seen.

Training reads at most ``SAMPLE_DOCUMENTS`` documents of each label, chosen by
a hash of their id.  The dictionaries of each label are made from about
``SAMPLE_PIECES`` pieces at most, drawn alike from all pieces of these documents;
scoring reads everything.  A document with both labels counts for both.  The curve weighs each label by how many it stands for, so the share
of good labels is that of all labels, however few are read.  Null texts count as empty; an empty text gets the score of a text
that both dictionaries compress alike.  With labels of one kind only, or none,
every score is the share of good labels (0.5 without labels).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIECE_BYTES = 512
DICTIONARY_BYTES = 256 * 1024
SAMPLE_DOCUMENTS = 4000
SAMPLE_PIECES = 24_000
LEVEL = 3
# Scores from here on predict a good label.
ACCEPTED = 0.7


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of bad and good text, and the logistic curve over the size difference."""

    bad: bytes
    good: bytes
    slope: float
    intercept: float


def _pieces(text: bytes) -> list[bytes]:
    return [text[k : k + PIECE_BYTES] for k in range(0, len(text), PIECE_BYTES)]


def _sample_pieces(shares: dict[int, float]):
    """The share of all pieces of each label, chosen by their checksum."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, found = [], []
            for quality, text in zip(batch.column("quality").to_pylist(), batch.column("text").to_pylist(), strict=True):
                picked = [piece for piece in _pieces((text or "").encode()) if zlib.crc32(piece) < shares[quality] * 2**32]
                found += picked
                labels += [quality] * len(picked)
            yield pa.record_batch([pa.array(labels, pa.int32()), pa.array(found, pa.binary())], names=["quality", "piece"])

    return sample


def _train(pieces: list[bytes]) -> bytes:
    size = min(DICTIONARY_BYTES, max(1024, sum(map(len, pieces)) // 8))
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except zstandard.ZstdError:  # too little text to find common parts in
        return b"".join(pieces)[-DICTIONARY_BYTES:]


def _differences(model: QualityModel):
    """Adds ``difference``: positive when the good dictionary compresses the text better."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = []
        for content in (model.bad, model.good):
            words = zstandard.ZstdCompressionDict(content)
            words.precompute_compress(level=LEVEL)
            squeeze.append(zstandard.ZstdCompressor(dict_data=words, write_content_size=False, write_dict_id=False).compress)
        for batch in batches:
            out = []
            for text in batch.column("text"):
                bad = good = 0
                for piece in _pieces((text.as_py() or "").encode()):
                    bad += len(squeeze[0](piece))
                    good += len(squeeze[1](piece))
                out.append((bad - good) / (bad + good) if bad else 0.0)
            kept = batch.drop_columns(["text"])
            yield pa.record_batch([*kept.columns, pa.array(out, pa.float64())], names=[*kept.schema.names, "difference"])

    return measure


def _fit_curve(x: np.ndarray, y: np.ndarray, counts: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic curve, by Newton steps with a little shrinkage; row k counts ``counts[k]`` times."""
    scale = float(np.std(x)) or 1.0
    table = np.stack([x / scale, np.ones(len(x))], axis=1)
    weights, shrink = np.zeros(2), np.diag([1e-2, 1e-4])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(table @ weights, -30, 30)))
        step = np.linalg.solve(
            (table * (counts * p * (1 - p))[:, None]).T @ table + shrink, table.T @ (counts * (y - p)) - shrink @ weights
        )
        weights += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0] / scale), float(weights[1])


def fit_quality(documents: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> QualityModel:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1) and the texts they mark."""
    usable = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    # A limit behind a sort keeps the first rows of every partition only, so no task sorts a whole label.
    bad, good = (usable.where(F.col("quality") == k).orderBy(*order).limit(sample_documents) for k in (0, 1))
    sample = (
        bad.union(good)
        .withColumn("place", F.row_number().over(Window.partitionBy("quality").orderBy(*order)))
        .withColumn("fitted", F.col("place") % 4 == 0)
        .drop("place")
    )
    marked = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").drop("doc_id")
    pieces: dict[int, list[bytes]] = {0: [], 1: []}
    unfitted = marked.where("NOT fitted")
    counted = unfitted.groupBy("quality").agg(F.sum(F.ceil(F.octet_length("text") / PIECE_BYTES)).alias("pieces")).collect()
    shares = {r.quality: min(1.0, SAMPLE_PIECES / max(1, r.pieces or 0)) for r in counted}
    for row in unfitted.mapInArrow(_sample_pieces(shares), "quality int, piece binary").collect():
        pieces[row.quality].append(bytes(row.piece))
    if not pieces[0] or not pieces[1]:
        share = (len(pieces[1]) > 0) + 0.5 * (not pieces[0] and not pieces[1])
        return QualityModel(b"bad", b"good", 0.0, float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    model = QualityModel(_train(sorted(pieces[0])), _train(sorted(pieces[1])), 1.0, 0.0)
    scored = marked.where("fitted").drop("fitted").mapInArrow(_differences(model), "quality int, difference double").toPandas()
    stands_for = {r["quality"]: max(1.0, r["count"] / sample_documents) for r in usable.groupBy("quality").count().collect()}
    slope, intercept = _fit_curve(
        scored["difference"].to_numpy(float), scored["quality"].to_numpy(float), scored["quality"].map(stands_for).to_numpy(float)
    )
    return QualityModel(model.bad, model.good, slope, intercept)


def probability(model: QualityModel) -> Column:
    return 1 / (1 + F.exp(-(F.col("difference") * F.lit(model.slope) + F.lit(model.intercept))))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``ACCEPTED`` on)."""
    scored = documents.select("doc_id", "text").mapInArrow(_differences(model), "doc_id long, difference double")
    scored = scored.select("doc_id", probability(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))


def keep_good(documents: DataFrame, model: QualityModel) -> DataFrame:
    """The rows whose text is predicted to be good, with all their columns."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pa.record_batch([batch.column("text")], names=["text"])
            difference = next(_differences(model)(iter([text]))).column("difference").to_numpy()
            score = 1 / (1 + np.exp(-(difference * model.slope + model.intercept)))
            yield batch.filter(pa.array(score >= ACCEPTED))

    return documents.mapInArrow(choose, documents.schema)
