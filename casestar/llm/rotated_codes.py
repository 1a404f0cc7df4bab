"""Nearest neighbours by one-bit codes of randomly rotated vectors.

Vectors are centred, scaled to unit length and turned by a random rotation; the
code of a vector is the sign of each coordinate, packed to bits.  With two
scalars, the vector's length and how well the code matches the vector, the code
gives an estimate of any inner product and a bound on its error.  A candidate is
compared exactly only when the lower bound of its distance is below the k-th
smallest upper bound seen for the query.

Codes are made once for each vector.  Queries and candidates meet in blocks of
bounded size, each pair of blocks in one task, and only the k best of each pair
are shuffled on.

Vectors that are null, zero, or have null or non-finite components take no
part, nor do rows without an id.  Of rows that repeat an id, the smallest
vector counts.  Vectors are compared with vectors of the same dimension only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CANDIDATE_BLOCK = 8192
QUERY_BLOCK = 1024
# Half-width of the error bound in standard deviations of the estimate.
ERROR_WIDTH = 3.0
_EXACT_PAIRS = 1 << 15


def rotation(dimension: int, seed: int = 11) -> np.ndarray:
    """A random orthogonal matrix, the same for the same arguments."""
    turned, upper = np.linalg.qr(np.random.default_rng(seed).normal(size=(dimension, dimension)))
    return turned * np.sign(np.diag(upper))


def encode(vectors: np.ndarray, centre: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, length from the centre, and the inner product of each unit vector with its code."""
    moved = (vectors - centre) @ turn
    length = np.linalg.norm(moved, axis=1)
    match = np.abs(moved).sum(axis=1) / np.sqrt(moved.shape[1]) / np.where(length > 0, length, 1)
    return np.packbits(moved > 0, axis=1), length, np.where(length > 0, match, 1)


def distance_bounds(
    queries: np.ndarray, codes: np.ndarray, length: np.ndarray, match: np.ndarray, centre: np.ndarray, turn: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of the squared distances of all queries to all codes; infinite where numbers grow too large."""
    dimension = len(centre)
    moved = ((queries - centre) @ turn).astype(np.float32)
    from_centre = np.linalg.norm(moved, axis=1)[:, None]
    signs = np.unpackbits(codes, axis=1, count=dimension).astype(np.float32) * 2 - 1
    product = (moved @ signs.T) / np.float32(np.sqrt(dimension)) / match * length
    error = ERROR_WIDTH * from_centre * length * np.sqrt(np.maximum(1 - match**2, 0) / match**2 / max(1, dimension - 1))
    middle = from_centre**2 + length**2 - 2 * product
    slack = 2 * error + 1e-5 * (from_centre**2 + length**2)
    known = np.isfinite(middle) & np.isfinite(slack)
    return np.where(known, middle - slack, -np.inf), np.where(known, middle + slack, np.inf)


def _coded(centres: dict[int, np.ndarray]):
    def add_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = batch.column("vec_id"), batch.column("vector")
            sizes = vectors.value_lengths().to_numpy()
            for size in np.unique(sizes):
                rows = pa.array(np.flatnonzero(sizes == size))
                chosen = vectors.take(rows)
                table = chosen.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                codes, length, match = encode(table, centres[int(size)], rotation(int(size)))
                yield pa.record_batch(
                    [
                        ids.take(rows),
                        pa.array(np.full(len(rows), size, np.int32)),
                        pa.array([c.tobytes() for c in codes], pa.binary()),
                        pa.array(length),
                        pa.array(match.astype(np.float64)),
                        pa.array([v.tobytes() for v in table], pa.binary()),
                    ],
                    names=["vec_id", "dimension", "code", "length", "match", "vector"],
                )

    return add_codes


def _search(centres: dict[int, np.ndarray], k: int):
    def search(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        """The ``k`` nearest rows of one block of candidates for each query of one block."""
        columns = ["query_id", "vec_id", "score"]
        if queries.empty or block.empty:
            return pd.DataFrame(columns=columns).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})
        dimension = int(block["dimension"].iat[0])
        stack = lambda column, kind: np.frombuffer(b"".join(column), kind).reshape(len(column), -1)
        centre, turn = centres[dimension], rotation(dimension)
        asked, held = stack(queries["vector"], np.float64), stack(block["vector"], np.float64)
        query_ids, ids = queries["vec_id"].to_numpy(), block["vec_id"].to_numpy()
        codes, length, match = stack(block["code"], np.uint8), block["length"].to_numpy(), block["match"].to_numpy()
        found = []
        for at in range(0, len(asked), 128):
            some = slice(at, at + 128)
            low, high = distance_bounds(asked[some], codes, length, match, centre, turn)
            own = query_ids[some][:, None] == ids[None, :]
            low[own] = high[own] = np.inf
            limit = np.partition(high, k - 1, axis=1)[:, k - 1 : k] if len(ids) > k else np.full((len(low), 1), np.inf)
            row, column = np.nonzero((low <= limit) & ~own)
            score = np.empty(len(row))
            for a in range(0, len(row), _EXACT_PAIRS):
                pair = slice(a, a + _EXACT_PAIRS)
                score[pair] = np.sqrt(((asked[at + row[pair]] - held[column[pair]]) ** 2).sum(axis=1))
            order = np.lexsort((ids[column], score, row))
            row, column, score = row[order], column[order], score[order]
            best = np.arange(len(row)) - np.searchsorted(row, row) < k
            found.append(pd.DataFrame(dict(zip(columns, (query_ids[at + row[best]], ids[column[best]], score[best]), strict=True))))
        return pd.concat(found)

    return search


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest other vectors of every vector that ``is_query`` picks.

    Takes ``vec_id`` and ``embedding``; returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the Euclidean distance.  Ties go to the smaller id.
    """
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = (
        vectors.where(F.col("vec_id").isNotNull() & finite & F.exists(values, lambda x: x != 0))
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(values).alias("vector"))
    )
    # Long vectors weigh less, so that a few very long ones don't move the centre away from all others.
    weight = 1 / F.greatest(F.array_max(F.transform("vector", F.abs)), F.lit(1e-300))
    sizes = usable.groupBy(F.size("vector").alias("dimension")).agg(
        F.count("*").alias("rows"),
        F.count(F.when(is_query, 1)).alias("queries"),
        Summarizer.mean(array_to_vector(F.col("vector")), weight).alias("centre"),
    )
    sizes = sizes.collect()
    centres = {r.dimension: r.centre.toArray() for r in sizes}
    blocks = max([1, *(-(-r.rows // CANDIDATE_BLOCK) for r in sizes)])
    query_blocks = max([1, *(-(-r.queries // QUERY_BLOCK) for r in sizes)])

    coded = usable.mapInArrow(
        _coded(centres), "vec_id long, dimension int, code binary, length double, match double, vector binary"
    )
    number = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = coded.withColumn("block", number(blocks)).withColumn("query_block", every(query_blocks))
    queries = (
        usable.where(is_query)
        .mapInArrow(_coded(centres), coded.schema)
        .select("vec_id", "dimension", "vector", number(query_blocks).alias("query_block"))
        .withColumn("block", every(blocks))
    )
    keys = ["dimension", "query_block", "block"]
    near = (
        queries.groupBy(*keys)
        .cogroup(candidates.groupBy(*keys))
        .applyInPandas(_search(centres, k), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
