"""Token ids of a corpus in files of compressed bit planes.

A file set is a Parquet table of segments.  A segment holds the ids of whole
documents in ascending order, cut into blocks of ``BLOCK_IDS`` ids.  Each block
is transposed into planes, the k-th plane having the k-th byte (or bit) of every id,
and each plane is compressed with zstandard; high planes of small ids shrink
to almost nothing.  ``index`` has the end of every plane in ``planes``, so a
reader can decode one block without the others.  Segments are in order of
``part`` and then ``before``, the ids of the part before the segment;
``doc_ids`` and ``counts`` list their documents.

Null texts have no ids but the end id.  Documents without an id come first, as
in an ascending sort; rows that repeat an id are ordered by their text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casestar.llm.tokens import text_encoder
from casestar.llm.words import slices

BLOCK_IDS = 1 << 16
# A segment is closed once it has this many ids; a longer document makes a longer one.
SEGMENT_IDS = 1 << 20
LEVEL = 3

SEGMENTS = (
    "part int, before long, bits boolean, doc_ids array<long>, counts array<long>, index array<long>, planes binary"
)


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """Planes of one block of ids, lowest byte (or bit) first."""
    raw = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits:
        return [p.tobytes() for p in np.packbits(np.unpackbits(raw, axis=1, bitorder="little").T, axis=1)]
    return [p.tobytes() for p in raw.T]


def from_planes(planes: list[bytes], count: int) -> np.ndarray:
    """The ``count`` ids of a block; the number of planes tells bytes from bits."""
    table = np.stack([np.frombuffer(p, np.uint8) for p in planes])
    if len(planes) == 32:
        table = np.packbits(np.unpackbits(table, axis=1, count=count).T, axis=1, bitorder="little").T
    return np.ascontiguousarray(table.T).view("<u4").reshape(-1)


def pack(ids: np.ndarray, bits: bool = False) -> tuple[list[int], bytes]:
    """All blocks of a segment: the end of each plane, and the planes."""
    squeeze = zstandard.ZstdCompressor(level=LEVEL).compress
    planes = [squeeze(p) for k in range(0, len(ids), BLOCK_IDS) for p in to_planes(ids[k : k + BLOCK_IDS], bits)]
    return np.cumsum([len(p) for p in planes], dtype=np.int64).tolist(), b"".join(planes)


def unpack(index: list[int], planes: bytes, count: int, bits: bool) -> np.ndarray:
    """The ``count`` ids of a segment."""
    expand, width, view = zstandard.ZstdDecompressor().decompress, 32 if bits else 4, memoryview(planes)
    parts = [expand(view[a:b]) for a, b in zip([0, *index], index)]
    blocks = [
        from_planes(parts[k * width : (k + 1) * width], min(BLOCK_IDS, count - k * BLOCK_IDS))
        for k in range(len(parts) // width)
    ]
    return np.concatenate(blocks) if blocks else np.zeros(0, np.uint32)


def _segments(tokenizer: str, end_id: int, bits: bool):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        waiting: list[np.ndarray] = []
        docs: list[int | None] = []
        counts: list[int] = []
        part = before = 0

        def close() -> pa.RecordBatch:
            index, planes = pack(np.concatenate(waiting), bits)
            row = {"part": part, "before": before, "bits": bits, "doc_ids": list(docs), "counts": list(counts)}
            return pa.RecordBatch.from_pylist([row | {"index": index, "planes": planes}], schema=_ARROW_SEGMENTS)

        for batch in batches:
            for piece in slices(batch):
                part = piece.column("part")[0].as_py()
                ids, first = encoder.encode(piece.column("text"))
                ids = np.insert(ids, first[1:], end_id)
                first = first + np.arange(len(first))
                held, at = sum(counts), 0
                for k, doc in enumerate(piece.column("doc_id").to_pylist()):
                    docs.append(doc)
                    counts.append(int(first[k + 1] - first[k]))
                    held += counts[-1]
                    if held >= SEGMENT_IDS:
                        waiting.append(ids[at : first[k + 1]])
                        yield close()
                        before += held
                        waiting, docs, counts, held, at = [], [], [], 0, int(first[k + 1])
                waiting.append(ids[at:])
        if docs:
            yield close()

    return build


_ARROW_SEGMENTS = pa.schema(
    [
        ("part", pa.int32()),
        ("before", pa.int64()),
        ("bits", pa.bool_()),
        ("doc_ids", pa.list_(pa.int64())),
        ("counts", pa.list_(pa.int64())),
        ("index", pa.list_(pa.int64())),
        ("planes", pa.binary()),
    ]
)


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int, bits: bool = False) -> None:
    """Encode ``documents`` (``doc_id``, ``text``) in ascending id order and write the segments to ``path``."""
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange(parts, "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("part", F.spark_partition_id())
    )
    segments = ordered.mapInArrow(_segments(tokenizer, end_id, bits), SEGMENTS)
    segments.write.option("compression", "none").parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ends = np.cumsum(row["counts"])
            ids = unpack(row["index"], row["planes"], int(ends[-1]), row["bits"])
            starts = ends - row["counts"]
            yield pa.record_batch(
                [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(starts + row["start"] + row["before"], pa.int64()),
                    pa.array(row["counts"], pa.int64()),
                    pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
                ],
                names=["doc_id", "start", "n_tokens", "ids"],
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a file set: ``doc_id``, ``start`` (ids before it), ``n_tokens``, ``ids``.

    ``ids`` has little-endian unsigned 32-bit integers.
    """
    segments = spark.read.parquet(path)
    ids = F.aggregate("counts", F.lit(0).cast("long"), lambda total, count: total + count)
    parts = segments.groupBy("part").agg(F.max(F.col("before") + ids).alias("total"))
    earlier = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("start"))
    # One row for each part that was written, a number set by the session and not by the data.
    return segments.join(F.broadcast(parts), "part").mapInArrow(
        _documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def ids_crc32(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``ids`` by their unsigned CRC-32 as ``ids_crc32``."""
    for batch in batches:
        sums = pa.array([zlib.crc32(x.as_buffer()) for x in batch.column("ids")], pa.int64())
        yield pa.record_batch([*batch.drop_columns(["ids"]).columns, sums], names=["doc_id", "start", "n_tokens", "ids_crc32"])
