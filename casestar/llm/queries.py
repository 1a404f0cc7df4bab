"""The operators applied to whole tables: ``query(spark, folder) -> DataFrame``.

Tables are Parquet datasets ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casestar.llm import (
    benchmark_overlap,
    compression_quality,
    filter_order,
    packing,
    personal_data,
    repeated_spans,
    rotated_codes,
    rule_ledger,
    shards,
    similar_documents,
    source_terms,
    token_files,
    web_derivatives,
)
from casestar.llm.words import limit_batches
from casestar.session import scratch_path

TOKENIZER = "word_bpe_49k.json"
# Id that ends every document in token files and training sequences.
END_ID = 2
# Of four parts of the documents by the checksum of their id, the one no label is learned from.
HELD_OUT_PART = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def held_out() -> F.Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == HELD_OUT_PART, F.lit(False))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return rotated_codes.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, 10)


def page_derivatives(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata and conversion records of all pages."""
    return web_derivatives.derive_records(_table(spark, folder, "pages"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of the tokens of all documents."""
    limit_batches(spark)
    return packing.pack_sequences(_table(spark, folder, "documents"), tokenizer_file(), END_ID)


def quality_model(spark: SparkSession, folder: str) -> compression_quality.QualityModel:
    """A model of the ``quality`` labels outside the held-out part."""
    labels = _table(spark, folder, "labels").where(~held_out())
    return compression_quality.fit_quality(_table(spark, folder, "documents"), labels)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document."""
    scored = compression_quality.score_quality(_table(spark, folder, "documents"), quality_model(spark, folder))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a digest and the places of personal data in every document."""
    limit_batches(spark)
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        *[personal_data.count_kind("base", kind).alias(f"n_{kind}") for kind in personal_data.KINDS[:4]],
        F.sha2(personal_data.spans_text("base"), 256).alias("base_sha256"),
        personal_data.spans_text("spans").alias("spans"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps when passages of earlier documents are removed."""
    kept = repeated_spans.remove_repeated_spans(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 16 shards of near-equal bytes."""
    placed = shards.shard_documents(_table(spark, folder, "documents"), 16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of similar documents and its number of links."""
    return similar_documents.similar_documents(_table(spark, folder, "documents"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in passages of benchmark items."""
    found = benchmark_overlap.find_overlaps(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    n_hit = benchmark_overlap.hit_words()
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's ids are in the token files written from all documents, and their checksum."""
    limit_batches(spark)
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), path, tokenizer_file(), END_ID)
    return token_files.read_token_files(spark, path).mapInArrow(
        token_files.ids_crc32, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements of every document, its failed rules as bits, and whether the current policy keeps it."""
    ledger = rule_ledger.write_ledger(_table(spark, folder, "documents"))
    base = [F.col("measured")[name].alias(name) for name in rule_ledger.MEASUREMENTS[:5]]
    return ledger.select(
        "doc_id",
        *base,
        rule_ledger.fails_policy("base-1").alias("base_failed"),
        (~rule_ledger.fails_policy("web-2")).alias("kept"),
        "failures",
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from every source, in all orders."""
    return filter_order.audit_orders(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the terms of every source differ from its language's and from other sources'."""
    limit_batches(spark)
    return source_terms.source_divergence(_table(spark, folder, "documents"))
