"""From raw documents to packed training sequences.

Each stage takes ``(spark, documents, folder)`` and works on all that the stage
before it kept.  All but the last return the columns of ``documents``; the last
returns the training sequences with their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casestar.llm import benchmark_overlap, compression_quality, packing, personal_data, queries, similar_documents
from casestar.llm.words import limit_batches
from casestar.session import materialize


def drop_poor_text(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the quality labels' model predicts to be good."""
    limit_batches(spark)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~queries.held_out())
    return compression_quality.keep_good(documents, compression_quality.fit_quality(documents, labels))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    limit_batches(spark)
    return similar_documents.drop_similar(documents)


def cut_benchmark_passages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Remove benchmark passages, and documents that mostly consist of them."""
    limit_batches(spark)
    return benchmark_overlap.remove_overlaps(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    limit_batches(spark)
    return personal_data.mask_personal_data(documents)


def pack_sequences(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Pack the tokens of what is left into training sequences."""
    limit_batches(spark)
    return packing.pack_sequences(documents, queries.tokenizer_file(), queries.END_ID)


STAGES = [
    ("quality", drop_poor_text),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", cut_benchmark_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet``, writing and rereading each one's result."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        documents = materialize(stage(spark, documents, folder), f"pipeline-{name}")
    return documents
