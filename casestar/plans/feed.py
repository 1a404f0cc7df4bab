"""Jobs over the delivered JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casestar.sources import feed
from casestar.sources.tables import feed_files


def feed_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    return feed.file_audit(feed_files(spark, folder))


def feed_record_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return feed.rejected_records(feed_files(spark, folder))


def feed_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    return feed.field_profile(feed_files(spark, folder))


def feed_lake_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The lake rows the feed yields (accepted records), without writing them."""
    return feed.accepted_records(feed_files(spark, folder))
