"""Reading the lake and master tables.

Every table is one Parquet dataset ``<folder>/<name>.parquet``.  Reads are
lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Whole-table scan of one Parquet table by name."""
    return spark.read.parquet(table_path(folder, name))


def case_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The lake table: one row per received report, re-sends included."""
    return read_table(spark, folder, "case_reports")


def region_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The district master list; fixed size, independent of data volume."""
    return read_table(spark, folder, "region_codes")


def feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw JSON deliveries, one row per delivered file."""
    return read_table(spark, folder, "feed_files")


def report_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Later corrections of single counts."""
    return read_table(spark, folder, "report_revisions")
