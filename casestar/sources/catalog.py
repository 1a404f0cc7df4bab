"""Warehouse tables in the Spark catalog: DDL, replace-writes and read-back.

Tables are Parquet tables in one database.  Every write replaces a table
whole (schema included); there is no transaction across tables, so callers
validate and compute everything before the first write.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from casestar.spec import DIMENSION_TABLES, FACT_GRAINS


def quoted(*parts: str) -> str:
    return ".".join("`" + p.replace("`", "``") + "`" for p in parts)


def warehouse_columns(geo_type: str = "STRING") -> dict[str, list[tuple[str, str]]]:
    """Column names and SQL types of the nine tables; geo ids keep the lake's type."""
    cols: dict[str, list[tuple[str, str]]] = {
        "dim_province": [("province_id", geo_type), ("province_name", "STRING")],
        "dim_district": [("district_id", geo_type), ("province_id", geo_type), ("district_name", "STRING")],
        "dim_case": [("id", "BIGINT"), ("status_name", "STRING"), ("status_detail", "STRING"), ("status", "STRING")],
    }
    for g in FACT_GRAINS:
        cols[g.table_name] = [
            ("id", "BIGINT"),
            (g.geo_column, geo_type),
            ("case_id", "BIGINT"),
            (g.period_column, "STRING"),
            ("total", "BIGINT"),
        ]
    return cols


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}{loc}")


def create_tables(spark: SparkSession, database: str, tables: list[str], geo_type: str = "STRING") -> None:
    """CREATE TABLE IF NOT EXISTS for each named table, as Parquet."""
    cols = warehouse_columns(geo_type)
    for t in tables:
        body = ", ".join(f"{quoted(c)} {ty}" for c, ty in cols[t])
        spark.sql(f"CREATE TABLE IF NOT EXISTS {quoted(database, t)} ({body}) USING parquet")


def create_dim_tables(spark: SparkSession, database: str, geo_type: str = "STRING") -> None:
    create_tables(spark, database, list(DIMENSION_TABLES), geo_type)


def create_fact_tables(spark: SparkSession, database: str, geo_type: str = "STRING") -> None:
    create_tables(spark, database, [g.table_name for g in FACT_GRAINS], geo_type)


def write_replace(df: DataFrame, database: str, table: str) -> None:
    """Replace a catalog table with ``df`` (data and schema)."""
    df.write.mode("overwrite").format("parquet").saveAsTable(quoted(database, table))


def publish_version(df: DataFrame, database: str, view: str, columns: list[str]) -> DataFrame:
    """Write ``df`` as a new table and make ``view`` show its ``columns``; returns the table.

    The new table may be computed from what the view showed before.
    """
    spark = df.sparkSession
    version = f"{view}_{uuid.uuid4().hex[:12]}"
    write_replace(df, database, version)
    shown = ", ".join(map(quoted, columns))
    spark.sql(f"CREATE OR REPLACE VIEW {quoted(database, view)} AS SELECT {shown} FROM {quoted(database, version)}")
    return spark.table(quoted(database, version))


def publish_files(spark: SparkSession, path: str, database: str, view: str) -> None:
    """Make ``view`` show the Parquet files under ``path``."""
    spark.sql(f"CREATE OR REPLACE VIEW {quoted(database, view)} AS SELECT * FROM parquet.{quoted(path)}")


def write_replace_counted(df: DataFrame, database: str, table: str) -> tuple[int, int | None]:
    """Replace a table and return (rows, sum of total) of what was written.

    The counts are observed metrics of the write itself, so no second pass
    reads the table back.
    """
    observation = Observation(f"written_{table}")
    total = F.sum("total").cast("bigint") if "total" in df.columns else F.lit(None).cast("bigint")
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"), total.alias("total"))
    write_replace(observed, database, table)
    metrics = observation.get
    return metrics["rows"], metrics["total"]


SUMMARY_SCHEMA = "table_name STRING, rows BIGINT, total BIGINT"
