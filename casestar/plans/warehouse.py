"""The warehouse refresh: validate the lake, rebuild nine tables, publish.

One pass over the lake builds a base aggregate with one row per distinct
(date text, province code and name, district code and name), null keys kept,
holding the eleven measure sums and the row count.  Its size is bounded by
days x districts x name spellings, not by the number of reports.  It is
written once as a reliable checkpoint, and validation, both geo dimensions
and all six facts are derived from it, so the lake is read exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casestar.operators import dimensions, facts
from casestar.operators.common import measure_sums
from casestar.operators.reshape import select_columns
from casestar.session import materialize, scratch_path
from casestar.sources import catalog, feed
from casestar.sources.jdbc import read_jdbc, write_replace_jdbc
from casestar.sources.tables import case_reports, feed_files
from casestar.spec import ATTRIBUTES, FACT_GRAINS, FEED_COLUMNS, MEASURES, REQUIRED_COLUMNS, WAREHOUSE_TABLES

INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


class LakeValidationError(ValueError):
    """The lake cannot be loaded; nothing was written."""


def check_schema(cases: DataFrame) -> None:
    """Required columns present and every measure an integer type (no scan)."""
    missing = [c for c in REQUIRED_COLUMNS if c not in cases.columns]
    if missing:
        raise LakeValidationError(f"missing required columns: {missing}")
    types = {f.name: f.dataType for f in cases.schema.fields}
    bad = [m for m in MEASURES if not isinstance(types[m], INTEGER_TYPES)]
    if bad:
        raise LakeValidationError(f"measure columns are not integers: {bad}")


def base_aggregate(cases: DataFrame) -> DataFrame:
    """Measure sums and row count per distinct attribute tuple, null keys kept."""
    check_schema(cases)
    src = select_columns(cases, list(REQUIRED_COLUMNS))
    return src.groupBy(*ATTRIBUTES).agg(*measure_sums(), F.count(F.lit(1)).alias("_rows"))


def check_base(base: DataFrame) -> None:
    """Reject an empty lake or any null date, from the (small) base aggregate."""
    stats = base.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("tanggal").isNull(), F.col("_rows"))), F.lit(0)).alias("null_dates"),
    ).first()
    if stats["rows"] == 0:
        raise LakeValidationError("the lake table has no rows")
    if stats["null_dates"] > 0:
        raise LakeValidationError(f"{stats['null_dates']} lake rows have a null date")


def warehouse_frames(spark: SparkSession, base: DataFrame) -> dict[str, DataFrame]:
    """The nine tables as DataFrames over the base aggregate."""
    frames = {
        "dim_province": dimensions.dim_province(base),
        "dim_district": dimensions.dim_district(base),
        "dim_case": dimensions.dim_case(spark, base),
    }
    frames.update(facts.all_fact_tables(spark, base))
    return frames


def prepared_warehouse(spark: SparkSession, cases: DataFrame) -> dict[str, DataFrame]:
    """Validate the lake and return the nine tables, ready to write."""
    check_schema(cases)
    base = materialize(base_aggregate(cases), "base-aggregate")
    check_base(base)
    return warehouse_frames(spark, base)


def geo_type(cases: DataFrame) -> str:
    return dict((f.name, f.dataType) for f in cases.schema.fields)["kode_prov"].simpleString().upper()


def create_star_schema(spark: SparkSession, database: str, location: str | None = None, geo: str = "STRING") -> None:
    """Create the database and the nine tables when absent (idempotent)."""
    catalog.create_database(spark, database, location)
    catalog.create_dim_tables(spark, database, geo)
    catalog.create_fact_tables(spark, database, geo)


def load_warehouse(spark: SparkSession, cases: DataFrame, database: str) -> DataFrame:
    """Full refresh of the nine tables; returns (table_name, rows, total).

    Validation runs before any write; on failure every existing table is left
    as it was.  Ids are deterministic, so a rerun (also after a stop midway)
    writes identical tables.
    """
    frames = prepared_warehouse(spark, cases)
    create_star_schema(spark, database, geo=geo_type(cases))
    written = []
    for name in WAREHOUSE_TABLES:
        rows, total = catalog.write_replace_counted(frames[name], database, name)
        written.append((name, rows, total))
    return spark.createDataFrame(written, catalog.SUMMARY_SCHEMA)


def export_to_database(
    spark: SparkSession,
    cases: DataFrame,
    url: str,
    properties: dict[str, str],
    schema: str | None = None,
) -> DataFrame:
    """Publish the nine tables to a relational database over JDBC.

    The database schema must already exist.  Tables are replaced one after
    another (no cross-table transaction) and read back for the summary.
    """
    frames = prepared_warehouse(spark, cases)
    parts = []
    for name in WAREHOUSE_TABLES:
        target = f"{schema}.{name}" if schema else name
        write_replace_jdbc(frames[name], url, target, properties)
        back = read_jdbc(spark, url, target, properties)
        total = F.sum("total").cast("bigint") if "total" in back.columns else F.lit(None).cast("bigint")
        parts.append(
            back.agg(F.count(F.lit(1)).cast("bigint").alias("rows"), total.alias("total")).select(
                F.lit(name).alias("table_name"), "rows", "total"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_feed(spark: SparkSession, files: DataFrame, database: str, lake_table: str = "lake") -> DataFrame:
    """Replace the lake table with every accepted feed record.

    Rejected records and files without records go to ``<lake>_rejected_records``
    and ``<lake>_file_audit`` in the same database.  The bodies are parsed once
    for all three tables.  Returns the lake table.
    """
    catalog.create_database(spark, database)
    judged = materialize(feed.judged_records(files), "feed-records")
    in_record = F.col("record_index").isNotNull()
    lake = judged.where(in_record & F.col("reason").isNull()).select("row.*").select(*FEED_COLUMNS)
    catalog.write_replace(lake, database, lake_table)
    rejected = judged.where(F.col("reason").isNotNull())
    catalog.write_replace(
        rejected.select("file_id", "record_index", "report_id", "reason", "fields"), database, f"{lake_table}_rejected_records"
    )
    catalog.write_replace(
        judged.where(~in_record).select("file_id", "file_name", "parse_status", "shape"), database, f"{lake_table}_file_audit"
    )
    return spark.table(catalog.quoted(database, lake_table))


def star_refresh(spark: SparkSession, files: DataFrame, database: str, lake_table: str = "lake") -> DataFrame:
    """JSON deliveries to the nine published tables: ingest, then load.

    Stops at the first failure.  Every step replaces whole tables, so a run
    restarted from the beginning ends with the same tables as one clean run.
    """
    lake = ingest_feed(spark, files, database, lake_table)
    summary = load_warehouse(spark, lake, database)
    lake_row = lake.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        F.lit("lake").alias("table_name"), "rows", F.lit(None).cast("bigint").alias("total")
    )
    return lake_row.unionByName(summary)


def run_database(spark: SparkSession) -> str:
    """A new database under the shared checkpoint folder, so no run replaces another's tables."""
    path = scratch_path(spark, "warehouse")
    database = f"casestar_{path.rsplit('-', 1)[1]}"
    catalog.create_database(spark, database, path)
    return database


# (spark, folder) entry points
def load_warehouse_job(spark: SparkSession, folder: str) -> DataFrame:
    database = run_database(spark)
    return load_warehouse(spark, case_reports(spark, folder), database)


def ingest_feed_to_lake(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_feed(spark, feed_files(spark, folder), run_database(spark), "lake")


def run_star_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return star_refresh(spark, feed_files(spark, folder), run_database(spark), "lake")
