"""Single building blocks as runnable jobs over the lake.

Each job applies one primitive of the warehouse build to the lake table (or
the feed), so every step of the refresh can be run and checked on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casestar.functions.periods import month_bucket as month_expr
from casestar.functions.periods import year_bucket as year_expr
from casestar.functions.text import split_once as split_expr
from casestar.operators import dimensions, facts, reshape
from casestar.operators.common import to_long, wide_sums
from casestar.operators.keys import dense_row_ids
from casestar.plans.warehouse import create_star_schema, geo_type, run_database
from casestar.sources import catalog, feed
from casestar.sources.tables import case_reports, feed_files, table_path
from casestar.spec import GRAINS_BY_TABLE, MEASURES, REQUIRED_COLUMNS


# Sources and sinks
def json_envelope_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of every readable file: position, shape and raw fields."""
    parsed = feed.parse_envelopes(feed.distinct_files(feed_files(spark, folder)))
    recs = feed.explode_records(parsed, ["file_id", "shape"])
    return recs.select(
        "file_id",
        F.col("record_index").cast("int").alias("record_index"),
        "shape",
        F.to_json(F.col("rec")).alias("record"),
    )


def lake_write_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Replace a catalog lake table with the lake's rows; read it back."""
    database = run_database(spark)
    catalog.write_replace(case_reports(spark, folder), database, "raw_lake")
    return spark.table(catalog.quoted(database, "raw_lake"))


def lake_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-table scan by name of a catalog table over the lake's files."""
    name = catalog.quoted(run_database(spark), "case_reports")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{table_path(folder, 'case_reports')}'")
    return spark.table(name)


def warehouse_write_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Replace one warehouse table (monthly province facts) and read it back."""
    database = run_database(spark)
    cases = case_reports(spark, folder)
    create_star_schema(spark, database, geo=geo_type(cases))
    fact = facts.fact_table(spark, cases, GRAINS_BY_TABLE["fact_province_monthly"])
    catalog.write_replace(fact, database, "fact_province_monthly")
    return spark.table(catalog.quoted(database, "fact_province_monthly"))


# Projections and reshaping
def lowercase_columns(spark: SparkSession, folder: str) -> DataFrame:
    return reshape.lowercase_columns(case_reports(spark, folder))


def select_columns(spark: SparkSession, folder: str) -> DataFrame:
    return reshape.select_columns(case_reports(spark, folder), list(REQUIRED_COLUMNS))


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    src = reshape.select_columns(case_reports(spark, folder), ["kode_kab", "kode_prov", "nama_kab"])
    return reshape.rename_columns(src, ["district_id", "province_id", "district_name"])


def unpivot_measures(spark: SparkSession, folder: str) -> DataFrame:
    src = reshape.select_columns(case_reports(spark, folder), ["tanggal", "kode_prov", *MEASURES])
    return reshape.unpivot_measures(src, ["tanggal", "kode_prov"])


def unpivot_header(spark: SparkSession, folder: str) -> DataFrame:
    """Measure names as rows, from the lake's first row (by report id)."""
    reports = reshape.select_columns(case_reports(spark, folder), ["report_id", *MEASURES])
    return reshape.unpivot_header(reshape.first_row(reports, ["report_id"]).drop("report_id"))


def dimension_lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    """Daily province totals in long form joined to the case-status dimension."""
    grain = GRAINS_BY_TABLE["fact_province_daily"]
    wide = facts.grain_totals(case_reports(spark, folder), grain)
    long = facts.long_totals(wide, [grain.period_column, grain.geo_column])
    lookup = F.broadcast(dimensions.dim_case(spark).select("status", F.col("id").alias("case_id")))
    return long.join(lookup, "status", "inner")


# Aggregations and distinct
def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    return reshape.select_columns(case_reports(spark, folder), ["kode_prov", "nama_prov"]).distinct()


def distinct_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return case_reports(spark, folder).select("kode_prov").dropDuplicates(["kode_prov"])


def grouped_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Sum per (date text, province, status) with null keys dropped."""
    keys = ["tanggal", "kode_prov"]
    return to_long(wide_sums(case_reports(spark, folder).dropna(subset=keys), keys), keys)


def dense_surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free ids 1..N over distinct (date text, province) in byte order."""
    pairs = case_reports(spark, folder).where(
        F.col("tanggal").isNotNull() & F.col("kode_prov").isNotNull()
    ).select("tanggal", "kode_prov").distinct()
    return dense_row_ids(pairs, ["tanggal", "kode_prov"]).select("id", "tanggal", "kode_prov")


def sort_rows(spark: SparkSession, folder: str) -> DataFrame:
    return reshape.sort_rows(dimensions.dim_province(case_reports(spark, folder)), ["province_id", "province_name"])


def first_row(spark: SparkSession, folder: str) -> DataFrame:
    return reshape.first_row(case_reports(spark, folder), ["report_id"])


# Scalar functions
def split_once(spark: SparkSession, folder: str) -> DataFrame:
    statuses = unpivot_header(spark, folder)
    head, rest = split_expr(F.col("status"))
    return statuses.select("status", head.alias("status_name"), rest.alias("status_detail"))


def month_bucket(spark: SparkSession, folder: str) -> DataFrame:
    return case_reports(spark, folder).select("report_id", "tanggal", month_expr("tanggal").alias("month"))


def year_bucket(spark: SparkSession, folder: str) -> DataFrame:
    return case_reports(spark, folder).select("report_id", "tanggal", year_expr("tanggal").alias("year"))
