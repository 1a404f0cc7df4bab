"""Data profiles of the lake: measures, dates, skew, codes and names.

Each profile is a single aggregation with map-side partial aggregation, so a
hot district or a dominant date format costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casestar.functions.dates import date_pattern
from casestar.functions.text import normalize_name
from casestar.spec import MEASURES


def measure_profile(cases: DataFrame) -> DataFrame:
    """Null, zero and negative counts, sum and maximum per measure, in one pass."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for m in MEASURES:
        c = F.col(m)
        aggs += [
            F.count_if(c.isNull()).alias(f"{m}__nulls"),
            F.count_if(c == 0).alias(f"{m}__zeros"),
            F.count_if(c < 0).alias(f"{m}__negatives"),
            F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(f"{m}__total"),
            F.max(c).alias(f"{m}__max"),
        ]
    one = cases.select(*MEASURES).agg(*aggs)
    per_measure = F.array(
        *[
            F.struct(
                F.lit(m).alias("status"),
                F.col("rows").alias("rows"),
                F.col(f"{m}__nulls").cast("bigint").alias("nulls"),
                F.col(f"{m}__zeros").cast("bigint").alias("zeros"),
                F.col(f"{m}__negatives").cast("bigint").alias("negatives"),
                F.col(f"{m}__total").alias("total"),
                F.col(f"{m}__max").cast("bigint").alias("max_value"),
            )
            for m in MEASURES
        ]
    )
    return one.select(F.inline(per_measure))


def date_format_profile(cases: DataFrame) -> DataFrame:
    """Shapes of the typed dates: digits become '9'."""
    return (
        cases.select(date_pattern("tanggal").alias("pattern"), "report_id", "tanggal")
        .groupBy("pattern")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("report_id").alias("reports"),
            F.min("tanggal").alias("min_value"),
            F.max("tanggal").alias("max_value"),
        )
    )


def district_row_counts(cases: DataFrame) -> DataFrame:
    """Rows per district code, null code as its own group."""
    return cases.groupBy(F.col("kode_kab").alias("district_id")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def district_report_share(cases: DataFrame) -> DataFrame:
    """Rows and share of all rows per district code."""
    total = cases.select(F.count(F.lit(1))).scalar()
    return district_row_counts(cases).withColumn(
        "share", F.col("rows").cast("double") / total
    )


def heavy_hitter_districts(cases: DataFrame, min_share: float = 0.01) -> DataFrame:
    """District codes holding at least ``min_share`` of the lake's rows.

    Counts come from one partially aggregated pass (one row per district per
    task), so they are exact at the cost of an approximate one.
    """
    shares = district_report_share(cases)
    return shares.where(F.col("district_id").isNotNull() & (F.col("share") >= min_share)).select(
        "district_id", F.col("rows").alias("rows_estimate")
    )


def approx_distinct_units(cases: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct units per (province, month)."""
    return (
        cases.where(F.col("kode_prov").isNotNull())
        .groupBy(
            F.col("kode_prov").alias("province_id"),
            F.substring("tanggal", 1, 7).alias("month"),
        )
        .agg(F.approx_count_distinct("unit_id", rsd).cast("bigint").alias("units_estimate"))
    )


def district_daily_quantiles(cases: DataFrame, measure: str = "confirmation_sembuh") -> DataFrame:
    """Approximate p50 and p95 of each district's daily totals of ``measure``."""
    daily = (
        cases.where(F.col("kode_kab").isNotNull() & F.col("tanggal").isNotNull())
        .groupBy(F.col("kode_kab").alias("district_id"), "tanggal")
        .agg(F.coalesce(F.sum(measure), F.lit(0)).cast("bigint").alias("total"))
    )
    q = F.percentile_approx("total", [0.5, 0.95], 10000)
    return (
        daily.groupBy("district_id")
        .agg(F.count(F.lit(1)).alias("days"), q.alias("_q"))
        .select(
            "district_id",
            "days",
            F.get("_q", 0).cast("bigint").alias("p50"),
            F.get("_q", 1).cast("bigint").alias("p95"),
        )
    )


def unknown_district_codes(cases: DataFrame, regions: DataFrame) -> DataFrame:
    """District codes absent from the master list, with their rows and spellings.

    The anti-join against the broadcast master list is narrow, so only the
    few unknown-code rows are shuffled for aggregation.
    """
    listed = regions.select(F.col("kode_kab").alias("_code")).distinct()
    unknown = cases.where(F.col("kode_kab").isNotNull()).join(
        listed, F.col("kode_kab") == F.col("_code"), "left_anti"
    )
    return unknown.groupBy(F.col("kode_kab").alias("district_id")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("report_id").alias("reports"),
        F.sort_array(F.collect_set("kode_prov")).alias("provinces"),
        F.sort_array(F.collect_set("nama_kab")).alias("names"),
    )


def district_province_conflicts(cases: DataFrame) -> DataFrame:
    """District codes seen under two or more province codes."""
    pairs = (
        cases.where(F.col("kode_kab").isNotNull() & F.col("kode_prov").isNotNull())
        .groupBy(F.col("kode_kab").alias("district_id"), F.col("kode_prov").alias("province_id"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("tanggal").alias("min_tanggal"),
            F.max("tanggal").alias("max_tanggal"),
        )
    )
    per_code = Window.partitionBy("district_id")
    return (
        pairs.withColumn("_provinces", F.count(F.lit(1)).over(per_code))
        .where(F.col("_provinces") >= 2)
        .drop("_provinces")
    )


def province_name_variants(cases: DataFrame) -> DataFrame:
    """Province codes reported with more than one exact spelling of the name."""
    pairs = (
        cases.where(F.col("kode_prov").isNotNull() & F.col("nama_prov").isNotNull())
        .groupBy(F.col("kode_prov").alias("province_id"), F.col("nama_prov").alias("province_name"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    per_code = Window.partitionBy("province_id")
    return (
        pairs.withColumn("_names", F.count(F.lit(1)).over(per_code))
        .where(F.col("_names") >= 2)
        .select(
            "province_id", "province_name", "rows", normalize_name("province_name").alias("normalized")
        )
    )
