"""Which province and name a district carried on which days, and reports joined to what held on theirs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casestar.functions.text import normalize_name
from casestar.operators.common import dedupe_reports, with_report_date


def district_versions(cases: DataFrame) -> DataFrame:
    """One row per district and stretch of days on which most of its reports name the same province and name.

    A version lasts until the day before the next one; the last has no end.
    Ties go to the smaller province, then name.  Only counts per day are
    sorted, so a district with very many reports is no larger than others.
    """
    columns = ["report_id", "tanggal", "kode_kab", "kode_prov", "nama_kab"]
    reports = with_report_date(dedupe_reports(cases.select(*columns))).dropna(subset=["report_date", *columns[2:]])
    place = [F.col("kode_prov").alias("province_id"), normalize_name("nama_kab").alias("district_name")]
    counts = reports.groupBy(F.col("kode_kab").alias("district_id"), "report_date", *place).agg(F.count("*").alias("n"))
    held = F.min(F.struct(-F.col("n"), "province_id", "district_name")).alias("held")
    daily = counts.groupBy("district_id", "report_date").agg(held).select("district_id", "report_date", "held.province_id", "held.district_name")

    by_day = Window.partitionBy("district_id").orderBy("report_date")
    pair = F.struct("province_id", "district_name")
    starts = daily.withColumn("before", F.lag(pair).over(by_day)).where(~F.col("before").eqNullSafe(pair))
    return starts.select(
        "district_id",
        F.row_number().over(by_day).cast("bigint").alias("version"),
        "province_id",
        "district_name",
        F.col("report_date").alias("valid_from"),
        F.date_sub(F.lead("report_date").over(by_day), 1).alias("valid_to"),
    )


def _month(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def join_as_of(rows: DataFrame, versions: DataFrame, date: str = "report_date") -> DataFrame:
    """Add the version of its district that held on each row's day (null if none did).

    ``versions`` has ``district_id``, ``valid_from`` and ``valid_to`` (null: still
    valid).  Versions are listed once for every month they touch, so rows meet
    those of their month by equality, and only these are compared by day.
    """
    last = rows.agg(F.max(date)).first()[0]
    end = F.greatest(F.coalesce("valid_to", F.lit(last).cast("date"), "valid_from"), "valid_from")
    listed = versions.withColumn("_month", F.explode(F.sequence(_month(F.col("valid_from")), _month(end)))).withColumnRenamed("district_id", "_district")
    holds = (
        (rows["district_id"] == listed["_district"])
        & (_month(F.col(date)) == F.col("_month"))
        & (F.col(date) >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col(date) <= F.col("valid_to")))
    )
    return rows.join(listed, holds, "left").drop("_month", "_district")


def reports_with_places(cases: DataFrame) -> DataFrame:
    """Every dated report of a district with the province and name that the district carried on its day."""
    reports = with_report_date(dedupe_reports(cases.select("report_id", "tanggal", "kode_kab"))).dropna(subset=["report_date", "kode_kab"])
    dated = reports.select("report_id", "report_date", F.col("kode_kab").alias("district_id"))
    named = join_as_of(dated, district_versions(cases))
    return named.select("report_id", "report_date", "district_id", "version", "province_id", "district_name")
