"""Monthly district totals that add up to all reported counts.

Reports that lack a usable place get the one their unit reported nearest in
time; what is still without a place is shared out within its province.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casestar.functions.dates import report_month
from casestar.operators.cleaning import latest_per_unit_day
from casestar.session import materialize
from casestar.spec import MEASURES

PLACE = ["province_id", "district_id"]


def _nearest_place() -> Column:
    """The place of the nearest report with one in the same group; of two, the earlier."""
    group = "OVER (PARTITION BY unit_id, agrees ORDER BY report_date)"
    before, after = (F.expr(f"{step}(known) IGNORE NULLS {group}") for step in ("lag", "lead"))
    days = lambda other: F.abs(F.datediff("report_date", other["report_date"]))
    return F.when(after.isNull() | (days(before) <= days(after)), before["own"]).otherwise(after["own"])


def placed_reports(cases: DataFrame, regions: DataFrame) -> DataFrame:
    """The latest report of each unit and day with its ``place``, null if there is none, and whether that is its own.

    A place is a reported province and a listed district.  A unit's other
    places count only where they agree with what the report itself says.  To
    look for them, reports with a place go without their counts into one group
    for each way to agree, and the few others into the one that they need.
    """
    listed = regions.select("kode_kab").distinct().withColumn("listed", F.lit(True))
    latest = latest_per_unit_day(cases).select("unit_id", "report_date", "kode_prov", "kode_kab", *MEASURES).join(listed, "kode_kab", "left")
    district = F.when(F.col("listed"), F.col("kode_kab"))
    own = F.when(F.col("kode_prov").isNotNull() & district.isNotNull(), F.struct(F.col("kode_prov").alias("province_id"), district.alias("district_id")))
    reports = materialize(latest.select("unit_id", "report_date", "kode_prov", district.alias("district"), own.alias("own"), *MEASURES), "latest-reports")

    has_own = F.col("own").isNotNull()
    province, district, unit = (
        F.struct(F.lit(by).alias("by"), code.alias("code"))
        for by, code in [("province", F.col("kode_prov")), ("district", F.col("district")), ("unit", F.lit(None).cast("string"))]
    )
    agrees = (
        F.when(has_own, F.array(province, district, unit))
        .when(F.col("kode_prov").isNotNull(), F.array(province))
        .when(F.col("district").isNotNull(), F.array(district))
        .otherwise(F.array(unit))
    )
    grouped = reports.select(
        "unit_id",
        "report_date",
        F.when(has_own, F.struct("report_date", "own")).alias("known"),
        F.when(~has_own, F.struct("kode_prov", *MEASURES)).alias("report"),
        F.explode(agrees).alias("agrees"),
    )
    assigned = grouped.withColumn("place", _nearest_place()).where("report IS NOT NULL")
    return reports.where(has_own).select("report_date", F.col("own").alias("place"), F.lit(True).alias("is_own"), "kode_prov", *MEASURES).unionByName(
        assigned.select("report_date", "place", F.lit(False).alias("is_own"), "report.*")
    )


def complete_district_months(cases: DataFrame, regions: DataFrame) -> DataFrame:
    """Totals per month, place and status: ``own``, ``assigned``, ``shared`` and their ``total``.

    Sums of reports without a place are shared among their province's places of
    the month in proportion to each place's reports.  Where there is none to
    share with, they stay in a row without a district.
    """
    reports = placed_reports(cases, regions).withColumn("month", report_month("report_date"))
    sums = [F.sum(F.when(F.col("is_own"), F.col(m))).alias(m) for m in MEASURES] + [F.sum(F.when(~F.col("is_own"), F.col(m))).alias(f"other_{m}") for m in MEASURES]
    province = F.coalesce("place.province_id", "kode_prov").alias("province_id")
    wide = reports.groupBy("month", province, F.col("place.district_id").alias("district_id")).agg(*sums, F.count("*").alias("reports"))

    zero = F.lit(0).cast("bigint")
    counts = [F.struct(F.lit(m).alias("status"), F.coalesce(m, zero).alias("own"), F.coalesce(f"other_{m}", zero).alias("other")) for m in MEASURES]
    totals = wide.select("month", *PLACE, "reports", F.inline(F.array(*counts)))

    within = Window.partitionBy("month", "province_id", "status")
    has_place = F.col("district_id").isNotNull()
    placed = F.sum(F.when(has_place, F.col("reports"))).over(within)
    left = F.coalesce(F.sum(F.when(~has_place, F.col("other"))).over(within), F.lit(0))
    shared = F.when(has_place, left * F.col("reports") / placed).otherwise(F.col("other")).cast("double")
    rows = totals.withColumns({"placed": placed, "shared": shared}).where(has_place | F.col("placed").isNull())
    assigned = F.when(has_place, F.col("other")).otherwise(0).cast("bigint")
    return rows.select("month", *PLACE, "status", "own", assigned.alias("assigned"), "shared", (F.col("own") + assigned + F.col("shared")).alias("total"))
