"""Time series over the lake: national, cumulative, rolling, month-over-month,
rankings, status groups, completeness, silence and trends.

Pattern throughout: reduce the lake to one wide row per (geo, day or month)
with partial aggregation first, then run windows and joins on that small,
domain-bounded table (days x districts), never on raw reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casestar.functions.dates import report_month
from casestar.functions.periods import month_bucket
from casestar.operators.cleaning import latest_per_unit_day
from casestar.operators.common import (
    dedupe_reports,
    measure_sums,
    to_long,
    wide_sums,
    with_report_date,
)
from casestar.operators.reshape import status_id, unpivot_measures
from casestar.spec import MEASURES, STATUS_GROUPS


def national_daily_totals(cases: DataFrame) -> DataFrame:
    """Totals per stored date text and status over every report."""
    wide = wide_sums(cases, ["tanggal"])
    return to_long(wide, ["tanggal"]).select("tanggal", "status", "total")


def long_case_counts(cases: DataFrame) -> DataFrame:
    """One row per report and status, values (and nulls) as stored."""
    ids = ["report_id", "unit_id", "tanggal", "kode_prov", "kode_kab"]
    long = unpivot_measures(cases.select(*ids, *MEASURES), ids, MEASURES, "status", "total")
    return long.select(*ids, "status", status_id(F.col("status")).alias("case_id"), "total")


def _dated_reports(cases: DataFrame, geo: str) -> DataFrame:
    """Distinct reports with a parsed date and a non-null ``geo`` code."""
    cols = ["report_id", "tanggal", geo, *MEASURES]
    return with_report_date(dedupe_reports(cases.select(*cols))).where(
        F.col("report_date").isNotNull() & F.col(geo).isNotNull()
    )


def district_cumulative_totals(cases: DataFrame) -> DataFrame:
    """Daily and running totals per district and status over parsed dates."""
    daily = wide_sums(
        _dated_reports(cases, "kode_kab"),
        [F.col("kode_kab").alias("district_id"), "report_date"],
    )
    to_date = Window.partitionBy("district_id").orderBy("report_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = daily.select(
        "district_id",
        "report_date",
        *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in MEASURES],
        *[F.sum(F.coalesce(F.col(m), F.lit(0))).over(to_date).cast("bigint").alias(f"c__{m}") for m in MEASURES],
    )
    parts = [
        F.struct(
            F.lit(m).alias("status"),
            F.col(m).alias("daily_total"),
            F.col(f"c__{m}").alias("cumulative_total"),
        )
        for m in MEASURES
    ]
    return running.select("district_id", "report_date", F.inline(F.array(*parts)))


def province_rolling_7day(cases: DataFrame) -> DataFrame:
    """Seven-calendar-day trailing sums per province and status."""
    return _rolling_week(_dated_reports(cases, "kode_prov"))


def province_rolling_7day_clean(cases: DataFrame) -> DataFrame:
    """The same over the latest submission of each unit and day."""
    return _rolling_week(latest_per_unit_day(cases).where("kode_prov IS NOT NULL"))


def _rolling_week(reports: DataFrame) -> DataFrame:
    daily = wide_sums(
        reports,
        [F.col("kode_prov").alias("province_id"), "report_date"],
    ).withColumn("_day", F.unix_date("report_date"))
    week = Window.partitionBy("province_id").orderBy("_day").rangeBetween(-6, 0)
    rolled = daily.select(
        "province_id",
        "report_date",
        *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in MEASURES],
        *[F.sum(F.coalesce(F.col(m), F.lit(0))).over(week).cast("bigint").alias(f"r__{m}") for m in MEASURES],
    )
    parts = [
        F.struct(
            F.lit(m).alias("status"),
            F.col(m).alias("daily_total"),
            F.col(f"r__{m}").alias("rolling_7d"),
            (F.col(f"r__{m}") / F.lit(7.0)).alias("rolling_avg_7d"),
        )
        for m in MEASURES
    ]
    return rolled.select("province_id", "report_date", F.inline(F.array(*parts)))


def monthly_totals_parsed(cases: DataFrame, geo: str, geo_out: str) -> DataFrame:
    """Long totals per (geo, 'YYYY-MM' of the parsed date, status)."""
    wide = wide_sums(
        _dated_reports(cases, geo),
        [F.col(geo).alias(geo_out), report_month("report_date").alias("month")],
    )
    return to_long(wide, [geo_out, "month"])


def top_districts_by_month(cases: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` districts with the largest monthly total per (month, status)."""
    totals = monthly_totals_parsed(cases, "kode_kab", "district_id")
    order = Window.partitionBy("month", "status").orderBy(
        F.col("total").desc(), F.col("district_id").asc()
    )
    return (
        totals.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("month", "status", "rank", "district_id", "total")
    )


def province_month_over_month(cases: DataFrame) -> DataFrame:
    """Monthly totals with the previous calendar month's total and the change."""
    totals = monthly_totals_parsed(cases, "kode_prov", "province_id")
    prev_month = F.date_format(
        F.add_months(F.to_date(F.concat(F.col("month"), F.lit("-01"))), 1), "yyyy-MM"
    )
    previous = totals.select(
        "province_id",
        prev_month.alias("month"),
        "status",
        F.col("total").alias("prev_total"),
    )
    return totals.join(previous, ["province_id", "month", "status"], "left").select(
        "province_id",
        "month",
        "status",
        "total",
        "prev_total",
        (F.col("total") - F.col("prev_total")).alias("change"),
    )


def yearly_province_ranking(fact_totals_yearly: DataFrame) -> DataFrame:
    """Dense rank of provinces per (year, status) by yearly total, descending."""
    order = Window.partitionBy("year", "status").orderBy(F.col("total").desc())
    return fact_totals_yearly.select(
        "year",
        "status",
        "province_id",
        "total",
        F.dense_rank().over(order).cast("int").alias("rank"),
    )


def status_group_totals(cases: DataFrame) -> DataFrame:
    """Monthly province totals per status group (the name before the first '_')."""
    wide = (
        cases.where(F.col("kode_prov").isNotNull() & F.col("tanggal").isNotNull())
        .groupBy(month_bucket("tanggal").alias("month"), F.col("kode_prov").alias("province_id"))
        .agg(*measure_sums())
    )
    parts = []
    for group in STATUS_GROUPS:
        members = [m for m in MEASURES if m.split("_", 1)[0] == group]
        total = sum((F.coalesce(F.col(m), F.lit(0)) for m in members[1:]), F.coalesce(F.col(members[0]), F.lit(0)))
        parts.append(F.struct(F.lit(group).alias("status_name"), total.cast("bigint").alias("total")))
    return wide.select("month", "province_id", F.inline(F.array(*parts)))


def district_province_gap(cases: DataFrame) -> DataFrame:
    """Province daily totals against the sum of their district-coded reports."""
    coded = F.col("kode_kab").isNotNull()
    aggs = []
    for m in MEASURES:
        v = F.coalesce(F.col(m), F.lit(0))
        aggs += [F.sum(v).alias(f"p__{m}"), F.sum(F.when(coded, v).otherwise(0)).alias(f"d__{m}")]
    wide = (
        cases.where(F.col("kode_prov").isNotNull())
        .groupBy("tanggal", F.col("kode_prov").alias("province_id"))
        .agg(*aggs)
    )
    parts = [
        F.struct(
            F.lit(m).alias("status"),
            F.col(f"p__{m}").cast("bigint").alias("province_total"),
            F.col(f"d__{m}").cast("bigint").alias("district_sum"),
        )
        for m in MEASURES
    ]
    return (
        wide.select("tanggal", "province_id", F.inline(F.array(*parts)))
        .withColumn("difference", F.col("province_total") - F.col("district_sum"))
        .where(F.col("difference") != 0)
    )


def reporting_completeness(cases: DataFrame, regions: DataFrame) -> DataFrame:
    """Days with at least one report per listed district and month.

    The (district, month) grid is generated per master-list row with
    ``sequence`` over the observed month range (no join of two large sides);
    observed days come from one aggregate of the lake.
    """
    dated = with_report_date(cases.select("kode_kab", "tanggal")).where(
        F.col("report_date").isNotNull()
    )
    first_month = F.trunc(dated.select(F.min("report_date")).scalar(), "month")
    last_month = F.trunc(dated.select(F.max("report_date")).scalar(), "month")
    grid = regions.select(
        F.col("kode_kab").alias("district_id"),
        F.explode(F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH"))).alias("_start"),
    )
    observed = (
        dated.where(F.col("kode_kab").isNotNull())
        .groupBy(F.col("kode_kab").alias("district_id"), F.trunc("report_date", "month").alias("_start"))
        .agg(F.count_distinct("report_date").alias("days_reported"))
    )
    days_in_month = F.dayofmonth(F.last_day("_start"))
    return grid.join(observed, ["district_id", "_start"], "left").select(
        "district_id",
        F.date_format("_start", "yyyy-MM").alias("month"),
        F.coalesce(F.col("days_reported"), F.lit(0)).cast("bigint").alias("days_reported"),
        days_in_month.cast("int").alias("days_in_month"),
        (F.coalesce(F.col("days_reported"), F.lit(0)) / days_in_month).alias("completeness"),
    )


def silent_districts(cases: DataFrame, regions: DataFrame, quiet_days: int = 14) -> DataFrame:
    """Listed districts with no report in the last ``quiet_days`` days of the data."""
    dated = with_report_date(cases.select("kode_kab", "tanggal")).where(
        F.col("report_date").isNotNull()
    )
    last_day = dated.select(F.max("report_date")).scalar()
    last_seen = (
        dated.where(F.col("kode_kab").isNotNull())
        .groupBy(F.col("kode_kab").alias("district_id"))
        .agg(F.max("report_date").alias("last_report_date"))
    )
    window_start = F.date_sub(last_day, quiet_days - 1)
    listed = regions.select(
        F.col("kode_kab").alias("district_id"),
        F.col("nama_kab").alias("district_name"),
        F.col("kode_prov").alias("province_id"),
    )
    return (
        listed.join(last_seen, "district_id", "left")
        .where(F.col("last_report_date").isNull() | (F.col("last_report_date") < window_start))
        .select("district_id", "district_name", "province_id", "last_report_date")
    )


def district_trend_slope(
    cases: DataFrame, measure: str = "confirmation_sembuh", days: int = 28
) -> DataFrame:
    """Least-squares line through each district's last ``days`` daily totals.

    Days without reports count as zero, so the fit needs only sums over the
    observed days: with x = 0..days-1, slope = sum((x - mean_x) * y) / Sxx.
    """
    dated = _dated_reports(cases, "kode_kab")
    # Copies of a report cannot change the latest date, and reports without a district count too.
    last_day = with_report_date(cases.select("tanggal")).select(F.max("report_date")).scalar()
    first_day = F.date_sub(last_day, days - 1)
    recent = dated.where(F.col("report_date") >= first_day)
    daily = recent.groupBy(F.col("kode_kab").alias("district_id"), "report_date").agg(
        F.coalesce(F.sum(measure), F.lit(0)).alias("y")
    )
    mean_x = (days - 1) / 2.0
    sxx = days * (days * days - 1) / 12.0
    x = F.datediff("report_date", first_day).cast("double")
    fit = daily.groupBy("district_id").agg(
        F.sum((x - mean_x) * F.col("y")).alias("_sxy"),
        F.sum("y").cast("double").alias("_sy"),
    )
    mean_y = F.col("_sy") / days
    slope = F.col("_sxy") / sxx
    return fit.select(
        "district_id",
        slope.alias("slope"),
        (mean_y - slope * mean_x).alias("intercept"),
        mean_y.alias("mean_daily"),
    )


def late_report_profile(cases: DataFrame) -> DataFrame:
    """Arrival delay per report month: on time, 1-7 days late, later, maximum."""
    dated = with_report_date(
        dedupe_reports(cases.select("report_id", "tanggal", "received_at"))
    ).where(F.col("report_date").isNotNull())
    day_after = (F.unix_date("report_date").cast("bigint") + 1) * 86400
    delay = (F.unix_micros("received_at") - day_after * 1_000_000) / 3.6e9
    d = dated.select(report_month("report_date").alias("month"), delay.alias("delay"))
    return d.groupBy("month").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("delay") <= 0).cast("bigint").alias("on_time"),
        F.count_if((F.col("delay") > 0) & (F.col("delay") <= 168)).cast("bigint").alias("late_1_7d"),
        F.count_if(F.col("delay") > 168).cast("bigint").alias("late_over_7d"),
        F.max("delay").alias("max_delay_hours"),
    )


def unit_activity(cases: DataFrame) -> DataFrame:
    """Per reporting unit: districts used, reports, first and last day, active days."""
    dated = with_report_date(
        dedupe_reports(cases.select("report_id", "unit_id", "tanggal", "kode_kab"))
    )
    return dated.groupBy("unit_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.sort_array(F.collect_set("kode_kab")).alias("districts"),
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
        F.count_distinct("report_date").alias("active_days"),
    )


def current_boundary_province_monthly(cases: DataFrame, regions: DataFrame) -> DataFrame:
    """Monthly totals regrouped by each district's current province."""
    reports = dedupe_reports(
        cases.select("report_id", "tanggal", "kode_kab", *MEASURES)
    ).where(F.col("kode_kab").isNotNull() & F.col("tanggal").isNotNull())
    per_district = wide_sums(reports, [month_bucket("tanggal").alias("month"), "kode_kab"])
    current = (
        regions.select(F.col("kode_kab").alias("_code"), F.col("kode_prov").alias("province_id"))
    )
    regrouped = per_district.join(current, F.col("kode_kab") == F.col("_code"), "inner")
    wide = regrouped.groupBy("month", "province_id").agg(*measure_sums())
    return to_long(wide, ["month", "province_id"]).select("month", "province_id", "status", "total")
