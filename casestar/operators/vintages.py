"""Monthly totals as they were known at each later month end.

A total changes when a report arrives, when a later one for the same unit and
day replaces it, and when a correction takes effect.  Each of these is one
difference at one month end.  The differences are summed once and added up over
time, so no report is counted anew for every month end.

Months are numbered from year 0; times belong to the UTC month they fall in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casestar.functions.dates import report_month
from casestar.operators.common import dedupe_reports, to_long, with_report_date
from casestar.operators.revisions import normalized_revisions
from casestar.spec import MEASURES


def _month_of(time: str) -> Column:
    day = F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))
    return F.year(day) * 12 + F.month(day) - 1


def _month_end(number: Column) -> Column:
    return F.last_day(F.make_date((number / 12).cast("int"), number % 12 + 1, F.lit(1)))


def counting_periods(reports: DataFrame) -> DataFrame:
    """Reports with the month ends from which (``since``) and until which (``until``, null: none) they count.

    Of the reports of one unit and day, the latest known one counts.  Those
    replaced within the month they arrived in never do and are left out.
    """
    arrival = Window.partitionBy("unit_id", "report_date").orderBy("received_at", "report_id")
    dated = reports.where("report_date IS NOT NULL").withColumn("since", _month_of("received_at"))
    return dated.withColumn("until", F.lead("since").over(arrival)).where("until IS NULL OR until > since")


def correction_periods(revisions: DataFrame) -> DataFrame:
    """The value that each correction gives a measure, and the month ends from and until which it holds."""
    valid = normalized_revisions(revisions).where(F.col("measure").isin(*MEASURES)).withColumn("made", _month_of("revised_at"))
    last = F.max(F.struct("revised_at", "revision_id", "new_total")).alias("last")
    held = valid.groupBy("report_id", "measure", "made").agg(last)
    later = Window.partitionBy("report_id", "measure").orderBy("made")
    return held.select("report_id", "measure", "made", F.lead("made").over(later).alias("replaced"), F.col("last.new_total").alias("value"))


def _differences(periods: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """``values`` added at ``since`` and taken away at ``until``, summed per month end."""
    ends = F.array(*[F.struct(F.col(end).alias("vintage"), F.lit(sign).alias("sign")) for end, sign in (("since", 1), ("until", -1))])
    signed = periods.select(*keys, *values, F.inline(ends)).where("vintage IS NOT NULL")
    return signed.groupBy("vintage", *keys).agg(*[F.sum(F.col(v) * F.col("sign")).alias(v) for v in values])


def monthly_totals_as_known(cases: DataFrame, revisions: DataFrame) -> DataFrame:
    """Totals per month end (``vintage``), month, province and status.

    Month ends are those of all months in which a report arrived or a correction
    was made; the last one uses everything.
    """
    columns = ["report_id", "unit_id", "tanggal", "kode_prov", "received_at", *MEASURES]
    reports = with_report_date(dedupe_reports(cases.select(*columns)))
    periods = counting_periods(reports).where("kode_prov IS NOT NULL").withColumns(
        {"month": report_month("report_date"), "province_id": F.col("kode_prov"), "reports": F.lit(1)}
    )
    place = ["month", "province_id"]
    arrived = _differences(periods, place, ["reports", *MEASURES])

    reported = F.coalesce(*[F.when(F.col("measure") == m, F.col(m)) for m in MEASURES], F.lit(0))
    corrected = periods.join(correction_periods(revisions), "report_id").select(
        *place,
        F.col("measure").alias("status"),
        (F.coalesce("value", F.lit(0)) - reported).alias("total"),
        F.greatest("since", "made").alias("since"),
        F.least("until", "replaced").alias("until"),
    )
    corrections = _differences(corrected.where("until IS NULL OR until > since"), [*place, "status"], ["total"])
    changes = to_long(arrived, ["vintage", *place]).unionByName(corrections)
    summed = changes.groupBy("vintage", *place, "status").agg(F.sum("total").alias("total"))

    # Calendar months are few, however many reports there are.
    known = cases.select(_month_of("received_at").alias("v")).union(revisions.select(_month_of("revised_at"))).distinct()
    vintages = F.array(*[F.lit(row["v"]) for row in known.orderBy("v").collect()]).cast("array<int>")
    first = arrived.groupBy(*place).agg(F.min("vintage").alias("first"))
    grid = first.select(*place, F.explode(F.filter(vintages, lambda v: v >= F.col("first"))).alias("vintage"))
    over_time = Window.partitionBy(*place).orderBy("vintage")
    counts = grid.join(arrived.select("vintage", *place, "reports"), ["vintage", *place], "left")
    alive = counts.withColumn("reports", F.sum("reports").over(over_time)).where("reports > 0").drop("reports")

    running = Window.partitionBy(*place, "status").orderBy("vintage")
    ends = summed.withColumns({"total": F.sum("total").over(running), "next": F.lead("vintage").over(running)})
    holds = F.filter(vintages, lambda v: (v >= F.col("vintage")) & (F.col("next").isNull() | (v < F.col("next"))))
    totals = ends.select(F.explode(holds).alias("vintage"), *place, "status", "total").join(alive, ["vintage", *place], "left_semi")
    return totals.select(_month_end(F.col("vintage")).alias("vintage"), *place, "status", "total")
