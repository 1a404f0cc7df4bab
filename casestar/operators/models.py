"""Per-series models fitted with distributed aggregations.

Forecast: for each (province, status) daily series, a damped linear trend
through the last four weeks scaled by day-of-week factors, projected over a
horizon.  Anomaly score: each unit's robust centre (median) and spread
(median absolute deviation) per measure, learned with approximate
percentiles; a report's score is its largest robust z-score.

Both are grouped aggregations (map-side partial state: sums and quantile
sketches), so a unit or province holding a large share of reports costs
one merged sketch, not one task holding all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casestar.operators.cleaning import latest_per_unit_day
from casestar.operators.common import dedupe_reports, to_long, wide_sums, with_report_date
from casestar.session import materialize
from casestar.spec import MEASURES

TREND_DAYS = 28
# Share of the level that the latest day has; the level then stands for three days back.
FADING = 0.25


def daily_series(cases: DataFrame, geo: str = "kode_prov", geo_out: str = "province_id") -> DataFrame:
    """(geo, report_date, status, y) over distinct reports with parsed dates."""
    reports = with_report_date(dedupe_reports(cases.select("report_id", "tanggal", geo, *MEASURES))).where(
        F.col("report_date").isNotNull() & F.col(geo).isNotNull()
    )
    wide = wide_sums(reports, [F.col(geo).alias(geo_out), "report_date"])
    return to_long(wide, [geo_out, "report_date"], value_col="y")


def fit_forecast(series: DataFrame, key: str | list[str], last_day, horizon: int = 14, damping: float = 0.9) -> DataFrame:
    """Forecast ``horizon`` days after ``last_day`` per (key, status).  ``last_day`` may be one of several key columns.

    Missing days are 0.  level = mean over the whole history, each day weighing
    ``1 - FADING`` times the next; slope = least-squares slope over the last
    ``TREND_DAYS`` days (damped); weekday factor = weekday mean / mean of the
    whole history.  Every series gets a forecast, however long it has been silent.
    """
    keys = [key] if isinstance(key, str) else key
    first_day = F.date_sub(last_day, TREND_DAYS - 1)
    history = series.where(F.col("report_date") <= last_day)
    x = F.datediff("report_date", first_day).cast("double")
    mean_x = (TREND_DAYS - 1) / 2.0
    sxx = TREND_DAYS * (TREND_DAYS * TREND_DAYS - 1) / 12.0
    age = F.datediff(F.lit(last_day), "report_date")
    fit = history.groupBy(*keys, "status").agg(
        (F.sum(F.when(x >= 0, (x - mean_x) * F.col("y")).otherwise(0)) / sxx).alias("slope"),
        (F.sum("y") / 7.0).alias("window_mean"),
        (F.sum(F.col("y") * F.pow(F.lit(1 - FADING), age)) * FADING).alias("level"),
    )
    weekday = history.groupBy(*keys, "status", F.dayofweek("report_date").alias("dow")).agg(
        F.sum("y").cast("double").alias("dow_mean")
    )
    horizon_days = fit.select(
        *keys, "status", "slope", "window_mean", "level",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"),
    ).withColumn("forecast_date", F.date_add(F.lit(last_day), F.col("h")))
    horizon_days = horizon_days.withColumn("dow", F.dayofweek("forecast_date"))
    with_dow = horizon_days.join(weekday, [*keys, "status", "dow"], "left")
    factor = F.when(F.col("window_mean") > 0, F.coalesce(F.col("dow_mean"), F.lit(0.0)) / F.col("window_mean")).otherwise(1.0)
    # Damped trend: sum of damping^i for i = 1..h, anchored at the last week's centre (3 days back).
    damp_sum = F.lit(damping) * (1 - F.pow(F.lit(damping), F.col("h") + 3)) / (1 - damping)
    raw = (F.col("level") + F.col("slope") * damp_sum) * factor
    out = with_dow.select(
        *keys, "status", "forecast_date", "h",
        F.greatest(raw, F.lit(0.0)).alias("forecast"),
    )
    return out


def province_forecast(cases: DataFrame, horizon: int = 14) -> DataFrame:
    series = daily_series(cases)
    last_day = series.select(F.max("report_date")).scalar()
    return fit_forecast(series, "province_id", last_day, horizon).select(
        "province_id", "status", "forecast_date", F.col("h").cast("int").alias("horizon_day"), "forecast"
    )


def forecast_backtest(cases: DataFrame, horizon: int = 14, least_history: int = 365) -> DataFrame:
    """Forecasts made anew at past month ends, beside what was then reported.

    Month ends count from ``least_history`` days after the first report to
    ``horizon`` days before the last.  Each forecast sees only days up to its own.
    """
    reports = latest_per_unit_day(cases).where("kode_prov IS NOT NULL")
    wide = materialize(wide_sums(reports, [F.col("kode_prov").alias("province_id"), "report_date"]), "daily-series")
    span = wide.agg(F.min("report_date").alias("first"), F.max("report_date").alias("last")).select(
        F.date_add("first", least_history).alias("low"), F.date_sub("last", horizon).alias("high")
    ).first()
    low, high = F.lit(span.low).cast("date"), F.lit(span.high).cast("date")
    months = F.when(low <= high, F.sequence(F.trunc(low, "month"), high, F.expr("INTERVAL 1 MONTH")))
    ends = F.filter(F.transform(months, F.last_day), lambda day: day.between(low, high))
    seen = F.filter(ends, lambda day: day >= F.date_sub("report_date", horizon))
    replayed = to_long(wide, ["province_id", "report_date"], value_col="y").withColumn("origin", F.explode(seen))
    keys = ["origin", "province_id", "status"]
    forecast = fit_forecast(replayed, ["province_id", "origin"], F.col("origin"), horizon)
    forecast = forecast.groupBy(*keys).agg(F.sum("forecast").alias("forecast"))
    ahead = F.datediff("report_date", "origin")
    reported = replayed.groupBy(*keys).agg(
        F.sum(F.when(ahead > 0, F.col("y")).otherwise(0)).alias("actual"),
        F.sum(F.when(ahead.between(1 - horizon, 0), F.col("y")).otherwise(0)).alias("previous"),
    )
    return forecast.join(reported, keys).select(*keys, "actual", "previous", "forecast")


def unit_profiles(reports: DataFrame) -> DataFrame:
    """Per unit: median and median absolute deviation (MAD) of each measure, as columns."""
    half = lambda value, name: F.percentile_approx(value, 0.5, 1000).alias(name)
    centre = reports.groupBy("unit_id").agg(*[half(m, f"{m}_median") for m in MEASURES])
    spread = reports.join(centre, "unit_id").groupBy("unit_id").agg(
        *[half(F.abs(F.col(m) - F.col(f"{m}_median")), f"{m}_mad") for m in MEASURES]
    )
    return centre.join(spread, "unit_id")


def anomaly_scores(cases: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Score every distinct report by its largest robust z-score over measures.

    z = |value - unit median| / (1.4826 * unit MAD + 1); the +1 keeps units
    with constant counts from dividing by zero.  ``flagged`` when z > threshold.
    """
    reports = with_report_date(dedupe_reports(cases.select("report_id", "unit_id", "tanggal", *MEASURES)))
    scores = []
    for m in MEASURES:
        z = F.abs(F.col(m) - F.col(f"{m}_median")) / (F.lit(1.4826) * F.col(f"{m}_mad") + 1)
        scores.append(
            F.struct(
                F.coalesce(z, F.lit(-1.0)).alias("z"), F.lit(m).alias("status"), F.col(m).alias("v"), F.col(f"{m}_median").alias("median")
            )
        )
    best = reports.join(unit_profiles(reports), "unit_id", "left").withColumn("top", F.array_max(F.array(*scores)))
    return best.select(
        "report_id",
        "unit_id",
        "report_date",
        F.greatest(F.col("top.z"), F.lit(0.0)).alias("score"),
        F.col("top.status").alias("top_status"),
        F.col("top.v").alias("top_value"),
        F.col("top.median").alias("unit_median"),
        (F.greatest(F.col("top.z"), F.lit(0.0)) > threshold).alias("flagged"),
    )
