"""Models: held-out forecast accuracy and anomaly flags on made-up series."""

from __future__ import annotations

import datetime
import math

from pyspark.sql import functions as F

from casestar.operators import models
from tests.helpers import lake_rows


def series_rows(days, value_of, unit=1, start=datetime.date(2021, 1, 1)):
    rows = []
    for i in range(days):
        d = start + datetime.timedelta(days=i)
        rows.append({
            "report_id": unit * 100000 + i, "unit_id": unit, "tanggal": d.isoformat(),
            "kode_prov": f"P{unit}", "kode_kab": f"K{unit}", "suspect_diisolasi": value_of(i),
            "received_at": datetime.datetime.combine(d, datetime.time(12)),
        })
    return rows


def test_forecast_beats_flat_mean_on_held_out_trend(spark):
    # A made-up linear trend with a weekly pattern; the last 14 days are held out.
    value = lambda i: int(20 + 0.8 * i + (6 if i % 7 in (5, 6) else 0))
    df = lake_rows(spark, series_rows(84, value))
    series = models.daily_series(df).where(F.col("status") == "suspect_diisolasi")
    cutoff = datetime.date(2021, 1, 1) + datetime.timedelta(days=69)
    fc = models.fit_forecast(series.where(F.col("report_date") <= F.lit(cutoff)), "province_id", F.lit(cutoff), 14)
    got = {r["forecast_date"]: r["forecast"] for r in fc.collect()}
    actual = {datetime.date(2021, 1, 1) + datetime.timedelta(days=i): value(i) for i in range(70, 84)}
    mae = sum(abs(got[d] - v) for d, v in actual.items()) / 14
    flat = sum(value(i) for i in range(42, 70)) / 28
    mae_flat = sum(abs(flat - v) for v in actual.values()) / 14
    assert len(got) == 14 and mae < mae_flat


def test_anomaly_flags_backlog_burst(spark):
    value = lambda i: 400 if i == 30 else 10 + (i % 3)
    df = lake_rows(spark, series_rows(60, value))
    scores = {r["report_id"]: r for r in models.anomaly_scores(df).collect()}
    burst = scores[100030]
    assert burst["flagged"] and burst["top_status"] == "suspect_diisolasi"
    assert sum(r["flagged"] for r in scores.values()) == 1
    assert all(not math.isnan(r["score"]) for r in scores.values())


def test_silent_province_still_gets_a_forecast(spark):
    rows = series_rows(80, lambda i: 10) + series_rows(40, lambda i: 10, unit=2)
    forecast = models.province_forecast(lake_rows(spark, rows))
    assert {r["province_id"]: r["count"] for r in forecast.groupBy("province_id").count().collect()} == {"P1": 154, "P2": 154}
