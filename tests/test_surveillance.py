"""Restated months, forecast replays and the regular lake update, on reports made up for the tests."""

from __future__ import annotations

import datetime

import duckdb
from pyspark.sql import functions as F

from casestar.operators import models
from tests.helpers import lake_rows


def at(day):
    return datetime.datetime(2021, 6, day)


def test_replayed_forecasts_see_only_their_past(spark):
    start = datetime.date(2021, 1, 1)
    rows = [
        {"report_id": i, "unit_id": 1, "tanggal": str(start + datetime.timedelta(i)), "kode_prov": "P", "_default": i % 9 + i // 30}
        for i in range(430)
    ]
    cases = lake_rows(spark, rows)
    replay = models.forecast_backtest(cases).where("status = 'suspect_diisolasi'").collect()
    assert sorted(r.origin for r in replay) == [datetime.date(2022, 1, 31)]
    origin = (replay[0].origin - start).days
    value = lambda i: i % 9 + i // 30
    assert replay[0].actual == sum(map(value, range(origin + 1, origin + 15)))
    assert replay[0].previous == sum(map(value, range(origin - 13, origin + 1)))
    past = lake_rows(spark, rows[: origin + 1])
    alone = models.province_forecast(past).where("status = 'suspect_diisolasi'").agg(F.sum("forecast")).first()[0]
    assert abs(replay[0].forecast - alone) < 1e-6
    assert models.forecast_backtest(cases.limit(0)).collect() == []
