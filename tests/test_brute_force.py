"""Jobs without reference SQL, checked against brute-force Python versions."""

from __future__ import annotations

import datetime
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from casestar.functions.dates import parse_report_date
from casestar.operators import lineage, profiles, series
from casestar.sources.tables import case_reports
from tests.helpers import lake_rows


class Stopped(Exception):
    """Stands for a lost driver in the tests."""


def test_resolve_null_district_codes(spark):
    # Made-up master list and reports; names differ only in case and spacing.
    regions = spark.createDataFrame(
        [("1001", "Kota Alder", "10"), ("1002", "Straße", "10"), ("2001", "Birch", "20"), ("2002", "birch", "20")],
        "kode_kab STRING, nama_kab STRING, kode_prov STRING",
    )
    reports = lake_rows(spark, [
        {"report_id": 1, "kode_kab": None, "nama_kab": "  kota   ALDER "},
        {"report_id": 2, "kode_kab": None, "nama_kab": "STRASSE"},
        {"report_id": 3, "kode_kab": None, "nama_kab": "Birch"},
        {"report_id": 4, "kode_kab": None, "nama_kab": "Cedar"},
        {"report_id": 5, "kode_kab": "1001", "nama_kab": "Kota Alder"},
        {"report_id": 6, "kode_kab": None, "nama_kab": None},
    ])
    got = {r["report_id"]: (r["match"], r["resolved_id"]) for r in lineage.resolve_null_district_codes(reports, regions).collect()}
    assert got == {1: ("unique", "1001"), 2: ("unique", "1002"), 3: ("ambiguous", None), 4: ("none", None)}


def test_trend_slope_matches_least_squares(spark, small_dir):
    cases = case_reports(spark, small_dir)
    got = {r["district_id"]: r for r in series.district_trend_slope(cases).collect()}
    rows = (
        cases.dropDuplicates(["report_id"])
        .select("kode_kab", "confirmation_sembuh", parse_report_date(F.col("tanggal")).alias("d"))
        .where("d IS NOT NULL AND kode_kab IS NOT NULL")
        .collect()
    )
    last = max(r["d"] for r in rows)
    y = defaultdict(lambda: np.zeros(28))
    for r in rows:
        x = 27 - (last - r["d"]).days
        if 0 <= x <= 27:
            y[r["kode_kab"]][x] += r["confirmation_sembuh"] or 0
    assert set(got) == set(y)
    for code, values in y.items():
        slope, intercept = np.polyfit(np.arange(28), values, 1)
        assert math.isclose(got[code]["slope"], slope, abs_tol=1e-9)
        assert math.isclose(got[code]["intercept"], intercept, abs_tol=1e-9)
        assert math.isclose(got[code]["mean_daily"], values.mean(), abs_tol=1e-9)


def test_approximate_profiles_within_bounds(spark, small_dir):
    cases = case_reports(spark, small_dir)
    rows = cases.select("report_id", "unit_id", "tanggal", "kode_prov", "kode_kab", "confirmation_sembuh").collect()
    units = defaultdict(set)
    for r in rows:
        if r["kode_prov"] is not None:
            units[(r["kode_prov"], r["tanggal"][:7])].add(r["unit_id"])
    est = {(r[0], r[1]): r[2] for r in profiles.approx_distinct_units(cases).collect()}
    assert set(est) == set(units)
    assert all(abs(est[k] - len(v)) <= 0.1 * len(v) for k, v in units.items())

    n = len(rows)
    counts = Counter(r["kode_kab"] for r in rows if r["kode_kab"] is not None)
    hitters = {r[0]: r[1] for r in profiles.heavy_hitter_districts(cases).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(hitters)
    assert all(counts[k] >= 0.005 * n and abs(v - counts[k]) <= 0.001 * n for k, v in hitters.items())

    daily = defaultdict(lambda: defaultdict(int))
    for r in rows:
        if r["kode_kab"] is not None:
            daily[r["kode_kab"]][r["tanggal"]] += r["confirmation_sembuh"] or 0
    for r in profiles.district_daily_quantiles(cases).collect():
        values = sorted(daily[r["district_id"]].values())
        n_days = len(values)
        assert r["days"] == n_days
        for q, got in ((0.5, r["p50"]), (0.95, r["p95"])):
            target = math.ceil(q * n_days)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= max(1, 0.01 * n_days)


def test_reporting_completeness_counts_days(spark, small_dir):
    from casestar.sources.tables import region_codes

    cases, regions = case_reports(spark, small_dir), region_codes(spark, small_dir)
    out = series.reporting_completeness(cases, regions)
    listed = {r[0] for r in regions.select("kode_kab").collect()}
    months = out.select("month").distinct().count()
    assert out.count() == len(listed) * months
    assert out.where("days_reported > days_in_month").count() == 0
    first = out.orderBy(F.desc("days_reported")).first()
    assert datetime.date.fromisoformat(first["month"] + "-01") is not None
