"""Streaming jobs against their batch counterparts, and restart without double counting."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from casestar.operators.common import dedupe_reports
from casestar.operators.facts import fact_totals
from casestar.session import scratch_path
from casestar.sources.buckets import BucketedTable
from casestar.sources.tables import case_reports
from casestar.spec import GRAINS_BY_TABLE, LAKE_COLUMNS
from casestar.streaming import jobs
from casestar.streaming.sinks import write_batch
from tests.helpers import sorted_rows


def land(df, folder, chunks=4):
    """Write ``df`` into ``chunks`` files in arrival order (one per micro-batch)."""
    secs = F.unix_seconds("received_at")
    lo, hi = df.select(F.min(secs), F.max(secs)).first()
    part = F.least(F.floor((secs - F.lit(lo)) * chunks / F.lit(max(hi - lo, 1))), F.lit(chunks - 1))
    tagged = df.withColumn("_c", part)
    for i in range(chunks):
        tagged.where(F.col("_c") == i).drop("_c").coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def landing(spark, small_dir):
    folder = scratch_path(spark, "test-landing")
    land(case_reports(spark, small_dir).select(*LAKE_COLUMNS), folder)
    return folder


def test_dedupe_stream_and_restart(spark, small_dir, landing):
    root = scratch_path(spark, "test-dedupe")
    for _ in range(2):  # the second run restarts from saved progress and adds nothing
        jobs.run_report_dedupe(jobs.read_landing(spark, landing, jobs.LAKE_DDL), f"{root}/t", f"{root}/c")
    got = jobs.report_dedupe_result(spark, f"{root}/t")
    want = dedupe_reports(case_reports(spark, small_dir).select(*LAKE_COLUMNS))
    assert sorted_rows(got.collect()) == sorted_rows(want.collect())


def stop_once(monkeypatch, owner, name, call):
    """Make the given call of ``owner.name`` (from 1) do its work and then fail."""
    whole, calls = getattr(owner, name), []

    def stopping(*args):
        result = whole(*args)
        calls.append(1)
        if len(calls) == call:
            raise RuntimeError("stopped behind the write, before the batch is committed")
        return result

    monkeypatch.setattr(owner, name, stopping)


def test_district_totals_are_right_after_each_run_and_a_stop(spark, small_dir, monkeypatch):
    root = scratch_path(spark, "test-upsert")
    cases = case_reports(spark, small_dir).select(*LAKE_COLUMNS)
    stop_once(monkeypatch, BucketedTable, "upsert", 1)
    for number in range(2):
        part = F.pmod("report_id", F.lit(2)) == number
        cases.where(part).coalesce(2).write.mode("append").parquet(f"{root}/landing")
        for attempt in range(2):
            stream = jobs.read_landing(spark, f"{root}/landing", jobs.LAKE_DDL)
            try:
                jobs.run_district_daily_upsert(stream, f"{root}/o", f"{root}/c")
            except StreamingQueryException:
                assert (number, attempt) == (1, 0)
        got = jobs.district_daily_upsert_result(spark, f"{root}/o")
        want = fact_totals(spark.read.parquet(f"{root}/landing"), GRAINS_BY_TABLE["fact_district_daily"])
        assert sorted_rows(got.collect()) == sorted_rows(want.select(*got.columns).collect())


@pytest.mark.parametrize("zone", ["UTC", "Asia/Jakarta"])
def test_lateness_totals_match_brute_force(spark, small_dir, landing, zone):
    root = scratch_path(spark, "test-late")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        jobs.run_daily_totals_with_lateness(jobs.read_landing(spark, landing, jobs.LAKE_DDL, files_per_batch=1), f"{root}/o", f"{root}/c")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = jobs.daily_totals_with_lateness_result(spark, f"{root}/o")
    rows = dedupe_reports(case_reports(spark, small_dir)).collect()
    from casestar.functions.dates import parse_report_date

    dates = {r["report_id"]: r["d"] for r in case_reports(spark, small_dir).select("report_id", parse_report_date(F.col("tanggal")).alias("d")).collect()}
    import datetime

    want_total, on_time_pairs, late_by_pair, totals = 0, set(), {}, {}
    for r in rows:
        d = dates[r["report_id"]]
        if d is None or r["kode_kab"] is None:
            continue
        pair = (d, r["kode_kab"])
        limit = datetime.datetime.combine(d + datetime.timedelta(days=8), datetime.time())
        if r["received_at"].replace(tzinfo=None) < limit:
            want_total += sum(r[m] or 0 for m in jobs.MEASURES)
            on_time_pairs.add(pair)
            totals[pair] = totals.get(pair, 0) + sum(r[m] or 0 for m in jobs.MEASURES)
        else:
            late_by_pair[pair] = late_by_pair.get(pair, 0) + 1
    want_late = sum(n for p, n in late_by_pair.items() if p in on_time_pairs) * 11
    agg = got.agg(F.sum("total"), F.sum("late"), F.count(F.lit(1))).first()
    assert (agg[0], agg[1], agg[2]) == (want_total, want_late, 11 * len(on_time_pairs))
    latest = max(r["received_at"] for r in rows).replace(tzinfo=None)
    want_closed = {
        pair: total
        for pair, total in totals.items()
        if datetime.datetime.combine(pair[0] + datetime.timedelta(days=8), datetime.time()) <= latest
    }
    closed = spark.read.parquet(f"{root}/o/closed").collect()
    assert want_closed and len(closed) == len(want_closed)
    assert {(r["report_date"], r["district_id"]): sum(r[m] or 0 for m in jobs.MEASURES) for r in closed} == want_closed


def test_hourly_arrivals_after_a_stop_equal_batch(spark, small_dir, landing, monkeypatch):
    root = scratch_path(spark, "test-hourly")

    def run():
        jobs.run_hourly_arrivals(jobs.read_landing(spark, landing, jobs.LAKE_DDL, files_per_batch=1), f"{root}/o", f"{root}/c")

    def write_and_stop(df, folder, batch_id):
        write_batch(df, folder, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped behind the write, before the batch is committed")

    with monkeypatch.context() as patch:
        patch.setattr(jobs, "write_batch", write_and_stop)
        with pytest.raises(StreamingQueryException):
            run()
    run()
    hour = F.date_trunc("hour", "received_at").alias("window_start")
    want = case_reports(spark, small_dir).groupBy(hour, F.col("kode_prov").alias("province_id")).agg(
        F.count("*").alias("rows"), F.count_distinct("report_id").alias("reports")
    )
    assert sorted_rows(jobs.hourly_arrivals_result(spark, f"{root}/o").collect()) == sorted_rows(want.collect())
