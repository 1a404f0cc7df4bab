"""Physical plan shape: pruned scans, broadcast lookups, no Python in the
warehouse path, and no single-partition step over fact rows."""

from __future__ import annotations

import re

import pytest

from casestar.plans import lake, star


def plan_text(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def monthly_plan(spark, small_dir):
    df = star.fact_province_monthly(spark, small_dir)
    df.count()
    return plan_text(df)


def test_no_python_in_fact_plan(monthly_plan):
    assert "PythonUDF" not in monthly_plan and "EvalPython" not in monthly_plan


def test_small_offsets_side_is_broadcast(monthly_plan):
    assert "BroadcastHashJoin" in monthly_plan


def test_status_lookup_join_is_broadcast(spark, small_dir):
    from casestar.plans import primitives

    assert "BroadcastHashJoin" in plan_text(primitives.dimension_lookup_join(spark, small_dir))


def test_only_offsets_use_a_single_partition(monthly_plan):
    # The per-period offset table is the only input gathered into one task.
    assert monthly_plan.count("SinglePartition") <= 1


def test_scan_reads_only_needed_columns(spark, small_dir):
    df = star.fact_province_monthly(spark, small_dir)
    from casestar.operators.facts import grain_totals
    from casestar.sources.tables import case_reports
    from casestar.spec import GRAINS_BY_TABLE

    text = plan_text(grain_totals(case_reports(spark, small_dir), GRAINS_BY_TABLE["fact_province_monthly"]))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas and all("nama_prov" not in s and "catatan" not in s and "received_at" not in s for s in schemas)
    assert "PushedFilters: [IsNotNull(tanggal), IsNotNull(kode_prov)]" in text
    assert df is not None


def test_quarantine_joins_master_list_by_broadcast(spark, small_dir):
    text = plan_text(lake.case_report_quarantine(spark, small_dir))
    assert "BroadcastHashJoin" in text and "EvalPython" not in text


def test_profile_is_one_partial_aggregate(spark, small_dir):
    text = plan_text(lake.measure_profile(spark, small_dir))
    scans = re.findall(r"^\(\d+\) Scan parquet", text, flags=re.M)
    assert "partial_count" in text and len(scans) == 1
