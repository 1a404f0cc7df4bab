"""Full refresh into catalog tables: rerun stability and untouched tables on failure."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from casestar.plans import warehouse
from casestar.session import scratch_path
from casestar.sources.tables import case_reports


@pytest.fixture(scope="module")
def database(spark):
    name = f"wh_{uuid.uuid4().hex[:8]}"
    warehouse.create_star_schema(spark, name, scratch_path(spark, "test-warehouse"))
    return name


def snapshot(spark, database):
    return {t: sorted(map(tuple, spark.table(f"`{database}`.`{t}`").collect())) for t in ("fact_district_monthly", "dim_case")}


def test_load_twice_is_identical_and_matches_jobs(spark, database, small_dir):
    cases = case_reports(spark, small_dir)
    first = {r["table_name"]: (r["rows"], r["total"]) for r in warehouse.load_warehouse(spark, cases, database).collect()}
    snap = snapshot(spark, database)
    second = {r["table_name"]: (r["rows"], r["total"]) for r in warehouse.load_warehouse(spark, cases, database).collect()}
    assert first == second and snap == snapshot(spark, database)
    assert len(first) == 9 and first["dim_case"] == (11, None)
    sums = {v[1] for k, v in first.items() if k.startswith("fact_province")}
    assert len(sums) == 1


def test_failed_validation_leaves_tables(spark, database, small_dir):
    cases = case_reports(spark, small_dir)
    warehouse.load_warehouse(spark, cases, database)
    before = snapshot(spark, database)
    bad = cases.withColumn("tanggal", F.when(F.col("report_id") % 2 == 0, F.lit(None)).otherwise(F.col("tanggal")))
    with pytest.raises(warehouse.LakeValidationError):
        warehouse.load_warehouse(spark, bad, database)
    with pytest.raises(warehouse.LakeValidationError):
        warehouse.load_warehouse(spark, cases.limit(0), database)
    assert snapshot(spark, database) == before
