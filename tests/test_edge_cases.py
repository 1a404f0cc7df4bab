"""Edge cases of the star build: null keys, null measures, code types,
malformed dates, empty input, partial status dimensions, name casing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from casestar.operators import dimensions, facts, reshape
from casestar.plans import warehouse
from casestar.spec import GRAINS_BY_TABLE, MEASURES
from tests.helpers import case_rows


def fact(spark, df, table):
    return facts.fact_table(spark, df, GRAINS_BY_TABLE[table])


def test_null_province_counts_for_district_only(spark):
    df = case_rows(spark, [{"tanggal": "2021-01-01", "kode_prov": None, "kode_kab": "1001", "suspect_diisolasi": 5}])
    assert fact(spark, df, "fact_province_daily").count() == 0
    district = fact(spark, df, "fact_district_daily")
    assert district.count() == 11
    assert district.agg(F.sum("total")).first()[0] == 5


def test_all_null_group_gives_eleven_zero_rows(spark):
    df = case_rows(spark, [{"tanggal": "2021-01-01", "kode_prov": "10", "kode_kab": "1001", "_default": None}])
    rows = fact(spark, df, "fact_province_monthly").collect()
    assert len(rows) == 11 and all(r["total"] == 0 for r in rows)
    assert sorted(r["id"] for r in rows) == list(range(1, 12))


def test_one_district_under_two_provinces_is_one_group(spark):
    df = case_rows(
        spark,
        [
            {"tanggal": "2021-01-01", "kode_prov": "10", "nama_prov": "A", "kode_kab": "1001", "nama_kab": "X", "suspect_diisolasi": 1},
            {"tanggal": "2021-01-01", "kode_prov": "20", "nama_prov": "B", "kode_kab": "1001", "nama_kab": "X", "suspect_diisolasi": 2},
        ],
    )
    assert fact(spark, df, "fact_district_daily").count() == 11
    assert dimensions.dim_district(df).count() == 2


def test_string_codes_order_by_bytes(spark):
    df = case_rows(
        spark,
        [
            {"tanggal": "2021-01-01", "kode_prov": "9", "kode_kab": "9"},
            {"tanggal": "2021-01-01", "kode_prov": "10", "kode_kab": "10"},
        ],
    )
    rows = fact(spark, df, "fact_province_daily").where(F.col("case_id") == 1).collect()
    assert {r["province_id"]: r["id"] for r in rows} == {"10": 1, "9": 12}


def test_integer_codes_order_numerically(spark):
    df = case_rows(spark, [{"tanggal": "2021-01-01", "kode_prov": "9"}, {"tanggal": "2021-01-01", "kode_prov": "10"}])
    df = df.withColumn("kode_prov", F.col("kode_prov").cast("bigint"))
    rows = fact(spark, df, "fact_province_daily").where(F.col("case_id") == 1).collect()
    assert {r["province_id"]: r["id"] for r in rows} == {9: 1, 10: 12}


def test_malformed_date_is_sliced_not_parsed(spark):
    df = case_rows(spark, [{"tanggal": "05/08/2020", "kode_prov": "10", "kode_kab": "1001"}])
    assert {r["month"] for r in fact(spark, df, "fact_province_monthly").collect()} == {"05/08/2"}
    assert {r["year"] for r in fact(spark, df, "fact_province_yearly").collect()} == {"05/0"}


def test_null_date_rows_dropped_by_builders(spark):
    df = case_rows(spark, [{"tanggal": None, "kode_prov": "10", "kode_kab": "1001"}])
    assert fact(spark, df, "fact_province_daily").count() == 0


def test_empty_input_gives_full_status_dimension(spark):
    df = case_rows(spark, [])
    assert dimensions.dim_case(spark, df).count() == 11
    assert fact(spark, df, "fact_province_yearly").count() == 0
    assert dimensions.dim_province(df).count() == 0


def test_missing_status_drops_rows_keeps_ids(spark):
    df = case_rows(spark, [{"tanggal": "2021-01-01", "kode_prov": "10", "kode_kab": "1001", "suspect_meninggal": 3}])
    partial = dimensions.dim_case(spark).where(F.col("status") != "closecontact_dikarantina")
    rows = facts.fact_table(spark, df, GRAINS_BY_TABLE["fact_province_daily"], partial).collect()
    assert len(rows) == 10
    assert sorted(r["id"] for r in rows) == list(range(2, 12))


def test_split_once_values(spark):
    from casestar.functions.text import split_once

    df = spark.createDataFrame([("a_b_c",), ("a",), (None,)], "s STRING")
    head, rest = split_once(F.col("s"))
    got = [tuple(r) for r in df.select(head, rest).collect()]
    assert got == [("a", "b_c"), ("a", None), (None, None)]


def test_lowercase_collision_raises(spark):
    df = spark.createDataFrame([(1, 2)], "A INT, b INT").toDF("A", "a")
    with pytest.raises(ValueError):
        reshape.lowercase_columns(df)


def test_select_missing_column_raises(spark):
    df = case_rows(spark, []).drop("suspect_meninggal")
    with pytest.raises(ValueError):
        reshape.select_columns(df, list(MEASURES))


def test_validation_rejects_bad_lakes(spark):
    good = {"tanggal": "2021-01-01", "kode_prov": "10", "kode_kab": "1001"}
    with pytest.raises(warehouse.LakeValidationError):
        warehouse.check_base(warehouse.base_aggregate(case_rows(spark, [])))
    with pytest.raises(warehouse.LakeValidationError):
        warehouse.check_base(warehouse.base_aggregate(case_rows(spark, [dict(good, tanggal=None)])))
    with pytest.raises(warehouse.LakeValidationError):
        warehouse.check_schema(case_rows(spark, [good]).withColumn("suspect_meninggal", F.lit("x")))
    with pytest.raises(warehouse.LakeValidationError):
        warehouse.check_schema(case_rows(spark, [good]).drop("nama_kab"))
