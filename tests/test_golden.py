"""The seven-row golden table: exact ids and totals of all nine tables.

The rows are made up for the test; they cover a year boundary, a null
measure, an exact duplicate and a null district.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from casestar.operators import dimensions, facts
from casestar.spec import FACT_GRAINS, GRAINS_BY_TABLE
from tests.helpers import case_rows


@pytest.fixture(scope="module")
def golden(spark):
    base = {"probable_meninggal": None}
    rows = [
        ("2020-12-30", "10", "North", "1001", "Alder", 3, 1),
        ("2020-12-30", "10", "North", "1002", "Birch", 4, None),
        ("2020-12-31", "10", "North", "1001", "Alder", 5, 2),
        ("2021-01-01", "10", "North", "1001", "Alder", 1, 0),
        ("2021-01-01", "20", "South", "2001", "Cedar", 7, 6),
        ("2021-01-01", "20", "South", "2001", "Cedar", 7, 6),
        ("2021-02-01", "20", "South", None, None, 2, 1),
    ]
    keys = ["tanggal", "kode_prov", "nama_prov", "kode_kab", "nama_kab", "suspect_diisolasi", "confirmation_sembuh"]
    return case_rows(spark, [dict(base, **dict(zip(keys, r))) for r in rows])


EXPECTED = {
    "fact_province_daily": (55, 45, [(9, 7), (20, 5), (31, 1), (42, 14), (53, 2)]),
    "fact_province_monthly": (44, 45, [(9, 12), (20, 1), (31, 14), (42, 2)]),
    "fact_province_yearly": (33, 45, [(9, 12), (20, 1), (31, 16)]),
    "fact_district_daily": (55, 42, [(9, 3), (20, 4), (31, 5), (42, 1), (53, 14)]),
    "fact_district_monthly": (44, 42, [(9, 8), (20, 4), (31, 1), (42, 14)]),
    "fact_district_yearly": (44, 42, [(9, 8), (20, 4), (31, 1), (42, 14)]),
}


@pytest.mark.parametrize("table", sorted(EXPECTED))
def test_fact_counts_sums_and_ids(spark, golden, table):
    fact = facts.fact_table(spark, golden, GRAINS_BY_TABLE[table])
    n, total, suspect = EXPECTED[table]
    rows = fact.collect()
    assert len(rows) == n
    assert sum(r["total"] for r in rows) == total
    assert sorted(r["id"] for r in rows) == list(range(1, n + 1))
    assert sorted((r["id"], r["total"]) for r in rows if r["case_id"] == 9) == suspect


def test_province_monthly_nonzero_rows(spark, golden):
    fact = facts.fact_table(spark, golden, GRAINS_BY_TABLE["fact_province_monthly"])
    got = sorted(tuple(r) for r in fact.where(F.col("total") != 0).collect())
    assert got == [
        (5, "10", 5, "2020-12", 3),
        (9, "10", 9, "2020-12", 12),
        (20, "10", 9, "2021-01", 1),
        (27, "20", 5, "2021-01", 12),
        (31, "20", 9, "2021-01", 14),
        (38, "20", 5, "2021-02", 1),
        (42, "20", 9, "2021-02", 2),
    ]


def test_dimensions(spark, golden):
    assert dimensions.dim_province(golden).count() == 2
    districts = {tuple(r) for r in dimensions.dim_district(golden).collect()}
    assert len(districts) == 4 and (None, "20", None) in districts
    case = [tuple(r) for r in dimensions.dim_case(spark, golden).orderBy("id").collect()]
    assert case[0] == (1, "closecontact", "dikarantina", "closecontact_dikarantina")
    assert case[-1] == (11, "suspect", "meninggal", "suspect_meninggal")
    assert len(case) == 11


def test_all_grains_equal_facts_without_ids(spark, golden):
    combined = facts.all_grain_totals(golden)
    for g in FACT_GRAINS:
        fact = facts.fact_table(spark, golden, g).select(
            F.col(g.period_column).alias("period"), F.col(g.geo_column).alias("geo_id"), "case_id", "total"
        )
        part = combined.where((F.col("geo_level") == g.geo_level) & (F.col("period_level") == g.period_level))
        assert sorted(map(tuple, part.drop("geo_level", "period_level").collect())) == sorted(
            map(tuple, fact.collect())
        )


def test_rollup_consistency_is_empty(spark, golden):
    assert facts.rollup_consistency(golden).count() == 0


def test_one_pass_numbering_equals_per_fact(spark, golden):
    together = facts.all_fact_tables(spark, golden)
    for g in FACT_GRAINS:
        alone = facts.fact_table(spark, golden, g)
        assert sorted(map(tuple, together[g.table_name].collect())) == sorted(map(tuple, alone.collect()))
