"""Jobs against their DuckDB reference statements on the small and odd tables."""

from __future__ import annotations

import duckdb
import pytest

from casestar.plans import lake, star
from casestar.plans.reference_sql import SQL_DIR, fact_sql, latest_sql, load_sql
from tests.helpers import sorted_rows

TABLES = ["case_reports", "region_codes", "report_revisions"]

PAIRS = {name: (getattr(star, name), lambda n=name: fact_sql(n)) for name in (
    "fact_province_daily", "fact_province_monthly", "fact_province_yearly",
    "fact_district_daily", "fact_district_monthly", "fact_district_yearly",
)}
PAIRS["dim_province"] = (star.dim_province, lambda: load_sql("province_dimension"))
PAIRS["dim_district"] = (star.dim_district, lambda: load_sql("district_dimension"))
for path in sorted(SQL_DIR.glob("*.sql")):
    if hasattr(lake, path.stem):
        PAIRS[path.stem] = (getattr(lake, path.stem), lambda n=path.stem: load_sql(n))
for path in sorted(SQL_DIR.glob("latest/*.sql")):
    if hasattr(lake, path.stem):
        PAIRS[path.stem] = (getattr(lake, path.stem), lambda n=path.stem: latest_sql(n))


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    job, sql = PAIRS[name]
    got = sorted_rows(job(spark, folder).collect())
    want = sorted_rows(duck(folder).sql(sql()).fetchall())
    assert got == want
