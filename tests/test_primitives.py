"""The single steps of the refresh by value and order, against plain loops and SQL over the same tables."""

from __future__ import annotations

import json

import duckdb
import pytest

from casestar.plans import primitives, warehouse
from casestar.sources.tables import table_path
from casestar.spec import MEASURES, STATUSES
from tests.helpers import sorted_rows


@pytest.fixture(scope="module")
def sql(small_dir):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in ("case_reports", "feed_files"):
        con.sql(f"CREATE VIEW {name} AS FROM read_parquet('{table_path(small_dir, name)}')")
    return lambda query: con.sql(query).fetchall()


@pytest.fixture(scope="module")
def records(sql):
    """(file_id, index, shape, record) of all readable files."""
    found = []
    for file_id, body in sql("SELECT DISTINCT file_id, body FROM feed_files"):
        try:
            content = json.loads(body)["data"]["content"]
        except ValueError:
            continue
        if isinstance(content, dict):
            rows = [dict(zip(content, values)) for values in zip(*content.values())]
            found += [(file_id, k, "columns", r) for k, r in enumerate(rows)]
        else:
            found += [(file_id, k, "records", r) for k, r in enumerate(content)]
    return found


def test_json_envelope_scan(spark, small_dir, records):
    got = primitives.json_envelope_scan(spark, small_dir).collect()
    # A JSON null and an absent field read alike.
    known = lambda record: {k: v for k, v in record.items() if v is not None}
    want = {(f, k): (shape, known(r)) for f, k, shape, r in records}
    assert len(got) == len(want) and {(r.file_id, r.record_index): (r.shape, known(json.loads(r.record))) for r in got} == want


def test_refresh_from_deliveries(spark, small_dir, records):
    whole = lambda r: all(v is None or type(v) is int for k, v in r.items() if k.lower() in (*MEASURES, "report_id", "unit_id", "extra"))
    rows = [{k.lower(): v for k, v in r.items()} for *_, r in records if whole(r) and len({k.lower() for k in r}) == len(r)]
    lake = warehouse.ingest_feed_to_lake(spark, small_dir)
    columns = [c for c in lake.columns if c != "extra"]
    assert sorted_rows(lake.select(columns).collect()) == sorted_rows([tuple(r.get(c) for c in columns) for r in rows])
    summary = {r.table_name: r for r in warehouse.run_star_refresh(spark, small_dir).collect()}
    total = lambda code: sum(r.get(m) or 0 for r in rows if r.get(code) is not None for m in MEASURES)
    assert summary["lake"].rows == len(rows) and summary["dim_case"].rows == len(MEASURES)
    for geo, code in (("province", "kode_prov"), ("district", "kode_kab")):
        for period, length in (("daily", None), ("monthly", 7), ("yearly", 4)):
            pairs = {(r["tanggal"][:length], r[code]) for r in rows if r.get(code) is not None}
            fact = summary[f"fact_{geo}_{period}"]
            assert (fact.rows, fact.total) == (11 * len(pairs), total(code))


def test_tables_read_back(spark, small_dir, sql):
    want = sorted_rows(sql("FROM case_reports"))
    assert sorted_rows(primitives.lake_table_scan(spark, small_dir).collect()) == want


def test_renamed_distinct_and_summed(spark, small_dir, sql):
    renamed = primitives.rename_columns(spark, small_dir)
    assert renamed.columns == ["district_id", "province_id", "district_name"]
    assert sorted_rows(renamed.collect()) == sorted_rows(sql("SELECT kode_kab, kode_prov, nama_kab FROM case_reports"))
    assert sorted_rows(primitives.distinct_by_key(spark, small_dir).collect()) == sorted_rows(sql("SELECT DISTINCT kode_prov FROM case_reports"))
    sums = " UNION ALL ".join(
        f"SELECT tanggal, kode_prov, '{m}', coalesce(sum({m}), 0)::BIGINT FROM case_reports WHERE kode_prov IS NOT NULL GROUP BY ALL" for m in MEASURES
    )
    summed = primitives.grouped_sum(spark, small_dir).select("tanggal", "kode_prov", "status", "total")
    assert sorted_rows(summed.collect()) == sorted_rows(sql(sums))


def test_order_and_first_row(spark, small_dir, sql):
    want = sql("SELECT DISTINCT kode_prov, nama_prov FROM case_reports ORDER BY ALL NULLS LAST")
    assert [tuple(r) for r in primitives.sort_rows(spark, small_dir).collect()] == want
    first = primitives.first_row(spark, small_dir).collect()
    assert sorted_rows(first) == sorted_rows(sql("FROM case_reports ORDER BY report_id LIMIT 1"))
    header = primitives.unpivot_header(spark, small_dir).collect()
    values = dict(zip(MEASURES, sql(f"SELECT {', '.join(MEASURES)} FROM case_reports ORDER BY report_id LIMIT 1")[0]))
    assert {r.status: r.total for r in header} == values and len(header) == len(STATUSES)
