"""Builders of small case tables and row comparison helpers."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from casestar.spec import ATTRIBUTES, MEASURES

CASE_DDL = ", ".join(
    [f"{a} STRING" for a in ATTRIBUTES] + [f"{m} BIGINT" for m in MEASURES]
)
LAKE_DDL = (
    "report_id BIGINT, unit_id BIGINT, "
    + CASE_DDL
    + ", received_at TIMESTAMP, catatan STRING"
)


def case_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A wide case table; measures not given are 0 (or the row's default)."""
    out = []
    for r in rows:
        default = r.get("_default", 0)
        vals = [r.get(a) for a in ATTRIBUTES] + [r.get(m, default) for m in MEASURES]
        out.append(tuple(vals))
    return spark.createDataFrame(out, CASE_DDL)


def lake_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    out = []
    for i, r in enumerate(rows):
        default = r.get("_default", 0)
        vals = (
            [r.get("report_id", i + 1), r.get("unit_id", 1)]
            + [r.get(a) for a in ATTRIBUTES]
            + [r.get(m, default) for m in MEASURES]
            + [r.get("received_at", datetime.datetime(2021, 1, 1)), r.get("catatan")]
        )
        out.append(tuple(vals))
    return spark.createDataFrame(out, LAKE_DDL)


def normalize(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    return v


def sorted_rows(rows) -> list[tuple]:
    return sorted((tuple(normalize(x) for x in r) for r in rows), key=repr)
