"""Province, district and case-status dimensions.

Geo dimensions keep every distinct combination as reported, null codes and
spelling variants included: the warehouse records what the lake says and the
facts never join to these tables, so no row is lost by choosing among names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casestar.functions.text import split_once
from casestar.operators.reshape import select_columns
from casestar.spec import MEASURES

DIM_CASE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("status_name", T.StringType(), True),
        T.StructField("status_detail", T.StringType(), True),
        T.StructField("status", T.StringType(), False),
    ]
)


def dim_province(cases: DataFrame) -> DataFrame:
    """Distinct (province code, province name) pairs, unchanged."""
    return (
        select_columns(cases, ["kode_prov", "nama_prov"])
        .distinct()
        .toDF("province_id", "province_name")
    )


def dim_district(cases: DataFrame) -> DataFrame:
    """Distinct (district code, province code, district name) triples, unchanged."""
    return (
        select_columns(cases, ["kode_kab", "kode_prov", "nama_kab"])
        .distinct()
        .toDF("district_id", "province_id", "district_name")
    )


def status_names(cases: DataFrame | None = None) -> list[str]:
    """The measure names present in ``cases`` (all eleven when none is given)."""
    if cases is None:
        return list(MEASURES)
    missing = [m for m in MEASURES if m not in cases.columns]
    if missing:
        raise ValueError(f"missing measure columns: {missing}")
    return list(MEASURES)


def dim_case(spark: SparkSession, cases: DataFrame | None = None) -> DataFrame:
    """Case statuses numbered 1..11 in name order and split at the first '_'.

    Only the measure column names are used, never row values, so empty input
    yields the same eleven rows.  The table is built from names alone and is
    always eleven rows: a proven size for broadcast joins.
    """
    names = sorted(status_names(cases))
    rows = spark.createDataFrame(
        [(i + 1, name) for i, name in enumerate(names)], "id BIGINT, status STRING"
    )
    head, rest = split_once(F.col("status"))
    return rows.select(
        F.col("id"),
        head.alias("status_name"),
        rest.alias("status_detail"),
        F.col("status"),
    )
