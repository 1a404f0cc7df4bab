"""Shared steps: report de-duplication, parsed dates, wide sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from casestar.functions.dates import parse_report_date
from casestar.operators.reshape import status_id, unpivot_measures
from casestar.spec import MEASURES


def first_rows(rows: DataFrame, window: WindowSpec) -> DataFrame:
    """The first row of each partition of ``window``, which has no row before it.

    ``row_number() == 1`` and ``dropDuplicates`` would also sort every input
    split before the shuffle, with all its rows in the memory of one task.
    """
    return rows.withColumn("_before", F.lag(F.lit(True)).over(window)).where("_before IS NULL").drop("_before")


def dedupe_reports(cases: DataFrame) -> DataFrame:
    """One row per report_id; copies of a report id are identical rows."""
    return first_rows(cases, Window.partitionBy("report_id").orderBy("report_id"))


def with_report_date(df: DataFrame, name: str = "report_date") -> DataFrame:
    return df.withColumn(name, parse_report_date(F.col("tanggal")))


def measure_sums(measures: Sequence[str] = MEASURES) -> list[Column]:
    """Sum of each measure's non-null values, NULL for an all-null group."""
    return [F.sum(m).alias(m) for m in measures]


def wide_sums(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """One row per key with the eleven measure sums (map-side partial aggregation)."""
    return df.groupBy(*keys).agg(*measure_sums())


def to_long(
    wide: DataFrame,
    ids: Sequence[str],
    value_col: str = "total",
    zero_nulls: bool = True,
    with_case_id: bool = False,
) -> DataFrame:
    """Unpivot the eleven measure columns to (status, value) rows."""
    long = unpivot_measures(wide, ids, MEASURES, "status", value_col)
    if zero_nulls:
        long = long.withColumn(value_col, F.coalesce(F.col(value_col), F.lit(0)).cast("bigint"))
    if with_case_id:
        long = long.withColumn("case_id", status_id(F.col("status")))
    return long
