"""Distinct reporting units of any period from one small summary per province and day.

The summaries are HyperLogLog sketches.  Merging the sketches of several days
counts a unit once however often it reported, so reports are read once and any
later question about a range of days reads sketches only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casestar.operators.common import with_report_date

# 2 ** 16 registers: a standard error of 0.4 %, so 3 % is out of reach in millions of rows; 64 KB a sketch at most.
PRECISION = 16


def unit_sketches(cases: DataFrame) -> DataFrame:
    """The units that reported per ``province_id`` and ``report_date``, as a mergeable sketch ``units``."""
    dated = with_report_date(cases.select("unit_id", "tanggal", "kode_prov")).dropna(subset=["report_date", "kode_prov"])
    return dated.groupBy(F.col("kode_prov").alias("province_id"), "report_date").agg(F.hll_sketch_agg("unit_id", PRECISION).alias("units"))


def units_between(sketches: DataFrame, first: str, last: str) -> DataFrame:
    """Units per province that reported on any day from ``first`` to ``last`` (YYYY-MM-DD)."""
    days = sketches.where(F.col("report_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return days.groupBy("province_id").agg(F.hll_sketch_estimate(F.hll_union_agg("units")).alias("active_units"))


def trailing_active_units(sketches: DataFrame, days: int = 28) -> DataFrame:
    """Units that reported within the last ``days`` days, for every stored province and day."""
    trailing = Window.partitionBy("province_id").orderBy(F.unix_date("report_date")).rangeBetween(1 - days, 0)
    units = F.hll_sketch_estimate(F.hll_union_agg("units").over(trailing))
    return sketches.select("province_id", "report_date", units.alias("active_units"))
