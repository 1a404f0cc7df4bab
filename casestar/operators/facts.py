"""Fact tables: totals per period, geography and case status.

Every fact is one computation with two parameters (a ``Grain``):

1. drop rows whose period or geography key is null (per grain, never on the
   shared input, so a row without a district still counts for its province);
2. aggregate in wide form, one row per observed (period, geo) pair, summing
   the eleven measures; partial aggregation runs map-side, so a hot district
   costs one row per map task, not one per report;
3. sort those totals in ranges, write them once and number the pairs 1..N in
   byte order without a global sort (``keys``);
4. unpivot to eleven rows per pair, attach the status id (a constant map
   for the standard statuses, a broadcast join on an eleven-row ``dim_case``
   when one is given), and derive
   ``id = 11 * (rank - 1) + status position`` so ids are gap-free and do not
   depend on partitioning.

All-null groups total 0; totals stay BIGINT.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casestar.functions.periods import period_key
from casestar.operators.keys import dense_row_ids
from casestar.operators.reshape import select_columns, status_id, unpivot_measures
from casestar.session import materialize
from casestar.spec import FACT_GRAINS, MEASURES, Grain

N_STATUSES = len(MEASURES)


def grain_totals(cases: DataFrame, grain: Grain) -> DataFrame:
    """Wide totals: one row per observed (period, geo), one column per measure.

    Sums stay NULL for all-null groups here so that totals of totals (a
    pre-aggregated input) keep the same meaning; ``coalesce`` comes last.
    """
    src = select_columns(cases, ["tanggal", grain.geo_source, *MEASURES])
    return (
        src.where(F.col("tanggal").isNotNull() & F.col(grain.geo_source).isNotNull())
        .groupBy(
            period_key("tanggal", grain.period_level).alias(grain.period_column),
            F.col(grain.geo_source).alias(grain.geo_column),
        )
        .agg(*[F.sum(m).alias(m) for m in MEASURES])
    )


def long_totals(wide: DataFrame, id_cols: list[str]) -> DataFrame:
    """Eleven (status, total) rows per wide row; all-null totals become 0."""
    return unpivot_measures(wide, id_cols, MEASURES, "status", "total").withColumn(
        "total", F.coalesce(F.col("total"), F.lit(0)).cast("bigint")
    )


def fact_table(
    spark: SparkSession,
    cases: DataFrame,
    grain: Grain,
    dim_case: DataFrame | None = None,
) -> DataFrame:
    """One fact table: (id, <geo>_id, case_id, <period>, total).

    ``cases`` may be the raw lake or any pre-aggregate of it that keeps the
    attribute columns and holds partial measure sums.  ``dim_case`` defaults to
    the standard eleven statuses; a status missing from it drops its rows
    while the other ids stay unchanged.
    """
    period, geo = grain.period_column, grain.geo_column
    wide = dense_row_ids(grain_totals(cases, grain), [period, geo], id_col="pair_rank")
    return _ids_and_status(spark, wide, grain, dim_case)


def _ids_and_status(
    spark: SparkSession, wide: DataFrame, grain: Grain, dim_case: DataFrame | None
) -> DataFrame:
    """Unpivot ranked wide totals, attach case ids, derive fact ids."""
    period, geo = grain.period_column, grain.geo_column
    long = long_totals(wide, [period, geo, "pair_rank"])
    if dim_case is None:
        # The standard dimension numbers statuses by name; the constant map is
        # the same lookup without a join.
        joined = long.withColumn("case_id", status_id(F.col("status")))
    else:
        lookup = F.broadcast(dim_case.select("status", F.col("id").alias("case_id")))
        joined = long.join(lookup, "status", "inner")
    fact_id = (F.col("pair_rank") - 1) * N_STATUSES + status_id(F.col("status"))
    return joined.select(
        fact_id.cast("bigint").alias("id"),
        F.col(geo),
        F.col("case_id").cast("bigint"),
        F.col(period),
        F.col("total"),
    )


def all_fact_tables(
    spark: SparkSession,
    cases: DataFrame,
    dim_case: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """All six fact tables, numbered in one pass.

    The six grains' (period, geo) totals are stacked with a table tag and
    numbered together, each table from 1.  The numbered totals (one row per observed pair and grain) are
    written once, and each fact is a filter of them.  Needs both geo codes
    to share a type; otherwise each fact is numbered on its own.
    """
    types = {f.name: f.dataType for f in cases.schema.fields}
    if types["kode_prov"] != types["kode_kab"]:
        return {g.table_name: fact_table(spark, cases, g, dim_case) for g in FACT_GRAINS}
    stacked = None
    for g in FACT_GRAINS:
        part = grain_totals(cases, g).select(
            F.lit(g.table_name).alias("_table"),
            F.col(g.period_column).alias("_period"),
            F.col(g.geo_column).alias("_geo"),
            *MEASURES,
        )
        stacked = part if stacked is None else stacked.unionByName(part)
    ranked = materialize(
        dense_row_ids(stacked, ["_period", "_geo"], id_col="pair_rank", within=["_table"]),
        "fact-pairs",
    )
    out = {}
    for g in FACT_GRAINS:
        wide = ranked.where(F.col("_table") == g.table_name).select(
            F.col("_period").alias(g.period_column),
            F.col("_geo").alias(g.geo_column),
            "pair_rank",
            *MEASURES,
        )
        out[g.table_name] = _ids_and_status(spark, wide, g, dim_case)
    return out


def fact_totals(cases: DataFrame, grain: Grain) -> DataFrame:
    """A fact without ids: (period, geo_id, status, case_id, total)."""
    wide = grain_totals(cases, grain)
    long = long_totals(wide, [grain.period_column, grain.geo_column])
    return long.withColumn("case_id", status_id(F.col("status")))


def all_grain_totals(cases: DataFrame) -> DataFrame:
    """All six grains in one result without ids, from one pass over ``cases``.

    The lake is first reduced to one row per (date text, province, district)
    and that aggregate is written once; the six grains are rolled up from it.
    """
    base = materialize(
        select_columns(cases, ["tanggal", "kode_prov", "kode_kab", *MEASURES])
        .where(F.col("tanggal").isNotNull())
        .groupBy("tanggal", "kode_prov", "kode_kab")
        .agg(*[F.sum(m).alias(m) for m in MEASURES]),
        "grain-base",
    )
    parts = []
    for grain in FACT_GRAINS:
        t = fact_totals(base, grain)
        parts.append(
            t.select(
                F.lit(grain.geo_level).alias("geo_level"),
                F.lit(grain.period_level).alias("period_level"),
                F.col(grain.period_column).alias("period"),
                F.col(grain.geo_column).alias("geo_id"),
                F.col("case_id"),
                F.col("total"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _coarsen(fine: DataFrame, grain: Grain, length: int) -> DataFrame:
    """Re-bucket a finer fact's totals to a coarser period by text prefix."""
    return fine.groupBy(
        F.substring(grain.period_column, 1, length).alias("period"),
        F.col(grain.geo_column).alias("geo_id"),
        "case_id",
    ).agg(F.sum("total").alias("fine_total"))


def rollup_consistency(cases: DataFrame) -> DataFrame:
    """Groups where daily facts do not add up to monthly, or monthly to yearly.

    Each check is a full outer join of the coarse fact with the finer fact
    re-bucketed to the coarse period; a side missing counts as 0.  Facts are
    plain sums of the same rows, so any output row is a defect.
    """
    base = (
        select_columns(cases, ["tanggal", "kode_prov", "kode_kab", *MEASURES])
        .where(F.col("tanggal").isNotNull())
        .groupBy("tanggal", "kode_prov", "kode_kab")
        .agg(*[F.sum(m).alias(m) for m in MEASURES])
    )
    by_level = {g: fact_totals(base, g) for g in FACT_GRAINS}
    checks = []
    for geo in ("province", "district"):
        day, month, year = (Grain(geo, p) for p in ("day", "month", "year"))
        for name, fine_g, coarse_g, length in (
            ("day_to_month", day, month, 7),
            ("month_to_year", month, year, 4),
        ):
            fine = _coarsen(by_level[fine_g], fine_g, length)
            coarse = by_level[coarse_g].select(
                F.col(coarse_g.period_column).alias("period"),
                F.col(coarse_g.geo_column).alias("geo_id"),
                "case_id",
                F.col("total").alias("coarse_total"),
            )
            diff = coarse.join(fine, ["period", "geo_id", "case_id"], "full_outer").where(
                ~F.coalesce(F.col("coarse_total"), F.lit(0)).eqNullSafe(
                    F.coalesce(F.col("fine_total"), F.lit(0))
                )
                | F.col("coarse_total").isNull()
                | F.col("fine_total").isNull()
            )
            checks.append(
                diff.select(
                    F.lit(name).alias("check"),
                    F.lit(geo).alias("geo_level"),
                    "period",
                    "geo_id",
                    F.col("case_id").cast("bigint"),
                    F.coalesce(F.col("coarse_total"), F.lit(0)).cast("bigint").alias("coarse_total"),
                    F.coalesce(F.col("fine_total"), F.lit(0)).cast("bigint").alias("fine_total"),
                )
            )
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out
