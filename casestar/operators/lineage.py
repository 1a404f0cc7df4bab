"""District split lineage over the master list.

Districts split off from a parent (``parent_kab``).  Resolving each district to
its original root is an iterative pointer walk: each step is one broadcast
join of the current frontier with the master list (a fixed-size table whose
row count is checked before broadcasting), and the loop ends when no chain can
be extended.  Chains are short (a few links), so few iterations run; lineage
is cut with a reliable checkpoint every few steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casestar.functions.text import collapse_space
from casestar.operators.common import dedupe_reports, measure_sums, to_long, with_report_date
from casestar.functions.dates import report_month
from casestar.session import materialize
from casestar.spec import MEASURES

CHECKPOINT_EVERY = 4


def district_root_lineage(regions: DataFrame) -> DataFrame:
    """(district_id, root_id, depth, path root..district, broken)."""
    links = (
        regions.select(F.col("kode_kab").alias("_code"), F.col("parent_kab").alias("_parent"))
    )
    state = regions.select(
        F.col("kode_kab").alias("district_id"),
        F.col("kode_kab").alias("root_id"),
        F.col("parent_kab").alias("next"),
        F.lit(0).alias("depth"),
        F.array(F.col("kode_kab")).alias("path"),
    )
    max_steps = regions.count() + 1
    for step in range(1, max_steps + 1):
        hop = state.join(links, F.col("next") == F.col("_code"), "left")
        moved = F.col("_code").isNotNull()
        state = hop.select(
            "district_id",
            F.when(moved, F.col("_code")).otherwise(F.col("root_id")).alias("root_id"),
            F.when(moved, F.col("_parent")).otherwise(F.col("next")).alias("next"),
            (F.col("depth") + F.when(moved, 1).otherwise(0)).alias("depth"),
            F.when(moved, F.concat(F.array(F.col("_code")), F.col("path")))
            .otherwise(F.col("path"))
            .alias("path"),
        )
        if step % CHECKPOINT_EVERY == 0:
            state = materialize(state)
        extendable = state.join(links, F.col("next") == F.col("_code"), "left_semi")
        if extendable.isEmpty():
            break
    else:
        raise ValueError("district split links form a cycle")
    return state.select(
        "district_id",
        "root_id",
        F.col("depth").cast("int").alias("depth"),
        "path",
        F.col("next").isNotNull().alias("broken"),
    )


def district_split_closure(regions: DataFrame) -> DataFrame:
    """Every (ancestor, descendant) pair along split chains with the distance.

    Read off each district's resolved path: the element at position i of a
    path of depth d is an ancestor at distance d - i.
    """
    lineage = district_root_lineage(regions)
    formed = regions.select(F.col("kode_kab").alias("descendant_id"), F.col("formed_on").alias("descendant_formed_on"))
    pairs = lineage.select(
        F.col("district_id").alias("descendant_id"),
        "depth",
        F.posexplode("path").alias("pos", "ancestor_id"),
    ).where(F.col("pos") < F.col("depth"))
    return pairs.join(formed, "descendant_id", "inner").select(
        "ancestor_id",
        "descendant_id",
        (F.col("depth") - F.col("pos")).cast("int").alias("distance"),
        "descendant_formed_on",
    )


def root_district_monthly_totals(cases: DataFrame, regions: DataFrame) -> DataFrame:
    """Monthly totals per status on original (root) district boundaries."""
    roots = (
        district_root_lineage(regions).select(F.col("district_id").alias("_code"), "root_id")
    )
    reports = with_report_date(
        dedupe_reports(cases.select("report_id", "tanggal", "kode_kab", *MEASURES))
    ).where(F.col("report_date").isNotNull() & F.col("kode_kab").isNotNull())
    per_district = reports.groupBy(report_month("report_date").alias("month"), "kode_kab").agg(
        *measure_sums()
    )
    merged = per_district.join(roots, F.col("kode_kab") == F.col("_code"), "inner")
    wide = merged.groupBy("month", "root_id").agg(*measure_sums())
    return to_long(wide, ["month", "root_id"]).select("month", "root_id", "status", "total")


def resolve_null_district_codes(cases: DataFrame, regions: DataFrame) -> DataFrame:
    """Match reports without a district code to the master list by name.

    Names compare after trimming, collapsing inner white space and Unicode
    case folding; folding runs as a vectorized pandas UDF on the few
    unresolved names only.
    """
    from casestar.functions.fold import casefold

    def normal(col: str):
        return casefold(collapse_space(col))

    candidates = (
        regions.select(normal("nama_kab").alias("_name"), "kode_kab")
        .groupBy("_name")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("kode_kab").alias("_code"))
    )
    pending = dedupe_reports(
        cases.where(F.col("kode_kab").isNull() & F.col("nama_kab").isNotNull()).select(
            "report_id", "nama_kab"
        )
    ).withColumn("_name", normal("nama_kab"))
    joined = pending.join(candidates, "_name", "left")
    match = (
        F.when(F.col("_n").isNull(), F.lit("none"))
        .when(F.col("_n") == 1, F.lit("unique"))
        .otherwise(F.lit("ambiguous"))
    )
    return joined.select(
        "report_id",
        "nama_kab",
        match.alias("match"),
        F.when(F.col("_n") == 1, F.col("_code")).alias("resolved_id"),
    )
