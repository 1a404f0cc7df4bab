"""Finding the listed district that a misspelt name means.

Names are compared only where they can be close: a change of one character
spoils at most two of a name's pairs of neighbouring characters, so two names
within the allowed distance share a known number of pairs.  Pairs are joined by
equality, and the edit distance is computed for what is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casestar.functions.fold import casefold
from casestar.functions.text import collapse_space
from casestar.operators.common import dedupe_reports

# Characters of a name for each one that may differ.
LENGTH_PER_ERROR = 4


def _pairs(name: Column) -> Column:
    """Pairs of neighbouring characters, each with how many equal ones came before."""
    grams = F.transform(F.sequence(F.lit(1), F.length(name) - 1), lambda k: F.substring(name, k, F.lit(2)))

    def numbered(grams: Column) -> Column:
        earlier = lambda gram, k: F.size(F.filter(F.slice(grams, F.lit(1), k), lambda other: other == gram))
        return F.transform(grams, lambda gram, k: F.struct(gram.alias("gram"), earlier(gram, k).alias("nth")))

    return F.when(F.length(name) > 1, F.transform(F.array(grams), numbered)[0])


def match_district_names(cases: DataFrame, regions: DataFrame) -> DataFrame:
    """One row per reported district name that is no listed district's, with the nearest listed ones.

    Names are compared without regard to case and spacing.  ``distance`` is the
    smallest number of characters to insert, delete or replace, up to a quarter
    of the name's length; ``candidates`` are the districts at that distance and
    ``district_id`` is the candidate if there is only one.
    """
    spaced = dedupe_reports(cases.select("report_id", "nama_kab")).groupBy(collapse_space("nama_kab").alias("name")).agg(F.count("*").alias("reports"))
    names = spaced.where("name IS NOT NULL").groupBy(casefold("name").alias("name")).agg(F.sum("reports").alias("reports"))
    listed = regions.where("nama_kab IS NOT NULL").select("kode_kab", casefold(collapse_space("nama_kab")).alias("listed"))
    unknown = names.join(listed.select(F.col("listed").alias("name")).distinct(), "name", "left_anti")

    pairs = lambda rows, name: rows.select("*", F.explode(_pairs(F.col(name))).alias("pair"))
    allowed = F.floor(F.length("name") / LENGTH_PER_ERROR)
    shared = pairs(unknown.select("name"), "name").join(pairs(listed, "listed"), "pair").groupBy("name", "kode_kab", "listed").agg(F.count("*").alias("shared"))
    near = shared.where(F.col("shared") >= F.greatest(F.length("name"), F.length("listed")) - 1 - 2 * allowed)
    measured = near.withColumn("distance", F.levenshtein("name", "listed")).where(F.col("distance") <= allowed)
    at_distance = measured.groupBy("name", "distance").agg(F.sort_array(F.collect_list("kode_kab")).alias("candidates"))
    nearest = at_distance.groupBy("name").agg(F.min(F.struct("distance", "candidates")).alias("nearest"))
    candidates = F.coalesce("nearest.candidates", F.array().cast("array<string>"))
    return unknown.join(nearest, "name", "left").select(
        "name",
        "reports",
        F.col("nearest.distance").alias("distance"),
        candidates.alias("candidates"),
        F.when(F.size(candidates) == 1, candidates[0]).alias("district_id"),
    )
