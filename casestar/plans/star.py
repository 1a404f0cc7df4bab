"""The star schema over the lake table: three dimensions and six facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casestar.operators import dimensions, facts
from casestar.sources.tables import case_reports
from casestar.spec import GRAINS_BY_TABLE


def dim_province(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.dim_province(case_reports(spark, folder))


def dim_district(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.dim_district(case_reports(spark, folder))


def dim_case(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.dim_case(spark, case_reports(spark, folder))


def _fact(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return facts.fact_table(spark, case_reports(spark, folder), GRAINS_BY_TABLE[table])


def fact_province_daily(spark: SparkSession, folder: str) -> DataFrame:
    return _fact(spark, folder, "fact_province_daily")


def fact_province_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return _fact(spark, folder, "fact_province_monthly")


def fact_province_yearly(spark: SparkSession, folder: str) -> DataFrame:
    return _fact(spark, folder, "fact_province_yearly")


def fact_district_daily(spark: SparkSession, folder: str) -> DataFrame:
    return _fact(spark, folder, "fact_district_daily")


def fact_district_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return _fact(spark, folder, "fact_district_monthly")


def fact_district_yearly(spark: SparkSession, folder: str) -> DataFrame:
    return _fact(spark, folder, "fact_district_yearly")


def star_facts_all_grains(spark: SparkSession, folder: str) -> DataFrame:
    return facts.all_grain_totals(case_reports(spark, folder))
