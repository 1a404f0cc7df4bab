"""Jobs over the lake table: cleaning, profiles, audits and time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casestar.operators import (
    active_units,
    cleaning,
    complete_totals,
    district_history,
    facts,
    level_shifts,
    lineage,
    name_matching,
    profiles,
    quality,
    revisions,
    series,
    surveillance,
    vintages,
)
from casestar.operators.common import dedupe_reports
from casestar.session import materialize
from casestar.sources.tables import case_reports, region_codes, report_revisions
from casestar.spec import GRAINS_BY_TABLE, LAKE_COLUMNS


# Cleaning and re-submissions
def dedupe_case_reports(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe_reports(case_reports(spark, folder).select(*LAKE_COLUMNS))


def normalize_report_dates(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.normalized_dates(case_reports(spark, folder))


def latest_report_per_unit_day(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.latest_per_unit_day(case_reports(spark, folder))


def resubmitted_unit_days(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.resubmitted_unit_days(case_reports(spark, folder))


def duplicate_report_audit(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.duplicate_report_audit(case_reports(spark, folder))


def clean_district_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_district_daily_totals(case_reports(spark, folder))


# Corrections
def apply_report_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return revisions.apply_report_revisions(case_reports(spark, folder), report_revisions(spark, folder))


def revision_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return revisions.revision_rejects(case_reports(spark, folder), report_revisions(spark, folder))


# Validation and profiles
def case_report_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return quality.case_report_quarantine(case_reports(spark, folder), region_codes(spark, folder))


def measure_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.measure_profile(case_reports(spark, folder))


def date_format_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.date_format_profile(case_reports(spark, folder))


def district_report_share(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.district_report_share(case_reports(spark, folder))


def approx_heavy_hitter_districts(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.heavy_hitter_districts(case_reports(spark, folder))


def approx_distinct_units_province_month(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.approx_distinct_units(case_reports(spark, folder))


def approx_district_daily_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.district_daily_quantiles(case_reports(spark, folder))


def unknown_district_codes(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.unknown_district_codes(case_reports(spark, folder), region_codes(spark, folder))


def district_province_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.district_province_conflicts(case_reports(spark, folder))


def province_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.province_name_variants(case_reports(spark, folder))


# Series
def national_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    return series.national_daily_totals(case_reports(spark, folder))


def long_case_counts(spark: SparkSession, folder: str) -> DataFrame:
    return series.long_case_counts(case_reports(spark, folder))


def district_cumulative_totals(spark: SparkSession, folder: str) -> DataFrame:
    return series.district_cumulative_totals(case_reports(spark, folder))


def province_rolling_7day(spark: SparkSession, folder: str) -> DataFrame:
    return series.province_rolling_7day(case_reports(spark, folder))


def province_rolling_7day_clean(spark: SparkSession, folder: str) -> DataFrame:
    return series.province_rolling_7day_clean(case_reports(spark, folder))


def top_districts_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return series.top_districts_by_month(case_reports(spark, folder))


def province_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    return series.province_month_over_month(case_reports(spark, folder))


def yearly_province_ranking(spark: SparkSession, folder: str) -> DataFrame:
    totals = facts.fact_totals(case_reports(spark, folder), GRAINS_BY_TABLE["fact_province_yearly"])
    return series.yearly_province_ranking(totals)


def status_group_totals(spark: SparkSession, folder: str) -> DataFrame:
    return series.status_group_totals(case_reports(spark, folder))


def district_province_gap(spark: SparkSession, folder: str) -> DataFrame:
    return series.district_province_gap(case_reports(spark, folder))


def reporting_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return series.reporting_completeness(case_reports(spark, folder), region_codes(spark, folder))


def silent_districts(spark: SparkSession, folder: str) -> DataFrame:
    return series.silent_districts(case_reports(spark, folder), region_codes(spark, folder))


def district_trend_slope(spark: SparkSession, folder: str) -> DataFrame:
    return series.district_trend_slope(case_reports(spark, folder))


def late_report_profile(spark: SparkSession, folder: str) -> DataFrame:
    return series.late_report_profile(case_reports(spark, folder))


def unit_activity(spark: SparkSession, folder: str) -> DataFrame:
    return series.unit_activity(case_reports(spark, folder))


def current_boundary_province_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return series.current_boundary_province_monthly(case_reports(spark, folder), region_codes(spark, folder))


# District lineage
def district_root_lineage(spark: SparkSession, folder: str) -> DataFrame:
    return lineage.district_root_lineage(region_codes(spark, folder))


def district_split_closure(spark: SparkSession, folder: str) -> DataFrame:
    return lineage.district_split_closure(region_codes(spark, folder))


def root_district_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    return lineage.root_district_monthly_totals(case_reports(spark, folder), region_codes(spark, folder))


def resolve_null_district_codes(spark: SparkSession, folder: str) -> DataFrame:
    return lineage.resolve_null_district_codes(case_reports(spark, folder), region_codes(spark, folder))


def fact_rollup_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return facts.rollup_consistency(case_reports(spark, folder))


# Alerts, bulletins and restatements
def district_daily_backlog_bursts(spark: SparkSession, folder: str) -> DataFrame:
    return surveillance.district_daily_backlog_bursts(case_reports(spark, folder))


def district_weekly_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return surveillance.district_weekly_alerts(case_reports(spark, folder))


def monthly_case_bulletin(spark: SparkSession, folder: str) -> DataFrame:
    return surveillance.monthly_case_bulletin(case_reports(spark, folder), region_codes(spark, folder))


def report_value_history(spark: SparkSession, folder: str) -> DataFrame:
    return surveillance.report_value_history(case_reports(spark, folder), report_revisions(spark, folder))


def province_nowcast(spark: SparkSession, folder: str) -> DataFrame:
    return surveillance.province_nowcast(case_reports(spark, folder))


def monthly_totals_as_known(spark: SparkSession, folder: str) -> DataFrame:
    return vintages.monthly_totals_as_known(case_reports(spark, folder), report_revisions(spark, folder))


# Districts over time and reports without a usable district
def dim_district_history(spark: SparkSession, folder: str) -> DataFrame:
    return district_history.district_versions(case_reports(spark, folder))


def reports_with_places(spark: SparkSession, folder: str) -> DataFrame:
    return district_history.reports_with_places(case_reports(spark, folder))


def match_misspelt_districts(spark: SparkSession, folder: str) -> DataFrame:
    return name_matching.match_district_names(case_reports(spark, folder), region_codes(spark, folder))


def district_monthly_complete(spark: SparkSession, folder: str) -> DataFrame:
    return complete_totals.complete_district_months(case_reports(spark, folder), region_codes(spark, folder))


def district_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return level_shifts.district_level_shifts(case_reports(spark, folder))


def province_active_units(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing four-week counts from daily sketches, which are stored first."""
    sketches = materialize(active_units.unit_sketches(case_reports(spark, folder)), "unit-sketches")
    return active_units.trailing_active_units(sketches)
