"""DuckDB reference SQL for the jobs, kept as .sql files beside the plans.

Each file states a job's result over the tables registered as views under
their own names (case_reports, region_codes, report_revisions, ...).  Tests
compare the Spark jobs with these statements on small tables.
"""

from __future__ import annotations

from pathlib import Path

from casestar.spec import GRAINS_BY_TABLE

SQL_DIR = Path(__file__).with_name("sql")


def load_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def latest_sql(name: str) -> str:
    """A statement over ``latest``, the latest submission of each unit and day."""
    return load_sql("latest/reports") + load_sql(f"latest/{name}")


def fact_sql(table: str) -> str:
    """The fact template filled in for one fact table."""
    g = GRAINS_BY_TABLE[table]
    period = {"day": "tanggal", "month": "substr(tanggal, 1, 7)", "year": "substr(tanggal, 1, 4)"}[g.period_level]
    return load_sql("fact_totals_with_ids").format(
        period=period, geo=g.geo_source, geo_out=g.geo_column, period_out=g.period_column
    )
