"""Column expressions: period buckets, date parsing and name clean-up.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation with no Python in the hot path.
"""

from casestar.functions.dates import date_pattern, parse_report_date, report_month
from casestar.functions.periods import month_bucket, period_key, year_bucket
from casestar.functions.text import normalize_name, split_once, strip_space

__all__ = [
    "date_pattern",
    "month_bucket",
    "normalize_name",
    "parse_report_date",
    "period_key",
    "report_month",
    "split_once",
    "strip_space",
    "year_bucket",
]
