"""casestar: a PySpark star-schema warehouse for daily regional case reports.

Reports arrive as JSON deliveries, land in a wide lake table and are rolled up
into province, district and case-status dimensions plus daily, monthly and
yearly fact tables with gap-free surrogate ids.  Every job is a DataFrame plan;
nothing passes whole through the Spark driver.
"""

from casestar.spec import ATTRIBUTES, MEASURES, REQUIRED_COLUMNS, STATUSES

__all__ = ["ATTRIBUTES", "MEASURES", "REQUIRED_COLUMNS", "STATUSES"]
