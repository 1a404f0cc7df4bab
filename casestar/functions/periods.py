"""Period keys cut from the stored date text.

The warehouse keys months and years by plain text prefixes of the date as it
was typed, with no parsing: '2021-03-05' gives '2021-03' and '2021', while a
malformed '05/03/2021' gives '05/03/2' and '05/0'.  The daily key is the text
itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_bucket(col: Column | str) -> Column:
    """First seven characters of the date text."""
    return F.substring(F.col(col) if isinstance(col, str) else col, 1, 7)


def year_bucket(col: Column | str) -> Column:
    """First four characters of the date text."""
    return F.substring(F.col(col) if isinstance(col, str) else col, 1, 4)


def period_key(col: Column | str, level: str) -> Column:
    """The period key of a date text at level 'day', 'month' or 'year'."""
    c = F.col(col) if isinstance(col, str) else col
    if level == "day":
        return c
    if level == "month":
        return month_bucket(c)
    if level == "year":
        return year_bucket(c)
    raise ValueError(f"unknown period level {level!r}")
