"""Reading the report dates that reporters type.

Accepted shapes, after surrounding white space is removed: ``YYYY-MM-DD``,
``DD/MM/YYYY`` and ``YYYY/MM/DD``, each optionally followed by ``T00:00:00``.
Anything else, or a day that does not exist (2021-02-30), reads as NULL, and
years before 0001 are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around typed dates (the ASCII set of \s).
WHITE_SPACE = " \t\n\r\f\v"
SUFFIX = "T00:00:00"


def strip_white(col: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def parse_report_date(col: Column | str) -> Column:
    """DATE read from typed date text, NULL when it is not a real day.

    Shape checks use fixed positions and ``translate`` (digits removed must
    leave exactly the two separators) rather than regular expressions; the
    canonical ``yyyy-MM-dd`` text is then cast to DATE.
    """
    text = strip_white(F.col(col) if isinstance(col, str) else col)
    c = _drop_suffix(text)

    def at(pos: int) -> Column:
        return F.substring(c, pos, 1)

    seps = F.translate(c, "0123456789", "")
    ten = F.length(c) == 10
    iso = ten & (seps == "--") & (at(5) == "-") & (at(8) == "-")
    dmy = ten & (seps == "//") & (at(3) == "/") & (at(6) == "/")
    ymd = ten & (seps == "//") & (at(5) == "/") & (at(8) == "/")
    canonical = (
        F.when(iso, c)
        .when(dmy, F.concat(F.substring(c, 7, 4), F.lit("-"), F.substring(c, 4, 2), F.lit("-"), F.substring(c, 1, 2)))
        .when(ymd, F.translate(c, "/", "-"))
    )
    # The canonical text is exactly dddd-dd-dd here, so a date cast is strict:
    # impossible days (2021-02-30) give NULL.
    valid_year = ~canonical.startswith("0000")
    return F.when(valid_year, canonical.try_cast("date"))


def _drop_suffix(text: Column) -> Column:
    """The text without one trailing 'T00:00:00'."""
    return F.when(
        text.endswith(SUFFIX), F.substring(text, F.lit(1), F.length(text) - len(SUFFIX))
    ).otherwise(text)


def report_month(date_col: Column | str) -> Column:
    """'YYYY-MM' text of a DATE column."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.date_format(c, "yyyy-MM")


def date_pattern(col: Column | str) -> Column:
    """The date text with every ASCII digit replaced by '9'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, "[0-9]", "9")
