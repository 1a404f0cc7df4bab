"""Text helpers for codes, names and status labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def collapse_space(col: Column | str) -> Column:
    """Strip surrounding white space and turn inner runs into one space."""
    return F.regexp_replace(strip_space(col), r"\s+", " ")


def normalize_name(col: Column | str) -> Column:
    """Spacing-collapsed, lower-cased name for grouping spelling variants."""
    return F.lower(collapse_space(col))


def split_once(col: Column | str, sep: str = "_") -> tuple[Column, Column]:
    """Split at the first separator: (head, rest); rest is NULL without one."""
    c = F.col(col) if isinstance(col, str) else col
    parts = F.split(c, sep, 2)
    return F.get(parts, 0), F.get(parts, 1)
