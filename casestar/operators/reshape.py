"""Projection and reshaping primitives.

These keep the lake's column layout explicit: a missing column is an error
at plan time, not a silent NULL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casestar.spec import MEASURES, STATUS_IDS


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name; two names that collide is an error."""
    lowered = [c.lower() for c in df.columns]
    if len(set(lowered)) != len(lowered):
        dupes = sorted({n for n in lowered if lowered.count(n) > 1})
        raise ValueError(f"column names collide when lower-cased: {dupes}")
    return df.toDF(*lowered)


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep and order the named columns; a missing one raises."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    return df.select(*[F.col(f"`{c}`") for c in columns])


def rename_columns(df: DataFrame, names: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Rename by position (a sequence) or by name (a mapping)."""
    if isinstance(names, Mapping):
        return df.withColumnsRenamed(dict(names))
    if len(names) != len(df.columns):
        raise ValueError(f"expected {len(df.columns)} names, got {len(names)}")
    return df.toDF(*names)


def unpivot_measures(
    df: DataFrame,
    ids: Sequence[str],
    measures: Sequence[str] = MEASURES,
    status_col: str = "status",
    value_col: str = "total",
) -> DataFrame:
    """Wide to long: one (status, value) row per measure, nulls kept."""
    return df.unpivot(list(ids), list(measures), status_col, value_col)


def unpivot_header(
    df: DataFrame,
    measures: Sequence[str] = MEASURES,
    status_col: str = "status",
    value_col: str = "total",
) -> DataFrame:
    """Unpivot with no key columns: every measure name becomes a row value."""
    return df.unpivot([], list(measures), status_col, value_col)


def status_id(status: Column) -> Column:
    """Status id (1..11 in name order) of a status-name column, by a constant map."""
    pairs: list[Column] = []
    for name, ident in STATUS_IDS.items():
        pairs += [F.lit(name), F.lit(ident).cast("bigint")]
    return F.element_at(F.create_map(*pairs), status)


def sort_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending sort on the keys, nulls last (a range-partitioned global sort)."""
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])


def first_row(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """The first row; ordered by the keys when given, else any row."""
    if keys:
        df = sort_rows(df, keys)
    return df.limit(1)
