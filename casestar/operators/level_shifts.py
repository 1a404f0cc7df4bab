"""Weeks in which a district's usual count per report moved to a lasting new level.

Spark reduces the reports to one median per district and week; the weeks of one
district, a few hundred at most, are then cut into stretches by dynamic
programming in one task per group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casestar.operators.cleaning import latest_per_unit_day

LEAST_WEEKS = 4
# Costs that differ by less than this share count as equal.
EQUAL = 1e-9

STRETCHES = "district_id string, first_week date, last_week date, weeks long, level double"


def stretch_costs(doubled: np.ndarray) -> np.ndarray:
    """Squared differences from the mean for every stretch [i, j), from twice the values as whole numbers.

    Whole numbers make the cost of a constant stretch exactly zero.  Too short stretches cost infinity.
    """
    sums = np.concatenate([[0], np.cumsum(doubled)])
    squares = np.concatenate([[0], np.cumsum(doubled**2)])
    length = np.arange(len(sums)) - np.arange(len(sums))[:, None]
    spread = length * (squares - squares[:, None]) - (sums - sums[:, None]) ** 2
    return np.where(length >= LEAST_WEEKS, spread / np.maximum(4 * length, 1), np.inf)


def cut_series(values: np.ndarray) -> list[int]:
    """Where the cheapest stretches of a series begin.

    Each stretch costs its squared differences from its mean and a penalty that
    grows with the usual change from week to week.  Of equally cheap cuts, the
    fewest win, then the earliest.
    """
    n = len(values)
    if n < 2 * LEAST_WEEKS:
        return [0]
    doubled = np.rint(2 * values).astype(np.int64)
    cost = stretch_costs(doubled) + 3 * (np.diff(values) ** 2).mean() / 2 * np.log(n)
    # rest[k][i]: the least cost of the weeks from i in k stretches.
    rest = [np.where(np.arange(n + 1) == n, 0.0, np.inf)]
    for _ in range(n // LEAST_WEEKS):
        rest.append((cost + rest[-1]).min(axis=1))
    limit = min(r[0] for r in rest[1:]) * (1 + EQUAL)
    count = next(k for k in range(1, len(rest)) if rest[k][0] <= limit)
    starts, spent = [0], 0.0
    for left in range(count - 1, 0, -1):
        total = spent + cost[starts[-1]] + rest[left]
        cut = int(np.flatnonzero(total <= max(limit, total.min()))[0])
        spent += cost[starts[-1], cut]
        starts.append(cut)
    return starts


def _stretches(key: tuple, weeks: pd.DataFrame) -> pd.DataFrame:
    weeks = weeks.sort_values("week")
    level, week = weeks["level"].to_numpy(), weeks["week"].to_numpy()
    starts = cut_series(level)
    ends = [*starts[1:], len(level)]
    rows = [(key[0], week[a], week[b - 1], b - a, level[a:b].mean()) for a, b in zip(starts, ends)]
    return pd.DataFrame(rows, columns=["district_id", "first_week", "last_week", "weeks", "level"])


def district_level_shifts(cases: DataFrame, measure: str = "suspect_diisolasi") -> DataFrame:
    """Stretches of weeks with a steady median of ``measure`` per report, for each district."""
    reports = latest_per_unit_day(cases).dropna(subset=["kode_kab", measure])
    week = F.trunc("report_date", "week").alias("week")
    weekly = reports.groupBy(F.col("kode_kab").alias("district_id"), week).agg(F.median(measure).alias("level"))
    return weekly.groupBy("district_id").applyInPandas(_stretches, STRETCHES)
