"""Lasting shifts in the level of a series, as opposed to single bad months.

A series is cut into stretches so that the squared distances from each stretch's mean, plus a
price for every cut, are smallest.  The search is exact.  A line has one value a month, so a
series is short however large the network is, and lines are searched side by side.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A cut must lower the squared distances by more than this (in percent points squared).
PRICE = 300.0
SHORTEST = 12


def cuts(x: np.ndarray, price: float = PRICE, shortest: int = SHORTEST) -> list[int]:
    """Where new stretches begin, each at least ``shortest`` values long."""
    n = len(x)
    x = x - x.mean() if n else x
    sums, squares = np.concatenate([[0], np.cumsum(x)]), np.concatenate([[0], np.cumsum(x * x)])
    best, came_from = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = -price
    for end in range(shortest, n + 1):
        starts = np.arange(0, end - shortest + 1)
        inside = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        cost = best[starts] + inside + price
        came_from[end] = int(cost.argmin())
        best[end] = cost[came_from[end]]
    found, end = [], n
    while n >= shortest and came_from[end]:
        end = int(came_from[end])
        found.append(end)
    return found[::-1]


def level_shifts(series: DataFrame, price: float = PRICE, shortest: int = SHORTEST) -> DataFrame:
    """One row per shift of a series (line_name, period, x): line_name, shift_period, level_before, level_after."""

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("period")
        x = rows.x.to_numpy()
        bounds = [0, *cuts(x, price, shortest), len(x)]
        means = [x[a:b].mean() for a, b in zip(bounds, bounds[1:])]
        return pd.DataFrame({"line_name": rows.line_name.iloc[0], "shift_period": rows.period.iloc[bounds[1:-1]].to_numpy(),
                             "level_before": means[:-1], "level_after": means[1:]})

    return series.select("line_name", "period", "x").groupBy("line_name").applyInPandas(
        search, "line_name string, shift_period date, level_before double, level_after double")


def otp_level_shifts(stg_otp: DataFrame) -> DataFrame:
    """Shifts of each line's weekday on-time percent; values outside 0 to 100 are left out."""
    x = F.col("otp_fraction") * 100
    return level_shifts(stg_otp.where("day_type = 1 and line_name is not null and period is not null")
                        .select("line_name", "period", x.alias("x")).where("x between 0 and 100"))
