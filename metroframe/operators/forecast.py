"""Forecast study: seasonal-naive and Holt-Winters backtests of line OTP.

Each line's series is its mart rows since the regime start, ordered by period;
positions count, gaps are not filled.  Lines with fewer than 33 points (12 for
the season, 9 backtest steps, 12 for the naive lag) are left out.

The seasonal-naive backtest is plain window arithmetic.  Holt-Winters needs an
iterative fit, so it runs as a grouped pandas job with one group per line (a
line's series has one row per month, so a group stays small whatever the raw
volume); the nine rolling-origin fits run inside the group.  The fit is a
vectorised grid search of the three smoothing weights with least-squares
initial states.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

REGIME_START = "2021-07-01"
BACKTEST_STEPS = 9
SEASON = 12
MIN_POINTS = SEASON + BACKTEST_STEPS + SEASON
HORIZON = 6


def series(mart: DataFrame, regime_start: str = REGIME_START) -> DataFrame:
    """Positioned series per line: line_name, period, pos, n, x."""
    rows = (mart.where(F.col("period") >= F.lit(regime_start).cast("date"))
            .select("line_name", "period", "division", F.col("otp_pct").alias("x")))
    line = Window.partitionBy("line_name")
    order = line.orderBy("period", F.col("division").asc_nulls_first(), "x")
    return (rows.withColumn("pos", F.row_number().over(order))
            .withColumn("n", F.count(F.lit(1)).over(line))
            .select("line_name", "period", "pos", "n", "x"))


def eligible(series_df: DataFrame, min_points: int = MIN_POINTS) -> DataFrame:
    return series_df.where(F.col("n") >= min_points)


def naive_backtest(series_df: DataFrame, steps: int = BACKTEST_STEPS, season: int = SEASON,
                   min_points: int = MIN_POINTS) -> DataFrame:
    """Same-position-last-season forecast errors over each line's last ``steps`` points."""
    s = eligible(series_df, min_points)
    lagged = s.withColumn("f", F.lag("x", season).over(Window.partitionBy("line_name").orderBy("pos")))
    tail = lagged.where(F.col("pos") > F.col("n") - steps)
    err = F.col("x") - F.col("f")
    return (tail.groupBy("line_name")
            .agg(F.max("n").cast("bigint").alias("n_points"),
                 F.avg(F.abs(err)).alias("naive_mae"),
                 F.sqrt(F.avg(err * err)).alias("naive_rmse")))


# Holt-Winters ----------------------------------------------------------------

def _errors(series: np.ndarray, alpha: np.ndarray, beta: np.ndarray, gamma: np.ndarray, season: int) -> np.ndarray:
    """One-step errors (S, P, T) of S series under P weight triples, from an initial state of zeros."""
    count, n = series.shape
    level, trend = np.zeros((2, count, len(alpha)))
    seas, errors = np.zeros((season, count, len(alpha))), np.empty((n, count, len(alpha)))
    pull, turn = alpha * beta, gamma * (1 - alpha)
    for t in range(n):
        i = t % season
        level += trend
        error = np.subtract(series[:, t, None], level + seas[i], out=errors[t])
        level += alpha * error
        trend += pull * error
        seas[i] += turn * error
    return errors.transpose(1, 2, 0)


def _profile_fit(y: np.ndarray, ends: np.ndarray, alpha, beta, gamma, season: int):
    """SSE over the first ``ends`` values with the least-squares initial state for each weight triple, and that state.

    The smoothing is linear.  So the errors from an initial state x0 = (level, trend, s_0 .. s_{m-1})
    are those of the series less x0 times those of what each part of x0 alone would predict: ones,
    1, 2, 3 .. and, for a seasonal, a one in each season.  The seasonals' errors are the same but for
    their start, so four series are enough.

    Moving the level up and all seasonals down by the same amount changes no prediction.  The
    term for that direction makes the normal equations solvable and picks the state nearest to zero.
    """
    at = np.arange(len(y))
    r, of_level, of_trend, of_season = _errors(np.stack([y, np.ones(len(y)), at + 1.0, at % season == 0]), alpha, beta, gamma, season)
    parts = np.zeros((len(alpha), season + 2, len(y)))
    parts[:, 0], parts[:, 1] = of_level, of_trend
    for i in range(season):
        parts[:, 2 + i, i:] = of_season[:, :len(y) - i]
    counts = at < ends[:, None]
    r = r * counts
    parts *= counts[:, None]
    squares = parts @ parts.transpose(0, 2, 1)
    shift = np.array([1.0, 0.0] + [-1.0] * season) / np.sqrt(season + 1)
    squares += squares.trace(axis1=1, axis2=2)[:, None, None] * np.outer(shift, shift)
    x0 = np.linalg.solve(squares, parts @ r[..., None])[..., 0]
    resid = r - (x0[:, None] @ parts)[:, 0]
    return (resid * resid).sum(axis=1), x0


def _final_state(y: np.ndarray, x0: np.ndarray, alpha: float, beta: float, gamma: float, season: int) -> tuple[float, float, np.ndarray]:
    """Level, trend and seasonals after the series, from the initial state."""
    level, trend, *seas = x0.tolist()
    for t, value in enumerate(y.tolist()):
        error = value - (level + trend + seas[t % season])
        level, trend = level + trend + alpha * error, trend + alpha * beta * error
        seas[t % season] += gamma * (1 - alpha) * error
    return level, trend, np.array(seas)


def _heuristic_sse(y: np.ndarray, ends: np.ndarray, alpha, beta, gamma, season: int) -> np.ndarray:
    """One-step-ahead SSE over the first ``ends`` values for each weight triple from a simple initial state.

    Level = mean of the first season, trend = change of the seasonal means per
    step, seasonals = first season minus its mean.
    """
    m = season
    level0 = y[:m].mean()
    p = alpha.shape[0]
    level = np.full(p, level0)
    trend = np.full(p, (y[m:2 * m].mean() - level0) / m)
    seas = np.tile((y[:m] - level0)[:, None], p)
    pull, turn = alpha * beta, gamma * (1 - alpha)
    sse = np.zeros(p)
    for t in range(len(y)):
        i = t % m
        level += trend
        error = y[t] - level
        error -= seas[i]
        sse += error * error * (t < ends)
        level += alpha * error
        trend += pull * error
        seas[i] += turn * error
    return sse


_AROUND = np.stack(np.meshgrid(*[[-1, 0, 1]] * 3, indexing="ij"), -1).reshape(-1, 3)
_GRID = np.stack(np.meshgrid(*[np.linspace(0, 1, 9)] * 3, indexing="ij"), -1).reshape(-1, 3)


def _each(error, y: np.ndarray, ends: np.ndarray, weights: np.ndarray, season: int) -> np.ndarray:
    """The errors of several weight triples (fits, triples, 3) for each fit, from one run over the series."""
    fits, triples, _ = weights.shape
    return error(y, np.repeat(ends, triples), *weights.reshape(-1, 3).T, season).reshape(fits, triples)


def _profile_sse(*fit) -> np.ndarray:
    return _profile_fit(*fit)[0]


def _descend(y: np.ndarray, ends: np.ndarray, weights: np.ndarray, season: int, steps: int = 12) -> np.ndarray:
    """Moves each fit to the best of the neighbouring weights, each with its least-squares initial state.

    The distance to the neighbours is halved when none of them is better.
    """
    distance, fits = np.full(len(ends), 0.15), np.arange(len(ends))
    for _ in range(steps):
        near = np.clip(weights[:, None] + distance[:, None, None] * _AROUND, 1e-4, 1 - 1e-4)
        near[..., 2] = np.minimum(near[..., 2], 1 - near[..., 0])
        best = near[fits, _each(_profile_sse, y, ends, near, season).argmin(axis=1)]
        distance[np.isclose(best, weights).all(axis=1)] /= 2
        weights = best
    return weights


def fit_beginnings(y: np.ndarray, ends: np.ndarray, season: int = SEASON,
                   refine: int = 16) -> list[tuple[float, float, float, np.ndarray]]:
    """Fits the smoothing to the first ``n`` values for each n in ``ends``: see ``fit_states``.

    The fits are independent, but their recursions run side by side.
    """
    ends, fits = np.asarray(ends), np.arange(len(ends))
    least, best = np.full(len(ends), np.inf), np.full((len(ends), 3), 0.5)
    width = 0.5
    for _ in range(3):
        low, high = np.maximum(best - width, 0.01)[:, None], np.minimum(best + width, 0.99)[:, None]
        weights = low + (high - low) * _GRID
        sse = np.where(weights[..., 2] <= 1 - weights[..., 0], _each(_heuristic_sse, y, ends, weights, season), np.inf)
        found = np.nanargmin(sse, axis=1)
        better = sse[fits, found] < least
        least = np.where(better, sse[fits, found], least)
        best = np.where(better[:, None], weights[fits, found], best)
        width /= 4
    top = np.argsort(sse, axis=1)[:, :refine]
    candidates = np.concatenate([np.take_along_axis(weights, top[..., None], axis=1), best[:, None]], axis=1)
    start = candidates[fits, np.nanargmin(_each(_profile_sse, y, ends, candidates, season), axis=1)]
    weights = _descend(y, ends, start, season)
    return [(float(sse), *_final_state(y[:n], x0, *chosen.tolist(), season))
            for n, chosen, sse, x0 in zip(ends, weights, *_profile_fit(y, ends, *weights.T, season))]


def _can_fit(y: np.ndarray, season: int) -> bool:
    return len(y) >= 2 * season and bool(np.all(np.isfinite(y)))


def fit_states(y: np.ndarray, season: int = SEASON, refine: int = 16) -> tuple[float, float, float, np.ndarray]:
    """Fit additive-trend, additive-season smoothing: squared error, then final level, trend and seasonals.

    The smoothing weights (alpha, beta in (0, 1), gamma in (0, 1 - alpha)) are
    searched on three rounds of a shrinking grid with a simple initial state.
    The ``refine`` best candidates of the last round then get their
    least-squares initial level, trend and seasonals, and the search goes on from
    the one with the least one-step-ahead SSE.  Raises ValueError when the series
    is too short or not finite.
    """
    y = np.asarray(y, dtype=float)
    if not _can_fit(y, season):
        raise ValueError("series too short or not finite for seasonal smoothing")
    return fit_beginnings(y, np.array([len(y)]), season, refine)[0]


def fit_holt_winters(y: np.ndarray, season: int = SEASON):
    """Fits the smoothing to a series and returns its forecast function."""
    _, level, trend, seas = fit_states(y, season)
    n = len(y)

    def forecast(h: int) -> np.ndarray:
        return np.array([level + k * trend + seas[(n + k - 1) % season] for k in range(1, h + 1)])

    return forecast


BACKTEST_SCHEMA = T.StructType([
    T.StructField("line_name", T.StringType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("truth", T.DoubleType()),
    T.StructField("hw_pred", T.DoubleType()),
    T.StructField("naive_pred", T.DoubleType()),
    T.StructField("fit_ok", T.BooleanType()),
])


def _backtest_line(pdf: pd.DataFrame) -> pd.DataFrame:
    """Rolling-origin one-step forecasts over the last BACKTEST_STEPS points of one line."""
    pdf = pdf.sort_values("pos")
    values = pdf["x"].to_numpy(dtype=float)
    n = len(values)
    ends = [n - step for step in range(1, BACKTEST_STEPS + 1)]
    able = [end for end in ends if _can_fit(values[:end], SEASON)]
    try:
        fits = dict(zip(able, fit_beginnings(values[:max(able)], np.array(able)))) if able else {}
    except np.linalg.LinAlgError:
        fits = {}
    rows = []
    for step, end in enumerate(ends, 1):
        naive = float(values[end - SEASON])
        _, level, trend, seas = fits.get(end, (0.0, np.nan, np.nan, np.zeros(SEASON)))
        pred = float(level + trend + seas[end % SEASON])
        ok = bool(np.isfinite(pred))
        rows.append({"line_name": pdf["line_name"].iloc[0], "step": step, "truth": float(values[end]),
                     "hw_pred": pred if ok else naive, "naive_pred": naive, "fit_ok": ok})
    return pd.DataFrame(rows, columns=[f.name for f in BACKTEST_SCHEMA.fields])


def holt_winters_steps(series_df: DataFrame, min_points: int = MIN_POINTS) -> DataFrame:
    """Rolling-origin one-step forecasts: one row per (line, step).

    One group per line holds the line's positioned series (one row per month),
    and the nine expanding-window fits run inside it.  The series are small but
    the fits are not, so the lines are dealt to all cores: by size alone, adaptive
    execution would put them into a single task.
    """
    tasks = 4 * series_df.sparkSession.sparkContext.defaultParallelism
    s = eligible(series_df, min_points).select("line_name", "pos", "x").repartition(tasks, "line_name")
    return s.groupBy("line_name").applyInPandas(_backtest_line, BACKTEST_SCHEMA)


def holt_winters_backtest(steps_df: DataFrame) -> DataFrame:
    """Per line: MAE and RMSE of smoothing and of seasonal-naive over the backtest steps."""
    hw = F.col("truth") - F.col("hw_pred")
    nv = F.col("truth") - F.col("naive_pred")
    return steps_df.groupBy("line_name").agg(
        F.count(F.lit(1)).alias("n_steps"),
        F.avg(F.abs(hw)).alias("hw_mae"),
        F.sqrt(F.avg(hw * hw)).alias("hw_rmse"),
        F.avg(F.abs(nv)).alias("naive_mae"),
        F.sqrt(F.avg(nv * nv)).alias("naive_rmse"),
        F.count_if(~F.col("fit_ok")).alias("fallbacks"))


def backtest_summary(per_line: DataFrame) -> DataFrame:
    """Macro means across lines, smoothing wins, and the method with the lower mean error as verdict."""
    return per_line.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.avg("hw_mae").alias("hw_mae"), F.avg("hw_rmse").alias("hw_rmse"),
        F.avg("naive_mae").alias("naive_mae"), F.avg("naive_rmse").alias("naive_rmse"),
        F.count_if(F.col("hw_mae") < F.col("naive_mae")).alias("hw_wins"),
    ).withColumn(
        "verdict",
        F.when(F.col("hw_mae") < F.col("naive_mae"), "smoothing").otherwise("seasonal_naive"))


def _ahead(history: pd.DataFrame) -> pd.DataFrame:
    """One row per line: the forecasts of the coming months."""
    values = history.sort_values("pos")["x"].to_numpy(dtype=float)
    return pd.DataFrame({"line_name": history["line_name"].iloc[:1].to_list(),
                         "last": [history["period"].max()], "values": [fit_holt_winters(values)(HORIZON)]})


def forward(series_df: DataFrame, example_line: str = "7", min_points: int = MIN_POINTS) -> DataFrame:
    """Six-month forecast for the example line if eligible, else the first eligible line."""
    s = eligible(series_df, min_points)
    lines = s.select("line_name").distinct()
    preferred = lines.where(F.col("line_name") == example_line)
    chosen = F.coalesce(preferred.select(F.max("line_name")).scalar(),
                        lines.select(F.min("line_name")).scalar())
    return (s.where(F.col("line_name") == chosen)
            .select("line_name", "period", "pos", "x")
            .groupBy("line_name").applyInPandas(_ahead, "line_name string, last date, values array<double>")
            .select("line_name", "last", F.posexplode("values").alias("_k", "_value"))
            .select("line_name", (F.col("_k") + 1).alias("horizon"),
                    F.date_format(F.add_months("last", F.col("_k") + 1), "yyyy-MM").alias("month"),
                    F.round("_value", 1).alias("forecast_otp_pct")))
