"""Next month's delays of each line, learned from all lines.

One linear model for all lines says how far a month will lie above or below the line's level,
the mean of its last twelve rows.  It looks at how far recent, last year's and same-season
delays and the last punctuality did.  All are divided by the level, so busy lines don't
dominate the fit.

A month is predicted by a model of its own that has seen earlier months only.  No model needs
a pass over the rows: the sums of products of one month's features are added up month by
month, and each model is solved from the sums of all months before.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metroframe.functions import stats

FEATURES = ("level", "last", "quarter", "year_ago", "season", "unpunctual", "irregular")
TARGET = "above_level"
#: Share by which coefficients are drawn towards zero, where the prediction is the line's level.
PENALTY = 0.1


def features(delays: DataFrame, reliability: DataFrame) -> DataFrame:
    """The delay mart's rows with features from the line's earlier rows.

    ``level`` is null for a line's first row.  A feature that has no value yet is 0, as if it lay at the level.
    """
    lines = reliability.groupBy("line_name", "period").agg(F.avg("otp_pct").alias("otp"), F.avg("wait_assessment_pct").alias("wait"))
    line = Window.partitionBy("line_name").orderBy("period")
    earlier = lambda n: line.rowsBetween(-n, -1)
    mean = lambda n: F.avg("total_delays").over(earlier(n))
    # How far the last known share lies from its usual value, in delays at the line's level.
    moved = lambda c: (F.avg(c).over(earlier(12)) - F.last(c, ignorenulls=True).over(earlier(12))) / 100 * mean(12)
    # How the same season's three months lay against the time around them.
    season = F.avg("total_delays").over(line.rowsBetween(-13, -11)) / F.nullif(F.avg("total_delays").over(earlier(18)), F.lit(0.0))
    known = (delays.where(F.col("period").isNotNull()).select("line_name", "period", F.col("total_delays").cast("double").alias("total_delays"))
             .join(lines, ["line_name", "period"], "left")
             .select("line_name", "period", "total_delays", mean(12).alias("level"), mean(1).alias("last"), mean(3).alias("quarter"),
                     F.lag("total_delays", 12).over(line).alias("year_ago"), (season * mean(12)).alias("season"),
                     moved("otp").alias("unpunctual"), moved("wait").alias("irregular")))
    level = F.col("level")
    return known.select(
        "line_name", "period", "total_delays", "level",
        *(F.coalesce(F.col(c) - level, level * 0).alias(c) for c in ("last", "quarter", "year_ago", "season")),
        *(F.coalesce(c, level * 0).alias(c) for c in ("unpunctual", "irregular")), (F.col("total_delays") - level).alias(TARGET))


def _scaled(name: str) -> Column:
    return F.col(name) / (F.col("level") + 1)


def models(rows: DataFrame, months: DataFrame) -> DataFrame:
    """One model for each of ``months`` (period): period, usual (mean delays before it) and coefficients.

    The driver sees one row of sums for each month to predict.
    """
    columns = [*FEATURES, TARGET]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    sums = rows.groupBy("period").agg(
        F.sum("total_delays").alias("total"), F.count("*").alias("n"),
        *(F.coalesce(F.sum(_scaled(columns[i]) * _scaled(columns[j])), F.lit(0.0)).alias(f"s{i}_{j}") for i, j in pairs))
    before = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    seen = sums.select("period", *(F.sum(c).over(before).alias(c) for c in sums.columns if c != "period"))
    solved = []
    for row in seen.join(F.broadcast(months), "period").collect():
        gram = np.zeros((len(columns), len(columns)))
        for i, j in pairs:
            gram[i, j] = gram[j, i] = row[f"s{i}_{j}"] or 0.0
        solved.append((row.period, row.total / row.n if row.n else 0.0, stats.ridge(gram, PENALTY).tolist()))
    return rows.sparkSession.createDataFrame(solved, "period date, usual double, coefficients array<double>")


def predict(delays: DataFrame, reliability: DataFrame, months: int = 12) -> DataFrame:
    """Predictions for the latest ``months`` months of the delay mart.

    line_name, period, actual_delays, predicted_delays, and naive_delays: the line's delays twelve rows earlier.
    """
    rows = features(delays, reliability)
    latest = delays.agg(F.add_months(F.max("period"), -months)).scalar()
    tested = rows.where(F.col("period") > latest)
    fitted = F.aggregate(F.zip_with(F.array(*FEATURES), "coefficients", lambda x, c: x * c), F.col("level"), lambda a, b: a + b)
    line = Window.partitionBy("line_name").orderBy("period")
    naive = (delays.where("period is not null")
             .select("line_name", "period", F.lag("total_delays", 12).over(line).cast("double").alias("naive_delays")))
    return (tested.join(F.broadcast(models(rows, tested.select("period").distinct())), "period")
            .join(naive, ["line_name", "period"])
            .select("line_name", "period", F.col("total_delays").alias("actual_delays"),
                    F.greatest(F.coalesce(fitted, "usual"), F.lit(0.0)).alias("predicted_delays"), "naive_delays"))


def accuracy(predictions: DataFrame) -> DataFrame:
    """Mean absolute errors of the model and of the seasonal-naive forecast, over rows that have both."""
    error = lambda c: F.avg(F.abs(F.col("actual_delays") - F.col(c)))
    return predictions.where("naive_delays is not null").agg(
        F.count("*").alias("n_rows"), error("predicted_delays").alias("model_mae"), error("naive_delays").alias("naive_mae"))
