"""Robust anomaly scoring of line-month OTP.

Each line is scored against its own history with the modified z-score
0.6745 (x - median) / MAD.  The exact variant computes both medians as window
aggregates partitioned by line (a line's history is one row per month, so a
partition holds at most the number of months).  The approximate variant uses
``percentile_approx`` sketches, which aggregate partially on the map side and
suit very long series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metroframe.functions import exprs as X
from metroframe.operators.ranking import with_position

Z_SCALE = 0.6745


def _score(df: DataFrame, median: str, mad: str) -> DataFrame:
    z = F.when(F.col(mad) == 0, F.lit(0.0)).otherwise(
        F.lit(Z_SCALE) * (F.col("otp_pct") - F.col(median)) / F.col(mad))
    return (df.withColumn("z", z)
            .withColumn("abs_dev", F.abs(F.col("otp_pct") - F.col(median)))
            .withColumn("direction", F.when(F.col("z") < 0, "worse than usual").otherwise("better than usual")))


def robust_z(mart: DataFrame, value: str = "otp_pct") -> DataFrame:
    """Exact median/MAD robust z-score per line."""
    line = Window.partitionBy("line_name")
    df = (mart.select("line_name", "period", "division", X.month_label("period").alias("month"),
                      F.col(value).alias("otp_pct"))
          .withColumn("median_otp", F.median("otp_pct").over(line)))
    df = df.withColumn("_mad", F.median(F.abs(F.col("otp_pct") - F.col("median_otp"))).over(line))
    return _score(df, "median_otp", "_mad").select(
        "line_name", "period", "division", "month", "otp_pct", "median_otp", "z", "abs_dev", "direction")


def robust_z_approx(mart: DataFrame, accuracy: int = 10_000, value: str = "otp_pct") -> DataFrame:
    """Robust z-score with sketch medians: rank error at most n / accuracy per line."""
    rows = mart.select("line_name", "period", "division", X.month_label("period").alias("month"),
                       F.col(value).alias("otp_pct"))
    med = rows.groupBy("line_name").agg(F.percentile_approx("otp_pct", 0.5, accuracy).alias("median_otp"))
    with_med = rows.join(med, rows.line_name.eqNullSafe(med.line_name)).drop(med.line_name)
    mad = (with_med.groupBy("line_name")
           .agg(F.percentile_approx(F.abs(F.col("otp_pct") - F.col("median_otp")), 0.5, accuracy).alias("_mad")))
    scored = with_med.join(mad, with_med.line_name.eqNullSafe(mad.line_name)).drop(mad.line_name)
    return _score(scored, "median_otp", "_mad").select(
        "line_name", "period", "division", "month", "otp_pct", "median_otp", "z", "abs_dev", "direction")


def beyond(scored: DataFrame, z_threshold: float = 3.5, min_dev: float = 8.0) -> DataFrame:
    """Line-months that lie far from the line's norm, by score and in points."""
    return scored.where((F.abs("z") >= z_threshold) & (F.col("abs_dev") >= min_dev))


def causes(scored: DataFrame, delay_causes: DataFrame) -> DataFrame:
    """Delay causes of each unusually bad line-month, by their excess over the line's own median."""
    bad = beyond(scored).where("z < 0").select("line_name", "period").distinct()
    typical = delay_causes.groupBy("line_name", "reporting_category").agg(F.median("delays").alias("typical_delays"))
    month = Window.partitionBy("line_name", "period").orderBy(F.desc("excess_delays"), "reporting_category")
    return (delay_causes.select("line_name", "period", "reporting_category", "delays")
            .join(bad, ["line_name", "period"]).join(typical, ["line_name", "reporting_category"])
            .withColumn("excess_delays", F.col("delays") - F.col("typical_delays"))
            .select("line_name", "period", "reporting_category", "delays", "typical_delays", "excess_delays",
                    F.row_number().over(month).alias("cause_rank")))


def flag(scored: DataFrame, events: DataFrame, z_threshold: float = 3.5, min_dev: float = 8.0) -> DataFrame:
    """Flagged line-months, worst first, each with the service event of its month.

    Events match on the exact month label; unmatched rows carry a null event.
    """
    flagged = beyond(scored, z_threshold, min_dev)
    ev = events.select(F.col("month").alias("_ev_month"), F.col("description").alias("event"))
    joined = flagged.join(ev, flagged.month == ev._ev_month, "left").drop("_ev_month")
    order = [F.col(c).asc_nulls_first() for c in ("z", "line_name", "period", "division")]
    return with_position(joined, "anomaly_rank", order).select(
        "anomaly_rank", "line_name", "period", "division", "month", "otp_pct", "z", "abs_dev", "direction", "event")


def summary(scored: DataFrame, flagged: DataFrame, z_threshold: float = 3.5) -> DataFrame:
    counts = flagged.agg(F.count(F.lit(1)).alias("n_flagged"),
                         F.count("event").alias("n_matched_to_events"))
    total = scored.agg(F.count(F.lit(1))).scalar()
    return counts.select(F.lit(float(z_threshold)).alias("z_threshold"), "n_flagged",
                         total.alias("n_line_months"), "n_matched_to_events")
