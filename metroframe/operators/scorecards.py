"""Cross-mart scorecards: line-month, borough and passenger-weighted system OTP."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metroframe import spec
from metroframe.functions import exprs as X


def line_month(reliability: DataFrame, delays: DataFrame, causes: DataFrame) -> DataFrame:
    """Reliability row joined with delay totals, severity rank and the largest cause.

    All three inputs are keyed by (line_name, period), so the joins share one
    hash partitioning.  The largest cause is a partial aggregate (minimum of
    a (-delays, category) struct), ties going to the alphabetically first name.
    """
    top = (causes.groupBy("line_name", "period")
           .agg(F.min(F.struct((-F.col("delays")).alias("nd"), F.col("reporting_category").alias("c"),
                               F.col("pct_of_line_month").alias("p"))).alias("_top"))
           .select("line_name", "period", F.col("_top.c").alias("top_cause"),
                   F.col("_top.p").alias("top_cause_pct")))
    return (reliability.select("line_name", "period", "division", "otp_pct", "line_health_score",
                               "reliability_tier")
            .join(delays.select("line_name", "period", "total_delays", "delay_severity_rank"),
                  ["line_name", "period"], "left")
            .join(top, ["line_name", "period"], "left"))


def borough(stations: DataFrame, recovery: DataFrame) -> DataFrame:
    tier = F.col("reliability_tier")
    st = (stations.where(F.col("borough").isNotNull()).groupBy("borough")
          .agg(F.count(F.lit(1)).alias("stations"),
               *[F.count_if(tier == t).alias(f"n_{t}") for t in spec.STATION_TIERS]))
    rec = (recovery.where(F.col("borough").isNotNull()).groupBy("borough")
           .agg(F.count(F.lit(1)).alias("complexes"),
                F.try_divide(F.sum("recent_ridership") * 100, F.sum("baseline_2019")).alias("recovery_pct")))
    counts = ["stations"] + [f"n_{t}" for t in spec.STATION_TIERS] + ["complexes"]
    return (st.join(rec, "borough", "full")
            .select("borough", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
                    "recovery_pct"))


def weighted_otp(reliability: DataFrame) -> DataFrame:
    """Per month: rows, plain mean OTP and passenger-weighted OTP."""
    both = (F.col("otp_pct").isNotNull() & F.col("total_passengers").isNotNull()
            & (F.col("total_passengers") > 0))
    return (reliability.where(F.col("period").isNotNull()).groupBy("period")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.avg("otp_pct").alias("mean_otp_pct"),
                 F.try_divide(F.sum(F.when(both, F.col("otp_pct") * F.col("total_passengers"))),
                              F.sum(F.when(both, F.col("total_passengers")))).alias("weighted_otp_pct")))


def station_routes_otp(stations: DataFrame, stg_otp: DataFrame, latest) -> DataFrame:
    """Per station: latest weekday OTP over every daytime route it serves, not only the first.

    Routes are exploded from the space-separated list (empty tokens dropped,
    repeats counted once) and joined to the one weekday row per line at the
    latest month; the per-route rows are aggregated back per station.
    """
    routes = (stations.select("gtfs_stop_id", F.explode(F.array_distinct(
        F.filter(F.split(F.coalesce("daytime_routes", F.lit("")), " "), lambda r: r != ""))).alias("route")))
    otp = (stg_otp.where((F.col("day_type") == spec.WEEKDAY) & (F.col("period") == latest))
           .select(F.col("line_name").alias("route"), "otp_pct"))
    per_route = routes.join(otp, "route", "left")
    worst = F.min(F.when(F.col("otp_pct").isNotNull(), F.struct("otp_pct", "route")))
    agg = per_route.groupBy("gtfs_stop_id").agg(
        F.count(F.lit(1)).alias("n_routes"),
        F.count("otp_pct").alias("n_routes_reporting"),
        F.avg("otp_pct").alias("mean_route_otp_pct"),
        worst.alias("_w"))
    return (stations.select("gtfs_stop_id", "stop_name", "borough", "daytime_routes")
            .join(agg, "gtfs_stop_id", "left")
            .select("gtfs_stop_id", "stop_name", "borough", "daytime_routes",
                    F.coalesce("n_routes", F.lit(0)).cast("bigint").alias("n_routes"),
                    F.coalesce("n_routes_reporting", F.lit(0)).cast("bigint").alias("n_routes_reporting"),
                    "mean_route_otp_pct",
                    F.col("_w.route").alias("worst_route"), F.col("_w.otp_pct").alias("worst_route_otp_pct")))


def cause_trend(causes: DataFrame, latest, months: int = 12) -> DataFrame:
    """Per line and cause: delays in the trailing window against the window before it.

    Trailing = the ``months`` months ending at the latest month; prior = the
    ``months`` months before those.  change_pct is null when the prior total is 0.
    """
    start = F.add_months(latest, -(months - 1))
    prior_start = F.add_months(latest, -(2 * months - 1))
    p = F.col("period")
    recent = (p >= start) & (p <= latest)
    prior = (p >= prior_start) & (p < start)
    out = (causes.where(prior | recent)
           .groupBy("line_name", "reporting_category")
           .agg(F.sum(F.when(recent, F.col("delays")).otherwise(0.0)).alias("recent_delays"),
                F.sum(F.when(prior, F.col("delays")).otherwise(0.0)).alias("prior_delays")))
    return out.withColumn("change_pct", F.try_divide((F.col("recent_delays") - F.col("prior_delays")) * 100,
                                                     F.when(F.col("prior_delays") != 0, F.col("prior_delays"))))


def rider_time_lost(stg_journey: DataFrame) -> DataFrame:
    """Hours that passengers lost to waiting and slow trains, per line and month, with the line's share of the month."""
    measures = ("num_passengers", "additional_platform_time", "additional_train_time")
    riders, platform, train = map(F.col, measures)
    known = stg_journey.where(~(X.missing(riders) | X.missing(platform) | X.missing(train)))
    lines = known.groupBy("line_name", "period").agg(
        F.sum(riders).alias("passengers"), (F.sum(riders * (platform + train)) / 60).alias("lost_hours"))
    month = F.sum("lost_hours").over(Window.partitionBy("period"))
    return lines.select("line_name", "period", "passengers", "lost_hours",
                        F.try_divide(F.col("lost_hours") * 60, F.col("passengers")).alias("minutes_per_passenger"),
                        F.try_divide(F.col("lost_hours"), month).alias("share_of_month"))
