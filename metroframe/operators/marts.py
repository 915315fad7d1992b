"""Marts: analytical tables built from the staged feeds.

Each mart is a pure function of staging DataFrames.  Aggregations run with
map-side partial aggregation, so hot keys are combined before any shuffle, and
windows are partitioned by line or month, never over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metroframe import spec
from metroframe.functions import exprs as X


def _period_parts():
    return [F.year("period").alias("period_year"), F.month("period").alias("period_month")]


def delay_analysis(stg_delays: DataFrame) -> DataFrame:
    """Delays per line and month with rolling mean, previous month, change and rank."""
    totals = stg_delays.groupBy("line_name", "period").agg(F.sum("delays").alias("total_delays"))
    by_line = Window.partitionBy("line_name").orderBy(F.col("period").asc_nulls_first())
    by_month = Window.partitionBy("period").orderBy(F.col("total_delays").desc())
    prev = F.lag("total_delays").over(by_line)
    rolling = F.avg("total_delays").over(by_line.rowsBetween(-2, 0))
    return (
        totals
        .withColumn("rolling_3mo_avg_delays", X.round_half_up(rolling, 1))
        .withColumn("prev_month_delays", prev)
        .withColumn("delay_severity_rank", F.rank().over(by_month))
        .select(
            "line_name", "period", *_period_parts(), "total_delays", "rolling_3mo_avg_delays",
            "prev_month_delays",
            F.when(F.col("prev_month_delays").isNull() | (F.col("prev_month_delays") == 0), None)
            .otherwise(X.round_half_up(
                (F.col("total_delays") - F.col("prev_month_delays")) * 100 / F.col("prev_month_delays"), 1))
            .alias("mom_pct_change"),
            "delay_severity_rank",
        )
    )


def delay_causes(stg_delays: DataFrame) -> DataFrame:
    """Delays per line, month and cause with shares of the line-month and system-month.

    After the base aggregate the small line-month-cause table is shuffled once
    by month; the three partition totals (line-month, month-cause, month) all
    reuse that partitioning.  Totals are taken before null months and null
    categories are removed, so those delays still count in the denominators.
    """
    base = (stg_delays.groupBy("line_name", "period", "reporting_category")
            .agg(F.sum("delays").alias("delays"))
            .repartition("period"))
    line_month = F.sum("delays").over(Window.partitionBy("period", "line_name"))
    month_cat = F.sum("delays").over(Window.partitionBy("period", "reporting_category"))
    month = F.sum("delays").over(Window.partitionBy("period"))
    return (
        base
        .withColumn("_line_month", line_month)
        .withColumn("_month_cat", month_cat)
        .withColumn("_month", month)
        .where(F.col("period").isNotNull() & F.col("reporting_category").isNotNull())
        .select(
            "line_name", "period", *_period_parts(), "reporting_category", "delays",
            X.round_half_up(X.safe_ratio(F.col("delays") * 100, "_line_month"), 1).alias("pct_of_line_month"),
            X.round_half_up(X.safe_ratio(F.col("_month_cat") * 100, "_month"), 1).alias("pct_of_system_month"),
        )
    )


def fleet_division(division_col: str = "division"):
    """Fleet feed division 'A' is the A division; anything else, null included, is B."""
    return F.when(F.col(division_col) == "A", "A DIVISION").otherwise("B DIVISION")


def line_reliability(stg_otp: DataFrame, stg_wait: DataFrame, stg_journey: DataFrame,
                     stg_mdbf: DataFrame, weights=spec.HEALTH_WEIGHTS,
                     reliable: float = spec.RELIABLE_FLOOR, at_risk: float = spec.AT_RISK_FLOOR) -> DataFrame:
    """Composite line health per line, month and division.

    Means of the staged percents are exact decimal means so that half-up
    rounding of ties does not depend on binary summation.  The three line-level
    aggregates are hash partitioned on (line_name, period) and joined without a
    further shuffle; the fleet aggregate (divisions x months) is small and is
    joined by division and month.
    """
    otp = (stg_otp.where(F.col("day_type") == spec.WEEKDAY)
           .groupBy("line_name", "period", "division")
           .agg(F.avg(F.col("otp_pct").cast("decimal(24,2)")).alias("o")))
    wait = (stg_wait.where(F.col("day_type") == spec.WEEKDAY)
            .groupBy("line_name", "period")
            .agg(F.avg(F.col("wait_assessment_pct").cast("decimal(24,2)")).alias("w")))
    journey = (stg_journey.groupBy("line_name", "period")
               .agg(F.avg(F.col("cjt_pct").cast("decimal(24,2)")).alias("j"),
                    F.sum("num_passengers").alias("total_passengers")))
    fleet = (stg_mdbf.groupBy(fleet_division().alias("fleet_division"), F.col("period").alias("fleet_period"))
             .agg(F.avg("mdbf").alias("f")))
    wo, ww, wj = (F.lit(w).cast("decimal(4,3)") for w in weights)
    o, w, j = F.col("o"), F.col("w"), F.col("j")
    health = wo * o + ww * F.coalesce(w, o) + wj * F.coalesce(j, o)
    joined = (otp.join(wait, ["line_name", "period"], "left")
              .join(journey, ["line_name", "period"], "left")
              .join(fleet, (F.col("division") == F.col("fleet_division"))
                    & (F.col("period") == F.col("fleet_period")), "left"))
    return joined.select(
        "line_name", "period", *_period_parts(), "division",
        F.round(o, 2).cast("double").alias("otp_pct"),
        F.round(w, 2).cast("double").alias("wait_assessment_pct"),
        F.round(j, 2).cast("double").alias("cjt_pct"),
        "total_passengers",
        X.round_half_up("f", 0).alias("avg_fleet_mdbf"),
        F.round(health, 2).cast("double").alias("line_health_score"),
        X.reliability_tier(o, reliable, at_risk).alias("reliability_tier"),
    )


def time_trends(stg_otp: DataFrame, stg_journey: DataFrame) -> DataFrame:
    """Weekday, weekend and overall OTP per line-month, rolling OTP, peak/off-peak journey time."""
    pct = F.col("otp_pct").cast("decimal(24,2)")
    otp = stg_otp.groupBy("line_name", "period").agg(
        F.avg(F.when(F.col("day_type") == spec.WEEKDAY, pct)).alias("weekday"),
        F.avg(F.when(F.col("day_type") == spec.WEEKEND, pct)).alias("weekend"),
        F.avg(pct).alias("overall"),
    )
    cjt = F.col("cjt_pct").cast("decimal(24,2)")
    journey = stg_journey.groupBy("line_name", "period").agg(
        F.avg(F.when(F.col("time_period") == "peak", cjt)).alias("peak"),
        F.avg(F.when(F.col("time_period") == "offpeak", cjt)).alias("offpeak"),
    )
    by_line = Window.partitionBy("line_name").orderBy(F.col("period").asc_nulls_first()).rowsBetween(-2, 0)
    return (
        otp.withColumn("rolling", F.avg("overall").over(by_line))
        .join(journey, ["line_name", "period"], "left")
        .select(
            "line_name", "period", *_period_parts(),
            *[F.round(c, 2).cast("double").alias(name) for c, name in [
                ("weekday", "weekday_otp_pct"), ("weekend", "weekend_otp_pct"),
                ("overall", "overall_otp_pct"), ("rolling", "rolling_3mo_otp_pct"),
                ("peak", "peak_cjt_pct"), ("offpeak", "offpeak_cjt_pct")]],
        )
    )


def latest_period(df: DataFrame, column: str = "period"):
    """Greatest value of a month column as an uncorrelated scalar subquery (evaluated once)."""
    return df.agg(F.max(column)).scalar()


def trailing_window(stg_ridership: DataFrame, months: int = 12, latest=None) -> DataFrame:
    """Ridership rows within ``months`` of the latest period, both ends included.

    ``latest`` may be given as a cheaper scalar (see ``Layers``); by default it
    is the greatest staged period.
    """
    latest = latest if latest is not None else latest_period(stg_ridership)
    return stg_ridership.where(F.col("period") >= F.add_months(latest, -months))


def station_performance(stg_stations: DataFrame, stg_otp: DataFrame, stg_ridership: DataFrame,
                        reliable: float = spec.RELIABLE_FLOOR,
                        at_risk: float = spec.AT_RISK_FLOOR, latest_otp=None,
                        latest_ridership=None) -> DataFrame:
    """Per station: latest weekday OTP of its primary route and trailing ridership of its complex.

    ``latest_otp`` / ``latest_ridership`` are the greatest staged periods; when
    not given they are computed from the staged tables.
    """
    latest = latest_otp if latest_otp is not None else latest_period(stg_otp)
    route_otp = (stg_otp.where((F.col("day_type") == spec.WEEKDAY) & (F.col("period") == latest))
                 .select(F.col("line_name").alias("primary_route"), "otp_fraction", "otp_pct"))
    ridership = (trailing_window(stg_ridership, latest=latest_ridership)
                 .groupBy("station_complex_id")
                 .agg(F.avg("ridership").alias("avg_monthly_ridership")))
    joined = (stg_stations
              .join(route_otp, "primary_route", "left")
              .join(ridership, F.col("complex_id").cast("string") == F.col("station_complex_id"), "left"))
    return joined.select(
        "gtfs_stop_id", "stop_name", "borough", "division", "primary_route", "daytime_routes",
        "latitude", "longitude", "ada", "otp_fraction", "otp_pct",
        X.reliability_tier("otp_pct", reliable, at_risk, unknown="unknown").alias("reliability_tier"),
        "avg_monthly_ridership",
    )


def ridership_recovery(stg_ridership: DataFrame, baseline_year: int = 2019, months: int = 12,
                       floors=spec.RECOVERY_FLOORS, latest=None) -> DataFrame:
    """Per station complex: baseline-year mean ridership against the trailing-window mean.

    One scan and one aggregate by complex id computes both means with
    conditional averages (partial aggregation absorbs the catch-all complex
    that holds many rows per month), so no join is needed: a complex (null ids
    are not complexes) is kept when it has rows in both windows and a positive
    baseline.
    """
    latest = latest if latest is not None else latest_period(stg_ridership)
    in_base = F.col("period_year") == baseline_year
    in_recent = F.col("period") >= F.add_months(latest, -months)
    both = (stg_ridership.where((in_base | in_recent) & F.col("station_complex_id").isNotNull())
            .groupBy("station_complex_id")
            .agg(F.avg(F.when(in_base, F.col("ridership"))).alias("b"),
                 F.avg(F.when(in_recent, F.col("ridership"))).alias("r"),
                 F.max(F.when(in_base, F.col("station_complex"))).alias("station_complex"),
                 F.max(F.when(in_base, F.col("borough"))).alias("borough"),
                 F.max(F.when(in_recent, F.col("latitude"))).alias("latitude"),
                 F.max(F.when(in_recent, F.col("longitude"))).alias("longitude")))
    ratio = F.col("r") / F.col("b")
    return (
        both.where(F.col("b").isNotNull() & F.col("r").isNotNull() & (F.col("b") > 0))
        .select(
            "station_complex_id", "station_complex", "borough", "latitude", "longitude",
            X.round_half_up("b", 0).alias("baseline_2019"),
            X.round_half_up("r", 0).alias("recent_ridership"),
            X.round_half_up(F.col("r") * 100 / F.col("b"), 1).alias("recovery_pct"),
            X.recovery_tier(ratio, floors).alias("recovery_tier"),
        )
    )
