"""Staging: clean each raw feed into one current row per natural key.

Every staging step has the same shape: drop rows whose measurement is absent
(null or NaN), keep the latest load per natural key, then rename and derive
columns.  The functions are lazy DataFrame transforms of the raw table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroframe import spec
from metroframe.functions import exprs as X
from metroframe.operators import dedupe


# Raw columns the marts read from each staged feed besides the key and the load time.  Settling
# load-time ties on these alone keeps mart results repeatable and lets the scans skip the rest.
MART_COLUMNS = {
    "terminal_otp": ("terminal_on_time_performance", "division"),
    "customer_journey": ("customer_journey_time", "num_passengers"),
    "trains_delayed": ("delays",),
    "wait_assessment": ("wait_assessment",),
    "mdbf": ("mdbf", "division"),
    "station_ridership": ("ridership", "station_complex", "borough", "latitude", "longitude"),
    "stations": ("gtfs_latitude", "gtfs_longitude", "stop_name", "borough", "division", "daytime_routes",
                 "ada", "complex_id"),
}


def full_order(feed: str, columns: list[str]) -> list[str]:
    """Tiebreak columns that make the whole row repeatable: the mart columns first, then the rest.

    Because the mart columns come first, a staged table built with this order
    and one built with the mart columns alone agree on every column the marts
    read, so marts are the same from either.
    """
    first = list(MART_COLUMNS[feed])
    return first + [c for c in columns if c not in first and c != spec.LOADED_AT]


def keep_latest(df: DataFrame, key: list[str], tiebreak: list[str], rest=None, feed: str | None = None,
                grouped: bool = False) -> DataFrame:
    """Latest load per key; equal load times are settled by ``tiebreak`` then ``rest``.

    ``rest`` defaults to every other column (mart columns first), which makes
    the whole row repeatable; a shorter list makes only those columns
    repeatable and lets Spark prune the others from the scan.
    """
    if rest is None:
        rest = full_order(feed, df.columns)
    rest = [c for c in rest if c not in tiebreak and c not in key]
    return dedupe.keep_latest(df, key, tiebreak=list(tiebreak) + rest, grouped=grouped)


def _period_parts(month: str = "month"):
    return [
        F.col(month).alias("period"),
        F.year(month).alias("period_year"),
        F.month(month).alias("period_month"),
    ]


def stage_terminal_otp(raw: DataFrame, rest=None, grouped: bool = False) -> DataFrame:
    metric = "terminal_on_time_performance"
    df = keep_latest(raw.where(~X.missing(metric)), ["line", "month", "day_type"],
                     tiebreak=[metric], rest=rest, feed="terminal_otp", grouped=grouped)
    return df.select(
        F.col("line").alias("line_name"),
        "division",
        *_period_parts(),
        "day_type",
        X.day_type_label("day_type").alias("day_type_label"),
        "num_on_time_trips",
        "num_sched_trips",
        F.col(metric).alias("otp_fraction"),
        X.pct(metric).alias("otp_pct"),
    )


def stage_customer_journey(raw: DataFrame, rest=None, grouped: bool = False) -> DataFrame:
    metric = "customer_journey_time"
    df = keep_latest(raw.where(~X.missing(metric)), ["line", "month", "period"],
                     tiebreak=[metric], rest=rest, feed="customer_journey", grouped=grouped)
    return df.select(
        F.col("line").alias("line_name"),
        "division",
        *_period_parts(),
        F.col("period").alias("time_period"),
        "num_passengers",
        "additional_platform_time",
        "additional_train_time",
        "total_apt",
        "total_att",
        "over_five_mins",
        "over_five_mins_perc",
        F.col(metric).alias("cjt_fraction"),
        X.pct(metric).alias("cjt_pct"),
    )


def stage_trains_delayed(raw: DataFrame, rest=None, grouped: bool = False) -> DataFrame:
    df = keep_latest(raw.where(F.col("line").isNotNull()),
                     ["line", "month", "day_type", "reporting_category"], tiebreak=["delays"],
                     rest=rest, feed="trains_delayed", grouped=grouped)
    return df.select(
        F.col("line").alias("line_name"),
        "division",
        *_period_parts(),
        "day_type",
        X.day_type_label("day_type").alias("day_type_label"),
        "reporting_category",
        F.coalesce(X.nan_to_null("delays"), F.lit(0.0)).alias("delays"),
    )


def stage_wait_assessment(raw: DataFrame, rest=None, grouped: bool = False) -> DataFrame:
    metric = "wait_assessment"
    df = keep_latest(raw.where(~X.missing(metric)), ["line", "month", "day_type", "period"],
                     tiebreak=[metric], rest=rest, feed="wait_assessment", grouped=grouped)
    return df.select(
        F.col("line").alias("line_name"),
        "division",
        *_period_parts(),
        "day_type",
        X.day_type_label("day_type").alias("day_type_label"),
        F.col("period").alias("time_period"),
        "num_timepoints_passing_wait_assessment",
        "num_sched_timepoints",
        F.col(metric).alias("wait_assessment_fraction"),
        X.pct(metric).alias("wait_assessment_pct"),
    )


def stage_mdbf(raw: DataFrame, rest=None, grouped: bool = False) -> DataFrame:
    df = keep_latest(raw.where(~X.missing("mdbf")), ["car_class", "month"],
                     tiebreak=["mdbf"], rest=rest, feed="mdbf", grouped=grouped)
    return df.select(
        "car_class",
        "division",
        *_period_parts(),
        "total_miles",
        "number_of_failures",
        "number_of_cars",
        "mdbf",
        F.col("_12_month_average_mdbf").alias("mdbf_12mo_avg"),
    )


def stage_station_ridership(raw: DataFrame, rest=None, grouped: bool = False) -> DataFrame:
    df = keep_latest(raw.where(~X.missing("ridership")), ["station_complex_id", "month"],
                     tiebreak=["ridership"], rest=rest, feed="station_ridership", grouped=grouped)
    return df.select(
        "station_complex_id",
        "station_complex",
        "borough",
        *_period_parts(),
        "ridership",
        "transfers",
        "latitude",
        "longitude",
    )


def stage_stations(raw: DataFrame, rest=None, grouped: bool = False) -> DataFrame:
    kept = raw.where(F.col("gtfs_latitude").isNotNull() & F.col("gtfs_longitude").isNotNull())
    df = keep_latest(kept, ["gtfs_stop_id"],
                     tiebreak=["gtfs_latitude", "gtfs_longitude"], rest=rest, feed="stations", grouped=grouped)
    return df.select(
        "gtfs_stop_id",
        "station_id",
        "complex_id",
        "division",
        "stop_name",
        F.col("borough").alias("borough_code"),
        X.borough_name("borough").alias("borough"),
        "daytime_routes",
        X.first_token("daytime_routes").alias("primary_route"),
        "structure",
        F.col("gtfs_latitude").alias("latitude"),
        F.col("gtfs_longitude").alias("longitude"),
        X.int_or_null("ada").alias("ada"),
    )


STAGERS = {
    "terminal_otp": stage_terminal_otp,
    "customer_journey": stage_customer_journey,
    "trains_delayed": stage_trains_delayed,
    "wait_assessment": stage_wait_assessment,
    "mdbf": stage_mdbf,
    "station_ridership": stage_station_ridership,
    "stations": stage_stations,
}
