"""The monthly on-time feed from single trips, for cities that publish those."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroframe import spec
from metroframe.operators import marts as M
from metroframe.operators.staging import stage_terminal_otp
from metroframe.sources.tables import TableStore

FEED = "terminal_otp"


def monthly_feed(trips: DataFrame) -> DataFrame:
    """Trips (line_name, day, on_time) counted per line, month and day type, in the feed's columns."""
    whole = trips.dropna(subset=["line_name", "day", "on_time"])
    day_type = F.when(F.weekday("day") < 5, spec.WEEKDAY).otherwise(spec.WEEKEND)
    counted = whole.groupBy(F.col("line_name").alias("line"), F.trunc("day", "month").alias("month"), day_type.alias("day_type")).agg(
        F.count("*").alias("num_sched_trips"), F.count_if("on_time").alias("num_on_time_trips")).withColumns(
        {"division": F.lit(None), "terminal_on_time_performance": F.col("num_on_time_trips") / F.col("num_sched_trips")})
    return counted.select(*(F.col(c).cast(t).alias(c) for c, t in spec.DATASETS[FEED].columns))


def city_trends(trips: DataFrame, store: TableStore, load_time: dt.datetime) -> DataFrame:
    """Writes the city's monthly feed to ``store`` and returns its punctuality trends, without journey times."""
    store.replace(monthly_feed(trips).withColumn(spec.LOADED_AT, F.lit(load_time)), FEED)
    no_journeys = store.spark.createDataFrame([], "line_name string, period date, time_period string, cjt_pct double")
    return M.time_trends(stage_terminal_otp(store.read(FEED)), no_journeys).drop("peak_cjt_pct", "offpeak_cjt_pct")
