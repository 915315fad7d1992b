"""Figures as they were known at a point in time, from tables that keep every load.

A month's figure arrives after the month and may be revised later.  Training a forecast on
the revised figures would let it look ahead, so these joins see only what was loaded before
a given month began.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metroframe import spec
from metroframe.functions import exprs as X
from metroframe.operators.marts import fleet_division

_START = "_start"


def known_months(rows: DataFrame, asked: DataFrame, entity: str) -> DataFrame:
    """The latest month before each asked month (``as_of``) that had a figure when that month began.

    An as-of join by one sort: loads and questions of an entity are put in order of time, and
    each question sees the greatest month so far.  A month counts from its load on, but not
    before it has begun itself.
    """
    begins = lambda c: F.col(c).cast("timestamp")
    loads = rows.groupBy(entity, F.greatest(spec.LOADED_AT, begins("month")).alias(_START)).agg(F.max("month").alias("month"))
    both = loads.withColumn("as_of", F.lit(None).cast("date")).unionByName(
        asked.select(entity, begins("as_of").alias(_START), F.lit(None).cast("date").alias("month"), "as_of"))
    # Questions come before loads of the same moment, which were not known yet.
    so_far = Window.partitionBy(entity).orderBy(_START, F.col("as_of").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    return (both.withColumn("known_month", F.max("month").over(so_far))
            .where("as_of is not null and known_month is not null").select(entity, "as_of", "known_month"))


def known_figures(rows: DataFrame, asked: DataFrame, entity: str, key: Sequence[str], values: Sequence[str],
                  figure: Callable[[str], Column]) -> DataFrame:
    """The figure of each asked month's latest known month: entity, as_of, known_month and ``values``.

    Of each natural key the row loaded last before the asked month counts, on a tie the one with the
    greatest ``values``; ``figure`` combines the keys of a month.
    """
    month = known_months(rows, asked, entity)
    loaded = (month.join(rows.withColumnRenamed("month", "known_month"), [entity, "known_month"])
              .where(F.col(spec.LOADED_AT) < F.col("as_of").cast("timestamp")))
    rest = [k for k in key if k not in (entity, "month")]
    latest = loaded.groupBy(entity, "as_of", "known_month", *rest).agg(F.max(F.struct(spec.LOADED_AT, *values)).alias("_row"))
    return latest.groupBy(entity, "as_of", "known_month").agg(*(figure(f"_row.{v}").alias(v) for v in values))


def _measured(raw: DataFrame, metric: str, *needed: str) -> DataFrame:
    return raw.dropna(subset=["month", *needed]).where(~X.missing(metric))


def panel_as_known(otp: DataFrame, wait: DataFrame, journey: DataFrame, fleet: DataFrame) -> DataFrame:
    """Each line and month with its on-time performance and the drivers known when the month began.

    Takes the raw tables of terminal_otp, wait_assessment, customer_journey and mdbf.
    """
    metric = "terminal_on_time_performance"
    weekday = F.col("day_type") == spec.WEEKDAY
    otp = _measured(otp.where(weekday), metric, "line")
    actual = otp.groupBy("line", F.col("month").alias("as_of")).agg(F.max(F.struct(spec.LOADED_AT, metric))[metric].alias("actual_otp"))
    asked = actual.select("line", "as_of")
    key = lambda feed: spec.DATASETS[feed].key
    known_otp = known_figures(otp, asked, "line", key("terminal_otp"), [metric, "division"], F.max)
    known_wait = known_figures(_measured(wait.where(weekday), "wait_assessment", "line"), asked, "line", key("wait_assessment"),
                               ["wait_assessment"], F.avg)
    riders = known_figures(_measured(journey, "num_passengers", "line"), asked, "line", key("customer_journey"), ["num_passengers"], F.sum)
    fleets = _measured(fleet, "mdbf").withColumn("division", fleet_division())
    known_fleet = known_figures(fleets, known_otp.select("division", "as_of").dropna().distinct(), "division", key("mdbf"), ["mdbf"], F.avg)
    return (actual.join(known_otp, ["line", "as_of"], "left")
            .join(known_wait.drop("known_month"), ["line", "as_of"], "left")
            .join(riders.drop("known_month"), ["line", "as_of"], "left")
            .join(known_fleet.drop("known_month"), ["division", "as_of"], "left")
            .select(F.col("line").alias("line_name"), F.col("as_of").alias("period"), "actual_otp", "known_month", F.col(metric).alias("known_otp"),
                    F.col("wait_assessment").alias("known_wait_assessment"), F.col("num_passengers").alias("known_passengers"),
                    F.col("mdbf").alias("known_fleet_mdbf")))
