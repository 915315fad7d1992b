"""Ridership recovery study over the recovery mart.

All figures are ratios of sums of the mart's rounded baseline and trailing
ridership; they are single aggregates or per-borough aggregates, and the
top/bottom lists are bounded ``orderBy().limit()`` (take-ordered) plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metroframe.functions import exprs as X


def _ratio():
    """Summed trailing ridership over summed baseline, as a percent."""
    return X.safe_ratio(F.sum("recent_ridership") * 100, F.sum("baseline_2019"))


def system(mart: DataFrame) -> DataFrame:
    """n_complexes and the system recovery percent rounded to one decimal."""
    return mart.agg(F.count(F.lit(1)).alias("n_complexes"),
                    X.round_half_up(_ratio(), 1).alias("system_recovery_pct"))


def by_borough(mart: DataFrame) -> DataFrame:
    """Recovery per borough (ratio of sums), ranked from the highest unrounded ratio."""
    per = (mart.where(F.col("borough").isNotNull())
           .groupBy("borough")
           .agg(F.count(F.lit(1)).alias("n_complexes"), _ratio().alias("_ratio")))
    rank = Window.orderBy(F.col("_ratio").desc_nulls_last(), F.col("borough"))
    return per.select("borough", "n_complexes", X.round_half_up("_ratio", 1).alias("recovery_pct"),
                      F.row_number().over(rank).alias("borough_rank"))


def tier_counts(mart: DataFrame) -> DataFrame:
    return mart.groupBy("recovery_tier").agg(F.count(F.lit(1)).alias("complexes"))


def _ranked(mart: DataFrame, n: int, ascending: bool, cols: list[str]) -> DataFrame:
    order = F.col("recovery_pct").asc_nulls_last() if ascending else F.col("recovery_pct").desc_nulls_last()
    return mart.orderBy(order, F.col("station_complex_id")).limit(n).select(*cols)


def top_bottom(mart: DataFrame, n: int = 5) -> DataFrame:
    """The n best and n worst complexes; both lists read in descending order."""
    cols = ["station_complex_id", "station_complex", "borough", "recovery_pct"]
    top = _ranked(mart, n, False, cols).withColumn("list", F.lit("top"))
    bottom = _ranked(mart, n, True, cols).withColumn("list", F.lit("bottom"))
    pos = Window.partitionBy("list").orderBy(F.col("recovery_pct").desc(), F.col("station_complex_id").desc())
    top_pos = Window.partitionBy("list").orderBy(F.col("recovery_pct").desc(), F.col("station_complex_id"))
    return (top.withColumn("position", F.row_number().over(top_pos))
            .unionByName(bottom.withColumn("position", F.row_number().over(pos)))
            .select("list", "position", *cols))


def kpis(mart: DataFrame) -> DataFrame:
    return mart.agg(
        _ratio().alias("system_recovery_pct"),
        F.count_if(F.col("recovery_tier") == "depressed").alias("n_depressed"),
        F.count_if(F.col("recovery_tier") == "fully_recovered").alias("n_fully_recovered"),
        F.count(F.lit(1)).alias("n_complexes"),
    )


def map_points(mart: DataFrame, low: float = 40.0, high: float = 120.0) -> DataFrame:
    return (mart.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                       & F.col("recovery_pct").isNotNull())
            .select("station_complex_id", "station_complex", "latitude", "longitude", "recovery_pct",
                    X.clamp("recovery_pct", low, high).alias("color_value")))


def extremes(mart: DataFrame, n: int = 8) -> DataFrame:
    """The n least and n most recovered complexes, position 1 being the extreme."""
    cols = ["station_complex_id", "station_complex", "borough", "recovery_pct", "recovery_tier"]
    low = _ranked(mart, n, True, cols).withColumn("side", F.lit("lowest"))
    high = _ranked(mart, n, False, cols).withColumn("side", F.lit("highest"))
    low_pos = Window.partitionBy("side").orderBy(F.col("recovery_pct").asc(), F.col("station_complex_id"))
    high_pos = Window.partitionBy("side").orderBy(F.col("recovery_pct").desc(), F.col("station_complex_id"))
    return (low.withColumn("position", F.row_number().over(low_pos))
            .unionByName(high.withColumn("position", F.row_number().over(high_pos)))
            .select("side", "position", *cols))
