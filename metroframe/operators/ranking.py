"""Positions over a whole table without sorting it in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metroframe.session import work_root


def with_position(df: DataFrame, name: str, order: Sequence[Column]) -> DataFrame:
    """``df`` in the given order, with each row's position (from 1).

    The rows are sorted by range, numbered within each range, and shifted by the number of
    rows in the ranges before.  Only one row per range meets in a single task.
    """
    work_root(df.sparkSession)  # the sorted rows are checkpointed there, so both reads see the same ranges
    ranges = df.orderBy(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = ranges.groupBy("_range").count().select(
        "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (ranges.withColumn("_within", within).join(shifts, "_range")
            .select(*df.columns, (F.col("_within") + F.col("_before")).cast("int").alias(name))
            .orderBy(name))
