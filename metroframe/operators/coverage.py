"""Missing months inside the series of each feed.

The marts' rolling figures count rows, so they silently span months that were never
reported; these gaps tell where.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def reported_months(staged: DataFrame, table_name: str, entity: str) -> DataFrame:
    """Each month in which an entity (a line, a car class or a station complex) has a row."""
    return staged.where(F.col(entity).isNotNull() & F.col("period").isNotNull()).select(
        F.lit(table_name).alias("table_name"), F.col(entity).alias("entity"),
        F.trunc("period", "month").alias("month")).distinct()


def gaps(reports: list[DataFrame]) -> DataFrame:
    """Unbroken runs of months without a report between two reported months of an entity."""
    series = Window.partitionBy("table_name", "entity").orderBy("month")
    missing = F.months_between("_next", "month").cast("bigint") - 1
    return (reduce(DataFrame.unionByName, reports).withColumn("_next", F.lead("month").over(series))
            .withColumn("months_missing", missing).where("months_missing > 0")
            .select("table_name", "entity", F.add_months("month", 1).alias("gap_start"),
                    F.add_months("_next", -1).alias("gap_end"), "months_missing"))


def joint_outages(found: DataFrame, at_least: int = 2) -> DataFrame:
    """Runs of months in which the same feeds, ``at_least`` so many, are missing for an entity.

    ``found`` are gaps.  A month with another set of missing feeds starts a new run.
    """
    months = found.select("table_name", "entity", F.explode(F.sequence("gap_start", "gap_end", F.expr("interval 1 month"))).alias("month"))
    missing = months.groupBy("entity", "month").agg(F.array_sort(F.collect_set("table_name")).alias("feeds")).where(
        F.size("feeds") >= at_least).select("entity", "month", F.array_join("feeds", ",").alias("missing_feeds"))
    number = F.year("month") * 12 + F.month("month")
    run = number - F.row_number().over(Window.partitionBy("entity", "missing_feeds").orderBy("month"))
    return missing.withColumn("_run", run).groupBy("entity", "missing_feeds", "_run").agg(
        F.min("month").alias("outage_start"), F.max("month").alias("outage_end"), F.count("*").alias("months")).select(
        F.col("entity").alias("line_name"), "outage_start", "outage_end", "months", "missing_feeds")
