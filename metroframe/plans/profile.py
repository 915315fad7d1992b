"""A profile of each raw feed that grows with every load.

The profile holds exact counts and bounds, and sketches for quantiles and distinct keys.
Sketches merge without losing accuracy, so a load is profiled by itself and then added.  The
commit record keeps the last day added: a load that was added before, or by a run that was
stopped later, is not counted again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroframe import spec
from metroframe.functions import exprs as X
from metroframe.session import new_work_dir
from metroframe.sources.tables import read_raw, versions

#: Size of the quantile sketch: ranks are right within about 0.3 percent.
QUANTILE_SIZE = 1000
#: Logarithm of the distinct sketch's size: counts are right within about 1 percent.
DISTINCT_SIZE = 14


def profile(raw: DataFrame, feed: str) -> DataFrame:
    """One row: the profile of some rows of a feed, with sketches."""
    ds = spec.DATASETS[feed]
    metric = X.nan_to_null(ds.metric)
    key = F.concat_ws("\x1f", *(F.coalesce(F.col(k).cast("string"), F.lit("\x00")) for k in ds.key))
    return raw.agg(
        F.lit(feed).alias("table_name"), F.count("*").alias("row_count"), F.count_if(metric.isNull()).alias("metric_nulls"),
        F.min(metric).alias("metric_min"), F.max(metric).alias("metric_max"), F.max(spec.LOADED_AT).alias("last_loaded_at"),
        F.kll_sketch_agg_double(metric, QUANTILE_SIZE).alias("quantiles"), F.hll_sketch_agg(key, DISTINCT_SIZE).alias("keys"))


def merged(profiles: DataFrame) -> DataFrame:
    """One profile for all rows behind several."""
    return profiles.groupBy("table_name").agg(
        F.sum("row_count").alias("row_count"), F.sum("metric_nulls").alias("metric_nulls"), F.min("metric_min").alias("metric_min"),
        F.max("metric_max").alias("metric_max"), F.max("last_loaded_at").alias("last_loaded_at"),
        F.kll_merge_agg_double("quantiles", QUANTILE_SIZE).alias("quantiles"), F.hll_union_agg("keys").alias("keys"))


def add_loads(raw: DataFrame, root: str, feed: str, before: dt.date | None = None) -> None:
    """Adds the loads of the days after the last one added, up to the day ``before`` (default: all).

    Only rows of those days are read.  Leave the current day out while loads may still arrive.
    """
    spark = raw.sparkSession
    table = versions(spark, root, f"{feed}_profile")
    last = table.latest()
    if last is not None:
        raw = raw.where(F.col(spec.LOADED_AT) >= F.date_add(F.lit(last.note).cast("date"), 1).cast("timestamp"))
    if before is not None:
        raw = raw.where(F.col(spec.LOADED_AT) < F.lit(before).cast("timestamp"))
    added = profile(raw, feed).where("row_count > 0")
    if last is not None:
        added = added.withColumn("_new", F.lit(True)).unionByName(
            spark.read.parquet(*last.parts).withColumn("_new", F.lit(False)))
        added = merged(added)
    part = table.new_part()
    added.coalesce(1).write.parquet(part)
    newest = spark.read.parquet(part).agg(F.max(F.to_date("last_loaded_at").cast("string"))).first()[0]
    if newest is not None and (last is None or newest > last.note):
        table.publish([part], newest)


def stored_profiles(spark: SparkSession, root: str, feeds: tuple[str, ...] = spec.MONTH_KEYED) -> DataFrame:
    """The profiles so far, with sketches read out; a feed without rows has none."""
    found = [versions(spark, root, f"{feed}_profile").latest() for feed in feeds]
    parts = [p for last in found if last is not None for p in last.parts]
    quantile = lambda share: F.when(F.col("metric_min").isNotNull(), F.kll_sketch_get_quantile_double("quantiles", F.lit(share)))
    rows = spark.read.parquet(*parts) if parts else profile(
        spark.createDataFrame([], spec.DATASETS[feeds[0]].schema(with_loaded_at=True)), feeds[0]).where("row_count > 0")
    return rows.select("table_name", "row_count", "metric_nulls", "metric_min", "metric_max", "last_loaded_at",
                       quantile(0.5).alias("metric_median"), quantile(0.95).alias("metric_p95"),
                       F.hll_sketch_estimate("keys").alias("distinct_keys"))


def feed_profile(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Adds all new loads of the month-keyed feeds to the profiles under ``root`` and returns them."""
    root = root or new_work_dir(spark, "profiles")
    for feed in spec.MONTH_KEYED:
        add_loads(read_raw(spark, data_dir, feed), root, feed)
    return stored_profiles(spark, root)
