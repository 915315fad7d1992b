"""On-time figures per line and hour from a live feed of train reports.

A trip may be reported several times and counts once, by its latest report.  A table keeps
the reports that were counted.  When a later one arrives, the trip's earlier contribution is
taken back and the new one is added, even if it belongs to another line or hour.  A
micro-batch appends only these changes to the table and adds them to the stored figures.

Figures are sums of decimals, so neither the order of arrival nor a taken back report leaves
a trace.  They lie in one folder per month, and a micro-batch writes the touched months only.
The commit records of both tables hold the micro-batch's number: one that is replayed after a
stop finds its changes, or finds itself counted.  The checkpoint belongs to one store of figures.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metroframe.functions import exprs as X
from metroframe.sources.tables import Versions, versions

#: Trips with a longer delay, in minutes, are late.
LATE_AFTER = 5.0
TABLE = "live_delays"
_MONTH = "_month"
COUNTED = "live_reports"
#: Once the table of counted reports has this many folders, they become one, with the latest report of each trip.
MOST_PARTS = 100


def _latest(reports: DataFrame, name: str) -> DataFrame:
    """Each trip's latest report."""
    return reports.groupBy("trip").agg(F.max(F.struct("at", "delay_minutes", "reporter", "line_name")).alias(name))


def changes(table: Versions, reports: DataFrame, batch_id: int, most_parts: int = MOST_PARTS) -> DataFrame:
    """What a micro-batch of reports changes: minus the trips' reports counted so far, plus their latest.

    ``reports`` has trip, reported (timestamp), line_name, delay_minutes and reporter (bigint).
    The latest report of a trip is the one with the greatest time, then delay, then reporter.
    Reports that lack one of these values are ignored.  ``table`` keeps the changes of all
    micro-batches; of a trip's reports in it, the latest one is counted.
    """
    last = table.latest()
    parts = list(last.parts) if last is not None else []
    if last is None or int(last.note) < batch_id:
        whole = reports.dropna(subset=["trip", "reported", "line_name", "delay_minutes", "reporter"]).where(~X.missing("delay_minutes"))
        new = _latest(whole.withColumn("at", F.unix_micros("reported")), "new")
        added = F.struct("new.*", F.lit(1).alias("trips"))
        if parts:
            held = table.spark.read.parquet(*parts)
            if len(parts) >= most_parts:
                parts = [table.new_part()]
                _latest(held, "old").select("trip", "old.*", F.lit(1).alias("trips")).write.parquet(parts[0])
                held = table.spark.read.parquet(*parts)
            counted = _latest(held.join(new.select("trip"), "trip", "left_semi"), "old")
            taken_back = F.when(F.col("old").isNotNull(), F.struct("old.*", F.lit(-1).alias("trips")))
            new = new.join(counted, "trip", "left").where("old is null or new > old")
            change = F.explode(F.array_compact(F.array(taken_back, added)))
        else:
            change = added
        part = table.new_part()
        new.select("trip", change.alias("change")).select("trip", "change.*").write.parquet(part)
        parts = [*parts, part]
        table.publish(parts, str(batch_id))
    return table.spark.read.parquet(parts[-1])


def _sums(minutes: Column, late: Column, trips: Column) -> list[Column]:
    return [F.sum(trips).cast("bigint").alias("trips"), F.sum(late).cast("bigint").alias("late_trips"),
            F.sum(minutes).cast("decimal(38,12)").alias("minutes")]


def add_changes(table: Versions, batch: DataFrame, batch_id: int, late_after: float = LATE_AFTER) -> None:
    """Adds a micro-batch's changes to the stored figures, unless they are counted already."""
    last = table.latest()
    if last is not None and int(last.note) >= batch_id:
        return
    hour = F.date_trunc("hour", F.timestamp_micros("at"))
    late = F.when(F.col("delay_minutes") > late_after, F.col("trips")).otherwise(0)
    new = batch.groupBy("line_name", hour.alias("hour_start")).agg(
        *_sums(F.col("delay_minutes").cast("decimal(26,12)") * F.col("trips"), late, F.col("trips"))).withColumn(
        _MONTH, F.date_format("hour_start", "yyyy-MM")).persist(StorageLevel.MEMORY_AND_DISK)
    months = [r[0] for r in new.select(_MONTH).distinct().collect()]
    held = list(last.parts) if last is not None else []
    touched = [p for p in held if p.rpartition("=")[2] in months]
    if touched:
        old = table.spark.read.parquet(*touched).withColumn(_MONTH, F.date_format("hour_start", "yyyy-MM"))
        total = new.unionByName(old).groupBy("line_name", "hour_start", _MONTH).agg(
            *_sums(F.col("minutes"), F.col("late_trips"), F.col("trips")))
    else:
        total = new
    part = table.new_part()
    if months:
        total.repartition(_MONTH).write.partitionBy(_MONTH).parquet(part)
    table.publish([*(p for p in held if p not in touched), *(f"{part}/{_MONTH}={m}" for m in months)], str(batch_id))
    new.unpersist()


def start(reports: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Follows a stream of reports and keeps the figures under ``root`` up to date."""
    table, counted = (versions(reports.sparkSession, root, name) for name in (TABLE, COUNTED))

    def publish(batch: DataFrame, batch_id: int) -> None:
        add_changes(table, changes(counted, batch, batch_id), batch_id)

    writer = (reports.writeStream.foreachBatch(publish)
              .option("checkpointLocation", os.path.join(checkpoint, "stream")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def figures(spark: SparkSession, root: str) -> DataFrame:
    """The figures so far: trips, late trips, share on time and mean delay per line and hour."""
    last = versions(spark, root, TABLE).latest()
    stored = spark.read.parquet(*last.parts) if last is not None and last.parts else spark.createDataFrame(
        [], "line_name string, hour_start timestamp, trips bigint, late_trips bigint, minutes decimal(38,12)")
    return stored.where("trips > 0").select(
        "line_name", "hour_start", "trips", "late_trips", (1 - F.col("late_trips") / F.col("trips")).alias("on_time_fraction"),
        (F.col("minutes").cast("double") / F.col("trips")).alias("avg_delay_minutes"))
