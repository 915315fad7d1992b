"""Running quality counts over landed records as they stream in.

Every landed record of the monitored feeds is conformed (no deduplication)
and counted per (feed, month): records seen, null metric, metric out of range
and unknown line code.  The streaming aggregate keeps its state in the
checkpoint, so a restart continues the counts without counting a record
twice; the state holds one row per feed and month.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metroframe import spec
from metroframe.functions import exprs as X
from metroframe.sources.landed import field_value, landed_stream, payload_fields

# Monitored feeds: metric column, inclusive valid range, whether the feed has a line.
MONITORED = {
    "terminal_otp": ("terminal_on_time_performance", 0.0, 1.0, True),
    "wait_assessment": ("wait_assessment", 0.0, 1.0, True),
    "customer_journey": ("customer_journey_time", 0.0, 1.0, True),
    "station_ridership": ("ridership", 0.0, 10_000_000.0, False),
}


def violations(landed: DataFrame) -> DataFrame:
    """Per landed record of a monitored feed: feed, month and its violation flags.

    The stream is read once; each record is checked by the rules of its feed.
    """
    rules = []
    for feed, (metric, low, high, has_line) in MONITORED.items():
        ds = spec.DATASETS[feed]
        value = field_value(ds, metric)
        line = field_value(ds, "line") if has_line else F.lit(None).cast("string")
        rules.append(F.when(F.col("feed") == feed, F.struct(
            field_value(ds, ds.date_column).alias("month"),
            X.missing(value).alias("null_metric"),
            (~X.missing(value) & ~value.between(low, high)).alias("out_of_range"),
            (line.isNotNull() & ~line.isin(list(spec.LINE_CODES))).alias("bad_line"))))
    monitored = payload_fields(landed.where(F.col("feed").isin(list(MONITORED))))
    return monitored.select("feed", F.coalesce(*rules).alias("_checked")).select("feed", "_checked.*")


def counts(flags: DataFrame) -> DataFrame:
    return flags.groupBy("feed", "month").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("null_metric").alias("null_metric"),
        F.count_if("out_of_range").alias("out_of_range"),
        F.count_if("bad_line").alias("bad_line"))


def start(spark: SparkSession, source: str, result_path: str, checkpoint: str,
          available_now: bool = True) -> StreamingQuery:
    """Stream landed files at ``source`` and keep the counts table at ``result_path`` current.

    The complete aggregate (feeds x months rows) replaces the result table
    after every micro-batch.
    """
    stream = landed_stream(spark, source)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    writer = (counts(violations(stream)).writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", os.path.join(checkpoint, "stream")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
