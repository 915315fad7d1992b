"""Streaming ingest of landed records into a raw table.

Landed record files are read with Structured Streaming's file source.  Each
micro-batch is conformed, records without a month are dropped, only months
after the raw table's high-water mark *at the first start* are kept, and the
first-arrived record per key (by file name and row) is appended with the batch's
processing time.

The order of arrival holds across micro-batches.  Streamed rows carry their place of
arrival in two extra columns.  When a later micro-batch brings an earlier record of
a key, the parts of the table that hold the key's row are written anew with the earlier
record in its place; all other parts stay as they are.  Rows that the stream did not
write have no place of arrival and are never replaced.

Restarts resume from the checkpoint.  The start mark is stored next to the
checkpoint on first start, so a restart does not move it.  A micro-batch that
is replayed after a crash finds its keys already appended and adds nothing:
the write is idempotent per key, and it becomes visible as a whole.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from metroframe import spec
from metroframe.operators import ingest as I
from metroframe.sources.landed import ARRIVAL, conform, landed_stream
from metroframe.sources.tables import TableStore, read_raw

_ARRIVED = tuple(f"_{c}" for c in ARRIVAL)
#: Name of the folder that one write to a table fills.
_PART = "data-[0-9a-f]{32}"


def _start_mark(spark: SparkSession, store: TableStore, feed: str, checkpoint: str):
    """The raw table's mark when the stream first started, kept beside the checkpoint."""
    path = os.path.join(checkpoint, "start_mark")
    existing = spark.read.text(path).collect() if _exists(spark, path) else []
    if existing:
        value = json.loads(existing[0][0])["mark"]
        return dt.date.fromisoformat(value) if value else None
    raw = store.read_or_none(feed)
    mark = raw.agg(F.max(spec.DATASETS[feed].date_column)).first()[0] if raw is not None else None
    payload = json.dumps({"mark": mark.isoformat() if mark else None})
    spark.createDataFrame([(payload,)], "value string").coalesce(1).write.mode("overwrite").text(path)
    return mark


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        return bool(spark.read.text(path).take(1))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def _same_key(a: DataFrame, b: DataFrame, feed: str) -> Column:
    return reduce(and_, (a[k].eqNullSafe(b[k]) for k in spec.DATASETS[feed].key))


def first_arrivals(batch: DataFrame, feed: str, mark) -> DataFrame:
    """The first-arrived record of each key of a micro-batch, as a row of the raw table with its place of arrival."""
    ds = spec.DATASETS[feed]
    month = F.col(ds.date_column)
    rows = conform(batch, feed, keep=("record_id", *ARRIVAL)).where(month.isNotNull())
    if mark is not None:
        rows = rows.where(month > F.lit(mark))
    return I.keep_first_records(rows, feed).select(
        *ds.column_names, F.current_timestamp().alias(spec.LOADED_AT), *(F.col(c).alias(f"_{c}") for c in ARRIVAL))


def merge_batch(store: TableStore, batch: DataFrame, feed: str, mark) -> None:
    """Adds a micro-batch to the raw table: new keys, and earlier records of keys that the stream has added."""
    ds = spec.DATASETS[feed]
    first = first_arrivals(batch, feed, mark).persist(StorageLevel.MEMORY_AND_DISK)
    parts = store.parts(feed)
    if not parts:
        store.append(first, feed)
        first.unpersist()
        return

    def held_in(folders: list[str]) -> DataFrame:
        return store.spark.read.schema(first.schema).parquet(*folders)

    held = held_in(parts).select(*ds.key, *_ARRIVED, F.col("_metadata.file_path").alias("_path"))
    if mark is not None:
        held = held.where(F.col(ds.date_column) > F.lit(mark))
    file, row = _ARRIVED
    earlier = F.coalesce(
        (first[file] < held[file]) | ((first[file] == held[file]) & (first[row] < held[row])), F.lit(False))
    same = _same_key(first, held, feed)
    outdated = [r[0] for r in held.join(first, same & earlier, "left_semi")
                .select(F.regexp_extract("_path", _PART, 0)).distinct().collect()]  # at most one for each part
    replaced = [p for p in parts if p.rpartition("/")[2] in outdated]
    added = first.join(held, same & ~earlier, "left_anti")
    if replaced:
        old = held_in(replaced)
        added = added.unionByName(old.join(added, _same_key(old, added, feed), "left_anti"))
    store.swap(added, feed, replaced)
    first.unpersist()


def start(spark: SparkSession, source: str, store: TableStore, feed: str, checkpoint: str,
          available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the ingest stream from landed record files at ``source`` (a folder or glob)."""
    mark = _start_mark(spark, store, feed, checkpoint)
    stream = landed_stream(spark, source, max_files_per_trigger).where(F.col("feed") == feed)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch(store, batch, feed, mark)

    writer = (stream.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", os.path.join(checkpoint, "stream")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def appended_since_start(spark: SparkSession, store: TableStore, feed: str, checkpoint: str) -> DataFrame:
    """Rows the stream has appended so far (months after its start mark)."""
    mark = _start_mark(spark, store, feed, checkpoint)
    table = read_raw(spark, store.root, feed)
    month = F.col(spec.DATASETS[feed].date_column)
    return table.where(month > F.lit(mark)) if mark is not None else table
