"""Ingestion jobs: landed records -> conformed, deduplicated batches -> raw tables.

Read-only jobs (conforming, keep-first, marks, the incremental window and the
dry-run statistics) take the folder holding ``landed_rows`` and the raw
tables.  The loading jobs take the landed records and a ``TableStore`` of raw
tables they append to (month feeds) or replace (the station dimension).

A load is safe to repeat: only months after the table's high-water mark are
appended, and a batch becomes visible as a whole by one commit record, so a
rerun after a stop finds either all of the batch or nothing of it.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroframe import spec
from metroframe.operators import ingest as I
from metroframe.sources.landed import ARRIVAL, conform, field_value, payload_fields, read_landed
from metroframe.sources.tables import TableStore

log = logging.getLogger(__name__)

_KEEP = ("record_id", *ARRIVAL)


def _landed_feeds(landed: DataFrame) -> list[str]:
    """Distinct feed names present in the landed records (a handful of values)."""
    return sorted(r[0] for r in landed.select("feed").distinct().collect())


def _mark_value(store: TableStore, feed: str):
    """The raw table's high-water mark as a Python date (None: absent, empty or a dimension)."""
    ds = spec.DATASETS[feed]
    if ds.is_dimension:
        return None
    raw = store.read_or_none(feed)
    if raw is None:
        return None
    return raw.agg(F.max(ds.date_column)).first()[0]


# Read-only jobs ---------------------------------------------------------------

def conform_landed_records(spark: SparkSession, data_dir: str, feed: str = "station_ridership") -> DataFrame:
    """Typed rows of one feed's landed records: record_id plus its declared columns."""
    return conform(read_landed(spark, data_dir), feed)


def keep_first_per_key(spark: SparkSession, data_dir: str, feed: str = "terminal_otp") -> DataFrame:
    """The first-arrived landed record of each natural key of one feed."""
    conformed = conform(read_landed(spark, data_dir), feed, keep=_KEEP)
    return I.keep_first_records(conformed, feed).select("record_id", *spec.DATASETS[feed].column_names)


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest loaded month of each month-keyed raw table (null when absent or empty)."""
    store = TableStore(spark, data_dir)
    parts = []
    for name in spec.MONTH_KEYED:
        raw = store.read_or_none(name)
        if raw is None:
            part = spark.range(1).select(F.lit(name).alias("table_name"),
                                         F.lit(None).cast("date").alias("max_month"))
        else:
            part = raw.agg(F.max("month").alias("max_month")).select(
                F.lit(name).alias("table_name"), "max_month")
        parts.append(part)
    return reduce(DataFrame.unionByName, parts)


def incremental_window(spark: SparkSession, data_dir: str, feed: str = "terminal_otp") -> DataFrame:
    """Landed records of one month feed newer than its raw table's high-water mark."""
    store = TableStore(spark, data_dir)
    mark = I.high_water_mark(store.read_or_none(feed))
    conformed = conform(read_landed(spark, data_dir), feed)
    return I.after_mark(conformed, feed, mark).select("record_id", "month")


def batch_stats(landed: DataFrame, store: TableStore, feeds: list[str] | None = None) -> DataFrame:
    """Dry run of every landed feed's load: fetched, ready and skipped records; nothing is written.

    All feeds are counted in one pass over the landed records.
    """
    key = passes = None
    for feed in feeds if feeds is not None else list(spec.DATASETS):
        ds = spec.DATASETS[feed]
        own_key = F.array(*(field_value(ds, c).cast("string") for c in ds.key))
        if ds.is_dimension:
            newer = F.lit(True)
        else:
            mark = I.high_water_mark(store.read_or_none(feed))
            newer = mark.isNull() | (field_value(ds, ds.date_column) > mark)
        is_feed = F.col("feed") == feed
        key = F.when(is_feed, own_key) if key is None else key.when(is_feed, own_key)
        passes = F.when(is_feed, newer) if passes is None else passes.when(is_feed, newer)
    per_key = (payload_fields(landed).select("feed", key.alias("_key"), passes.alias("_passes")).where("_key is not null")
               .groupBy("feed", "_key").agg(F.count_if("_passes").alias("_n")))
    return per_key.groupBy("feed").agg(
        F.sum("_n").alias("rows_fetched"), F.count_if(F.col("_n") > 0).alias("rows_ready")).select(
        "feed", "rows_fetched", "rows_ready", (F.col("rows_fetched") - F.col("rows_ready")).alias("rows_skipped"),
        F.lit(0).cast("bigint").alias("rows_loaded"))


def ingest_batch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: records fetched, ready to load and skipped, as a dry run."""
    return batch_stats(read_landed(spark, data_dir), TableStore(spark, data_dir))


# Loading jobs ---------------------------------------------------------------------

@dataclass
class FeedResult:
    feed: str
    status: str
    rows_fetched: int
    rows_loaded: int
    rows_skipped: int
    load_time: dt.datetime | None = None
    error: str | None = None


_UNSET = object()


def ingest_feed(spark: SparkSession, landed: DataFrame, store: TableStore, feed: str,
                load_time: dt.datetime | None = None, mark=_UNSET) -> FeedResult:
    """Load one feed's landed records into its raw table.

    Conform, keep months after the mark, keep the first record per key, stamp
    one load time, then append (month feeds) or replace (stations).  An empty
    batch writes nothing.
    """
    ds = spec.DATASETS[feed]
    if mark is _UNSET:
        mark = _mark_value(store, feed)
    conformed = conform(landed, feed, keep=_KEEP)
    # The batch is counted and then written: parse the landed payloads once for both.
    fetched = I.after_mark(conformed, feed, F.lit(mark).cast("date")).persist(StorageLevel.MEMORY_AND_DISK)
    counts = None
    try:
        counts = I.batch_counts(fetched, feed).first()
        load_time = load_time or dt.datetime.now(dt.timezone.utc)
        if counts.rows_ready == 0:
            return FeedResult(feed, "ok", counts.rows_fetched, 0, counts.rows_skipped, load_time)
        batch = I.stamp(I.keep_first_records(fetched, feed), feed, F.lit(load_time))
        if ds.is_dimension:
            store.replace(batch, feed)
        else:
            store.append(batch, feed)
        return FeedResult(feed, "ok", counts.rows_fetched, counts.rows_ready, counts.rows_skipped, load_time)
    except Exception as exc:
        exc.rows_fetched = counts.rows_fetched if counts else 0  # known before the failure
        raise
    finally:
        fetched.unpersist()


def loaded_rows(store: TableStore, result: FeedResult) -> DataFrame:
    """The rows one load wrote (its load time identifies them)."""
    table = store.read(result.feed)
    if result.rows_loaded == 0:
        return table.limit(0)
    return table.where(F.col(spec.LOADED_AT) == F.lit(result.load_time))


REPORT_SCHEMA = "feed string, status string, rows_fetched bigint, rows_loaded bigint, rows_skipped bigint"


@dataclass
class IngestReport:
    results: list[FeedResult]

    @property
    def ok(self) -> bool:
        return all(r.status == "ok" for r in self.results)

    def frame(self, spark: SparkSession) -> DataFrame:
        rows = [(r.feed, r.status, r.rows_fetched, r.rows_loaded, r.rows_skipped) for r in self.results]
        return spark.createDataFrame(rows, REPORT_SCHEMA)


def ingest_all(spark: SparkSession, landed: DataFrame, store: TableStore,
               load_time: dt.datetime | None = None, parallelism: int = 4) -> IngestReport:
    """Ingest every landed feed; a failing feed is reported and the others still load.

    All marks are read before the first write, so counts refer to the raw
    tables as they were before the run.  Feeds write to separate tables, so
    up to ``parallelism`` of them are submitted as concurrent Spark jobs.
    """
    feeds = _landed_feeds(landed)
    load_time = load_time or dt.datetime.now(dt.timezone.utc)
    marks = {}
    for feed in feeds:
        try:
            marks[feed] = _mark_value(store, feed)
        except Exception as exc:  # an unknown feed or an unreadable table fails that feed only
            marks[feed] = exc

    def run(feed: str) -> FeedResult:
        try:
            if isinstance(marks[feed], Exception):
                raise marks[feed]
            return ingest_feed(spark, landed, store, feed, load_time, mark=marks[feed])
        except Exception as exc:  # failure isolation: keep loading the other feeds
            log.error("ingest of %s failed: %s", feed, exc)
            return FeedResult(feed, "failed", getattr(exc, "rows_fetched", 0), 0, 0, error=str(exc))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(run, feeds))
    return IngestReport(results)


def bootstrap_tables(spark: SparkSession, store: TableStore) -> list[str]:
    """Create every declared raw table that does not exist yet, empty and typed."""
    created = []
    for name, ds in spec.DATASETS.items():
        if not store.exists(name):
            spark.createDataFrame([], ds.schema(with_loaded_at=True)).write.parquet(store.path(name))
            created.append(name)
    return created
