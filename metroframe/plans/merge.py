"""Incremental staging: merge raw batches into a current-state table by natural key.

Instead of rebuilding a staged table from every raw row, the current state
(latest raw row per key, with its ``_loaded_at``) is kept as a Parquet table
partitioned by the year of its month.  Raw rows arrive in batches that share a
load time.  A merge takes the pending batches (load time after the last merged
one), keeps only rows staging would keep, reads the state partitions those
rows touch, keeps the latest row per key (the incoming row wins a tie, as a
batch that is not older replaces the key) and writes new versions of just those
partitions.  One commit record publishes them together with the progress (the
last merged load time), so a stopped merge leaves the old state readable and is
simply repeated; merging a batch again changes nothing.

Latest-wins is associative, so several consecutive batches can be merged in
one step with the same result as merging them one by one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroframe import spec
from metroframe.functions import exprs as X
from metroframe.operators import dedupe
from metroframe.operators.staging import STAGERS
from metroframe.session import new_work_dir
from metroframe.sources.tables import read_raw, versions

PART = "_year"
#: Tasks that share one year of the state when it is written.
WRITERS = 8
_INCOMING = "_incoming"


def _keep(feed: str):
    """Rows staging keeps: present metric (stations: both coordinates; delays: a line)."""
    if feed == "trains_delayed":
        return F.col("line").isNotNull()
    if feed == "stations":
        return F.col("gtfs_latitude").isNotNull() & F.col("gtfs_longitude").isNotNull()
    return ~X.missing(spec.DATASETS[feed].metric)


class CurrentState:
    """Current-state table of one feed under ``root``."""

    def __init__(self, spark: SparkSession, root: str, feed: str):
        self.spark = spark
        self.feed = feed
        self.ds = spec.DATASETS[feed]
        self.versions = versions(spark, root, f"{feed}_current")

    def _parts(self) -> list[str]:
        last = self.versions.latest()
        return list(last.parts) if last else []

    def read(self) -> DataFrame | None:
        parts = self._parts()
        return self.spark.read.parquet(*parts) if parts else None

    def last_merged(self) -> dt.datetime | None:
        last = self.versions.latest()
        return dt.datetime.fromisoformat(last.note) if last and last.note else None

    def merge(self, batch: DataFrame, merged_to: dt.datetime | None = None) -> None:
        """Upsert raw rows by key: the latest load wins, ties go to the incoming rows.

        The new partitions and the progress (``merged_to``) become visible together.
        """
        key = list(self.ds.key)
        columns = [*self.ds.column_names, spec.LOADED_AT]
        year = F.lit(0) if self.ds.is_dimension else F.coalesce(F.year(self.ds.date_column), F.lit(0))
        incoming = batch.where(_keep(self.feed)).select(*columns, year.alias(PART))
        years = [r[0] for r in incoming.select(PART).distinct().collect()]
        held = self._parts()
        touched = [p for p in held if int(p.rpartition("=")[2]) in years]
        merged = incoming.withColumn(_INCOMING, F.lit(1))
        if touched:
            merged = merged.unionByName(
                self.spark.read.parquet(*touched).select(*columns, year.alias(PART), F.lit(0).alias(_INCOMING)))
        rest = [c for c in self.ds.column_names if c not in key]
        latest = dedupe.keep_latest(merged, key, tiebreak=[_INCOMING, *rest]).drop(_INCOMING)
        part = self.versions.new_part()
        (latest.withColumn("_spread", F.pmod(F.xxhash64(*key), F.lit(WRITERS))).repartition(PART, "_spread")
         .drop("_spread").write.partitionBy(PART).parquet(part))
        note = merged_to.isoformat() if merged_to else getattr(self.versions.latest(), "note", None)
        self.versions.publish([*(p for p in held if p not in touched), *(f"{part}/{PART}={y}" for y in years)], note)

    def merge_pending(self, raw: DataFrame, merges: int = 1) -> int:
        """Merge raw load batches newer than the last merged one, oldest first.

        The pending batches are merged in ``merges`` steps split at quantiles
        of their load times (a sketch, not a list of every load time), each
        step covering whole batches in load-time order.  Returns the number of
        merge steps done.
        """
        last = self.last_merged()
        pending = raw if last is None else raw.where(F.col(spec.LOADED_AT) > F.lit(last))
        ts = F.col(spec.LOADED_AT)
        fractions = [i / merges for i in range(1, merges)]
        stats = pending.agg(F.max(ts).alias("hi"),
                            F.percentile_approx(ts.cast("double"), fractions, 1000).alias("q")
                            if fractions else F.lit(None).alias("q")).first()
        if stats["hi"] is None:
            return 0
        # Python-side timestamps are naive local times, as PySpark returns and accepts them.
        cuts = sorted({dt.datetime.fromtimestamp(q) for q in (stats["q"] or [])})
        bounds = [c for c in cuts if c < stats["hi"]] + [stats["hi"]]
        done, lo = 0, None
        for hi in bounds:
            chunk = pending.where(ts <= F.lit(hi))
            if lo is not None:
                chunk = chunk.where(ts > F.lit(lo))
            self.merge(chunk, merged_to=hi)
            lo, done = hi, done + 1
        return done

    def staged(self) -> DataFrame:
        """The staged view of the current state (same columns as the staging model)."""
        current = self.read()
        if current is None:
            current = self.spark.createDataFrame([], self.ds.schema(with_loaded_at=True))
        else:
            current = current.select(*self.ds.column_names, spec.LOADED_AT)
        return STAGERS[self.feed](current)


def staging_incremental_merge(spark: SparkSession, data_dir: str, feed: str = "terminal_otp",
                              state_root: str | None = None, merges: int = 4) -> DataFrame:
    """Merge a feed's raw load batches into a current-state table and return its staged view."""
    state = CurrentState(spark, state_root or new_work_dir(spark, "current-state"), feed)
    state.merge_pending(read_raw(spark, data_dir, feed), merges=merges)
    return state.staged()
