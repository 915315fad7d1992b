"""The daily run for dirty feeds: ingest, set bad rows aside, rebuild the marts from the rest.

The gated daily run stops at the first failed check.  This one goes on without the rows
at fault: each is written to the quarantine with the checks it violates, and the marts are
built as if it were not there.  The raw tables keep every row, so a row counts again as soon
as its check is changed.

A feed that fails to load ends the run before anything else is written.  Each table is
replaced as a whole by one commit, so a run can be repeated after a stop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroframe.operators import quality as Q
from metroframe.plans.ingest import ingest_all
from metroframe.plans.layers import MART_TABLES, Layers, rebuild_marts
from metroframe.sources.tables import TableStore


class FeedsFailed(RuntimeError):
    """Raised when a feed fails to load; the quarantine and the marts are as before."""


class SoundLayers(Layers):
    """The layered model over the raw rows that violate no check."""

    def raw(self, name: str) -> DataFrame:
        rows = super().raw(name)
        return rows.where(F.size(Q.failed_checks(rows, name)) == 0) if name in Q.RAW_SUITES else rows


def quarantined(rows: DataFrame, table: str) -> DataFrame:
    """The rows of a raw table that violate a check, with the ids of all such checks in ``failed_checks``."""
    return rows.withColumn("failed_checks", Q.failed_checks(rows, table)).where(F.size("failed_checks") > 0)


def quarantine_and_rebuild(spark: SparkSession, landed: DataFrame, raw: TableStore, quarantine: TableStore,
                           marts: TableStore, load_time: dt.datetime | None = None) -> DataFrame:
    """One run: name, layer (raw or mart), row_count (rows that remain) and quarantined (null for marts)."""
    report = ingest_all(spark, landed, raw, load_time)
    if not report.ok:
        raise FeedsFailed("feeds failed to load: " + ", ".join(r.feed for r in report.results if r.status != "ok"))
    counts: list[tuple[str, str, int, int | None]] = []
    everything, sound = Layers(spark, raw.root), SoundLayers(spark, raw.root)
    for name in Q.RAW_SUITES:
        rows = everything.raw(name)
        quarantine.replace(quarantined(rows, name), name)
        aside = quarantine.read(name).count()
        counts.append((name, "raw", rows.count() - aside, aside))
    rebuild_marts(sound, marts)
    for name in MART_TABLES:
        counts.append((name, "mart", marts.read(name).count(), None))
    return spark.createDataFrame(counts, "name string, layer string, row_count bigint, quarantined bigint")
