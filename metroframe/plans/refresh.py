"""Late data: bringing the stored delay mart up to date, and loading revised records.

Both jobs publish by one commit, so a stopped run leaves the old table readable and can be
repeated, and a run without news changes nothing.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metroframe import spec
from metroframe.functions import exprs as X
from metroframe.operators import ingest as I
from metroframe.operators import marts as M
from metroframe.operators.staging import stage_trains_delayed
from metroframe.session import work_root
from metroframe.sources.landed import ARRIVAL, conform
from metroframe.sources.tables import TableStore, versions

DELAY_MART = "mart_delay_analysis"


def _equal(a: DataFrame, b: DataFrame, columns) -> Column:
    return reduce(and_, (a[c].eqNullSafe(b[f"_{c}"]) for c in columns))


def changed_rows(old: DataFrame, new: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Rows of ``new`` that ``old`` lacks ('added') or holds with another value ('changed')."""
    rest = [c for c in new.columns if c not in key]
    was = old.select(*(F.col(c).alias(f"_{c}") for c in new.columns), F.lit(True).alias("_known"))
    change = F.when(F.col("_known").isNull(), "added").when(~_equal(new, was, rest), "changed")
    return (new.join(was, _equal(new, was, key), "left").withColumn("change", change).where("change is not null")
            .select(*key, "change", *rest))


def refresh_delay_mart(raw: DataFrame, marts: TableStore, until: dt.datetime | None = None) -> DataFrame:
    """Rebuild the stored delay mart from raw rows loaded up to ``until`` (default: all); returns what changed.

    One late row can change its line's following months and the ranks of its month.
    The commit record keeps the latest load time that the mart covers, so that a run without
    newer rows ends early.
    """
    if until is not None:
        raw = raw.where(F.col(spec.LOADED_AT) <= F.lit(until))
    newest = str(raw.agg(F.unix_micros(F.max(spec.LOADED_AT))).first()[0])
    last = versions(marts.spark, marts.root, DELAY_MART).latest()
    old = marts.read_or_none(DELAY_MART)
    if last is None or last.note != newest:
        marts.replace(M.delay_analysis(stage_trains_delayed(raw)), DELAY_MART, note=newest)
    new = marts.read(DELAY_MART)
    return changed_rows(new.limit(0) if old is None else old, new, ("line_name", "period"))


def backfill_revisions(landed: DataFrame, store: TableStore, feed: str, load_time: dt.datetime) -> DataFrame:
    """Append landed records of months already loaded that are new or differ from the table's current rows.

    The incremental load only looks at later months, so it misses them.  Returns the appended
    rows with ``change``: 'new' for a key the table did not have, else 'revised'.
    ``load_time`` must be later than any in the table.
    """
    ds = spec.DATASETS[feed]
    work_root(store.spark)
    month, key = F.col(ds.date_column), list(ds.key)
    values = [c for c in ds.column_names if c not in key]
    plain = lambda c: X.nan_to_null(c) if ds.type_of(c) == "double" else F.col(c)
    raw = store.read_or_none(feed)
    if raw is None:  # nothing is loaded yet, so no month was passed over
        raw = store.spark.createDataFrame([], ds.schema(with_loaded_at=True))
    raw = raw.select(*ds.column_names, spec.LOADED_AT)
    loaded_to = raw.agg(F.max(ds.date_column)).first()[0]
    known = conform(landed, feed, keep=("record_id", *ARRIVAL)).where(month <= F.lit(loaded_to).cast("date"))
    candidates = I.keep_first_records(known, feed).select(*(plain(c).alias(c) for c in ds.column_names))

    # The newest load time of each key, and the distinct rows it brought.
    newest = raw.groupBy(*key).agg(F.max(spec.LOADED_AT).alias("_newest")).withColumnsRenamed({k: f"_{k}" for k in key})
    held = candidates.join(newest, _equal(candidates, newest, key), "left").select(*ds.column_names, "_newest")
    rows = raw.select(*(plain(c).alias(f"_{c}") for c in ds.column_names), F.col(spec.LOADED_AT).alias("_at"))
    same = _equal(held, rows, [*key, *values]) & held["_newest"].eqNullSafe(rows["_at"])
    change = F.when(F.col("_newest").isNull(), "new").otherwise("revised")
    found = held.join(rows, same, "left_anti").select(
        *ds.column_names, change.alias("change"), F.lit(load_time).alias(spec.LOADED_AT)).checkpoint()
    if not found.isEmpty():
        store.append(found.drop("change"), feed)
    return found
