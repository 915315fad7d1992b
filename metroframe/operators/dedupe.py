"""Row selection per natural key.

Two policies exist and must not be confused:

* keep-first: within one landed fetch, the record that arrived first wins
  (arrival order = file name, then row position in the file);
* latest-wins: across loads, the row with the greatest ``_loaded_at`` wins.

Both are ``row_number() = 1`` over the key, which Spark plans as a
WindowGroupLimit: a partial limit runs before the shuffle, so repeated keys are
thinned on the map side and a hot key never moves more than one row per map
task.  Null key parts fall into one group: null equals null for keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metroframe import spec

_RN = "__rn"


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order``."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def keep_first(df: DataFrame, key: Sequence[str],
               arrival: Sequence[str] = ("file_name", "row_no")) -> DataFrame:
    """Keep the earliest-arriving record of each natural key."""
    return first_per_key(df, key, [F.col(c).asc_nulls_last() for c in arrival])


def keep_latest(df: DataFrame, key: Sequence[str], tiebreak: Sequence[str] = (),
                loaded_at: str = spec.LOADED_AT, grouped: bool = False) -> DataFrame:
    """Keep the most recently loaded row of each natural key.

    ``tiebreak`` columns make the choice repeatable when two rows share the
    greatest load time.  ``grouped`` finds the row by an aggregate, with ties settled on
    all columns.  That suits readers of few columns: Spark leaves out the aggregate,
    and the columns that it alone needs, where only the keys are read.
    """
    if grouped:
        ranked = [loaded_at, *tiebreak]
        ranked += [c for c in df.columns if c not in ranked and c not in key]
        latest = df.groupBy(*key).agg(F.max(F.struct(*ranked)).alias("_latest"))
        return latest.select(*(c if c in key else F.col("_latest")[c].alias(c) for c in df.columns))
    order = [F.col(loaded_at).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in tiebreak]
    return first_per_key(df, key, order)
