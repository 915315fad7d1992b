"""Revision audit: raw keys loaded more than once and whether their metric changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroframe import spec


def revisions(raw: DataFrame, feed: str) -> DataFrame:
    """Per month: keys loaded twice or more, their surplus rows, and keys whose metric changed.

    Rows are grouped by the natural key (null parts equal, partial aggregation
    before the shuffle).  Null equals null and NaN equals NaN: a key changed
    when it mixes null and non-null metrics or its non-null values differ.
    """
    ds = spec.DATASETS[feed]
    m = F.col(ds.metric)
    per_key = raw.groupBy(*ds.key).agg(
        F.count(F.lit(1)).alias("n"), F.count(m).alias("n_values"),
        F.min(m).alias("lo"), F.max(m).alias("hi"))
    changed = ((F.col("n_values") > 0) & (F.col("n_values") < F.col("n"))) | \
              ((F.col("n_values") > 0) & ~F.col("lo").eqNullSafe(F.col("hi")))
    return (per_key.where(F.col("n") >= 2)
            .groupBy(ds.date_column)
            .agg(F.count(F.lit(1)).alias("keys_repeated"),
                 F.sum(F.col("n") - 1).alias("rows_extra"),
                 F.count_if(changed).alias("keys_changed"))
            .select(F.lit(feed).alias("table_name"), F.col(ds.date_column).alias("month"),
                    "keys_repeated", "rows_extra", "keys_changed"))
