"""Delay totals for every level of a report in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Each level adds one column to the group.
LEVELS = {"system": None, "division": "division", "line": "line_name", "cause": "reporting_category"}


def delay_totals(stg_delays: DataFrame) -> DataFrame:
    """Delays by system, division, line and cause, each per year and over all years.

    Rows are first added up to the finest level; the grouping sets then see one row for each
    line, cause and year.  ``level`` and ``all_years`` tell a total from a group whose own
    division, cause or year is null.
    """
    columns = [c for c in LEVELS.values() if c]
    finest = stg_delays.groupBy("period_year", *columns).agg(F.sum("delays").alias("delays"))
    sets = [[*years, *columns[:depth]] for years in ([], ["period_year"]) for depth in range(len(columns) + 1)]
    depth = sum((1 - F.grouping(c) for c in columns), F.lit(0))
    return (finest.groupingSets([[F.col(c) for c in s] for s in sets], "period_year", *columns)
            .agg(F.sum("delays").alias("delays"), depth.alias("_depth"), (F.grouping("period_year") == 1).alias("all_years"))
            .select(F.element_at(F.array(*map(F.lit, LEVELS)), (F.col("_depth") + 1).cast("int")).alias("level"),
                    "all_years", "period_year", *columns, "delays"))
