"""Dashboard serving queries over the marts.

Filters are applied first so they reach the mart scan; the "latest month in
view" is an uncorrelated scalar subquery evaluated once; rankings cover the rows of
one month only and are numbered range by range, not in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metroframe import spec
from metroframe.functions import exprs as X
from metroframe.operators.ranking import with_position


def filter_lines_dates(mart: DataFrame, lines: Sequence[str] = (), start=None, end=None) -> DataFrame:
    """Keep rows of the chosen lines (empty = all) within the inclusive period range.

    Without a range rows with a null period are kept; with a range they drop out.
    """
    df = mart
    if lines:
        df = df.where(F.col("line_name").isin(list(lines)))
    if start is not None:
        df = df.where(F.col("period") >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col("period") <= F.lit(end).cast("date"))
    return df


def filter_lines(mart: DataFrame, lines: Sequence[str] = ()) -> DataFrame:
    return mart.where(F.col("line_name").isin(list(lines))) if lines else mart


def at_latest_period(df: DataFrame) -> DataFrame:
    latest = df.agg(F.max("period")).scalar()
    return df.where(F.col("period") == latest)


def line_options(mart: DataFrame) -> DataFrame:
    """Sorted distinct lines with the first and last period of the whole mart."""
    first = mart.agg(F.min("period")).scalar()
    last = mart.agg(F.max("period")).scalar()
    lines = mart.where(F.col("line_name").isNotNull()).select("line_name").distinct()
    return with_position(lines, "position", [F.col("line_name")]).select(
        "position", "line_name", first.alias("min_period"), last.alias("max_period"))


def kpi_snapshot(filtered: DataFrame) -> DataFrame:
    """Mean OTP, mean health, passengers and the worst line at the latest period."""
    rows = at_latest_period(filtered)
    worst = F.min(F.struct(F.col("otp_pct").isNull(), "otp_pct", "line_name"))
    return (rows.agg(F.max("period").alias("latest_period"),
                     F.avg("otp_pct").alias("avg_otp_pct"),
                     F.avg("line_health_score").alias("avg_health_score"),
                     F.coalesce(F.sum("total_passengers"), F.lit(0.0)).alias("total_passengers"),
                     worst.alias("_w"))
            .where(F.col("latest_period").isNotNull())
            .select("latest_period", "avg_otp_pct", "avg_health_score", "total_passengers",
                    F.col("_w.line_name").alias("worst_line"), F.col("_w.otp_pct").alias("worst_otp_pct")))


def line_ranking(filtered: DataFrame) -> DataFrame:
    """Lines of the latest period from the least punctual on, with the number of lines and the best value."""
    order = [F.col("otp_pct").asc_nulls_last(), F.col("line_name"), F.col("division")]
    ranked = with_position(at_latest_period(filtered), "ranking", order)
    return ranked.select(
        "line_name", "division", "ranking", "otp_pct", "line_health_score", "reliability_tier",
        ranked.agg(F.count_distinct("line_name")).scalar().alias("lines_in_view"),
        ranked.agg(F.max("otp_pct")).scalar().alias("best_otp_pct"))


def latest_detail(filtered: DataFrame) -> DataFrame:
    order = [F.col("line_health_score").desc_nulls_last(), F.col("line_name"), F.col("division")]
    return with_position(at_latest_period(filtered), "position", order).select(
        "position", "line_name", "division", "otp_pct", "wait_assessment_pct", "cjt_pct", "line_health_score",
        "reliability_tier")


def station_tiers(stations: DataFrame, reliability: DataFrame, lines: Sequence[str] = ()) -> DataFrame:
    """Station counts per tier for stations whose primary route is a selected line."""
    if lines:
        kept = stations.where(F.col("primary_route").isin(list(lines)))
    else:
        known = reliability.where(F.col("line_name").isNotNull()).select(F.col("line_name").alias("primary_route"))
        kept = stations.join(known.distinct(), "primary_route", "left_semi")
    tier = F.col("reliability_tier")
    return kept.agg(F.count(F.lit(1)).alias("stations_shown"),
                    *[F.count_if(tier == t).alias(f"n_{t}") for t in spec.STATION_TIERS])


def month_columns(months: Sequence[str]) -> list[str]:
    return ["m" + m.replace("-", "_") for m in months]


def last_months(df: DataFrame, n: int = 6) -> list[str]:
    """Labels of the n months ending at the latest period in view (one scalar read)."""
    latest = df.agg(F.max("period")).first()[0]
    if latest is None:
        return []
    y, m = latest.year, latest.month
    out = []
    for k in range(n - 1, -1, -1):
        idx = y * 12 + (m - 1) - k
        out.append(f"{idx // 12:04d}-{idx % 12 + 1:02d}")
    return out


def otp_heatmap(trends: DataFrame, months: Sequence[str]) -> DataFrame:
    """Line x month grid of mean overall OTP; one column per requested month label."""
    labelled = (trends.withColumn("_m", X.month_label("period"))
                .where(F.col("_m").isin(list(months))))
    grid = labelled.groupBy("line_name").pivot("_m", list(months)).agg(F.avg("overall_otp_pct"))
    return grid.select("line_name", *[F.col(f"`{m}`").alias(c) for m, c in zip(months, month_columns(months))])


def cjt_by_line(trends: DataFrame) -> DataFrame:
    return trends.groupBy("line_name").agg(F.avg("peak_cjt_pct").alias("peak_cjt_pct"),
                                           F.avg("offpeak_cjt_pct").alias("offpeak_cjt_pct"))


def year_over_year(trends: DataFrame) -> DataFrame:
    latest = trends.agg(F.max("period")).scalar()
    return (trends.where(F.month("period") == F.month(latest))
            .groupBy(F.year("period").alias("year"))
            .agg(F.avg("overall_otp_pct").alias("avg_otp_pct")))


def best_worst_month(trends: DataFrame) -> DataFrame:
    monthly = (trends.where("period is not null").withColumn("_m", X.month_label("period"))
               .groupBy("_m").agg(F.avg("overall_otp_pct").alias("_avg")))
    scored = F.col("_avg").isNotNull()
    best = F.min(F.when(scored, F.struct((-F.col("_avg")).alias("k"), F.col("_m").alias("m"), "_avg")))
    worst = F.min(F.when(scored, F.struct(F.col("_avg").alias("k"), F.col("_m").alias("m"), "_avg")))
    return monthly.agg(F.count("_m").alias("n_months"), best.alias("b"), worst.alias("w")).select(
        "n_months", F.col("b.m").alias("best_month"), F.col("b._avg").alias("best_otp_pct"),
        F.col("w.m").alias("worst_month"), F.col("w._avg").alias("worst_otp_pct"))


def cause_totals(causes: DataFrame) -> DataFrame:
    """Delays per cause with share of the grand total and the biggest cause."""
    per = causes.groupBy("reporting_category").agg(F.sum("delays").alias("delays"))
    summary = per.agg(F.sum("delays").alias("g"), F.count(F.lit(1)).alias("n"),
                      F.max(F.struct("delays", F.col("reporting_category").alias("c"))).alias("top"))
    grand = summary.select("g").scalar()
    n = summary.select("n").scalar()
    top = summary.select(F.col("top.c")).scalar()
    return per.select(
        "reporting_category",
        F.replace("reporting_category", F.lit(" & Equipment"), F.lit("")).alias("short_name"),
        "delays",
        X.round_half_up(X.safe_ratio(F.col("delays") * 100, grand), 1).alias("pct"),
        (F.col("reporting_category") == top).alias("is_biggest"),
        grand.alias("grand_total"),
        n.alias("n_categories"))


def monthly_cause_mix(causes: DataFrame) -> DataFrame:
    per = causes.groupBy("period", "reporting_category").agg(F.sum("delays").alias("delays"))
    month_total = F.sum("delays").over(Window.partitionBy("period"))
    return per.select("period", "reporting_category", "delays",
                      X.safe_ratio(F.col("delays") * 100, month_total).alias("share"))


def marker_sizes(stations: DataFrame) -> DataFrame:
    return stations.select("gtfs_stop_id", "avg_monthly_ridership",
                           X.marker_size("avg_monthly_ridership").alias("marker_size"))


def line_series(filtered: DataFrame, value: str = "otp_pct") -> DataFrame:
    """One line-chart series per line: its value by period, in period order."""
    return filtered.select("line_name", "period", "division", F.col(value).alias("value")) \
        .orderBy("line_name", "period", "division")
