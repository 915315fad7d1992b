"""Dashboard, recovery, scorecard and anomaly jobs over a folder of raw feeds.

Every function takes a session and the raw-feed folder; dashboard filters are
keyword arguments (lines: empty means all; start/end: inclusive periods).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroframe.operators import anomalies as A
from metroframe.operators import recovery as R
from metroframe.operators import scorecards as SC
from metroframe.operators import serving as V
from metroframe.plans.layers import Layers


# Recovery ---------------------------------------------------------------

def recovery_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """System-wide ridership recovery percent."""
    return R.system(Layers(spark, data_dir).mart_ridership_recovery)


def recovery_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recovery per borough, ranked highest first."""
    return R.by_borough(Layers(spark, data_dir).mart_ridership_recovery)


def recovery_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station complexes per recovery tier."""
    return R.tier_counts(Layers(spark, data_dir).mart_ridership_recovery)


def recovery_top_bottom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five best and five worst recovering complexes."""
    return R.top_bottom(Layers(spark, data_dir).mart_ridership_recovery)


def recovery_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline recovery figures."""
    return R.kpis(Layers(spark, data_dir).mart_ridership_recovery)


def recovery_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complex map points with a clamped colour value."""
    return R.map_points(Layers(spark, data_dir).mart_ridership_recovery)


def recovery_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight least and eight most recovered complexes."""
    return R.extremes(Layers(spark, data_dir).mart_ridership_recovery)


# Line performance ---------------------------------------------------------

def dashboard_line_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted lines and the period bounds for the dashboard filters."""
    return V.line_options(Layers(spark, data_dir).mart_line_reliability)


def reliability_filtered(spark: SparkSession, data_dir: str, lines: Sequence[str] = (),
                         start=None, end=None) -> DataFrame:
    """Line reliability rows for chosen lines and an inclusive period range, ordered by period."""
    return _filtered(spark, data_dir, lines, start, end).orderBy(
        F.col("period").asc_nulls_first(), "line_name", "division")


def _filtered(spark, data_dir, lines, start, end) -> DataFrame:
    return V.filter_lines_dates(Layers(spark, data_dir).mart_line_reliability, lines, start, end)


def kpi_snapshot(spark: SparkSession, data_dir: str, lines: Sequence[str] = (), start=None,
                 end=None) -> DataFrame:
    """Headline KPIs at the latest period in view."""
    return V.kpi_snapshot(_filtered(spark, data_dir, lines, start, end))


def line_ranking_latest(spark: SparkSession, data_dir: str, lines: Sequence[str] = (), start=None,
                        end=None) -> DataFrame:
    """Lines ranked by OTP at the latest period in view."""
    return V.line_ranking(_filtered(spark, data_dir, lines, start, end))


def latest_month_detail(spark: SparkSession, data_dir: str, lines: Sequence[str] = (), start=None,
                        end=None) -> DataFrame:
    """Latest-period detail table ordered by health score."""
    return V.latest_detail(_filtered(spark, data_dir, lines, start, end))


def station_tier_counts(spark: SparkSession, data_dir: str, lines: Sequence[str] = ()) -> DataFrame:
    """Stations per reliability tier for the selected lines."""
    layers = Layers(spark, data_dir)
    return V.station_tiers(layers.mart_station_performance, layers.mart_line_reliability, lines)


def station_marker_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map marker size per station from its complex's ridership."""
    return V.marker_sizes(Layers(spark, data_dir).mart_station_performance)


# Time trends ----------------------------------------------------------------

def _trends(spark, data_dir, lines, start, end) -> DataFrame:
    return V.filter_lines_dates(Layers(spark, data_dir).mart_time_trends, lines, start, end)


def otp_heatmap_pivot(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None,
                      lines: Sequence[str] = (), start=None, end=None) -> DataFrame:
    """Line x month grid of mean overall OTP (default: the last six months in view)."""
    trends = _trends(spark, data_dir, lines, start, end)
    if months is None:
        months = V.last_months(trends, 6)
    return V.otp_heatmap(trends, months)


def cjt_peak_offpeak_by_line(spark: SparkSession, data_dir: str, lines: Sequence[str] = (), start=None,
                             end=None) -> DataFrame:
    """Mean peak and off-peak journey-time score per line."""
    return V.cjt_by_line(_trends(spark, data_dir, lines, start, end))


def otp_year_over_year(spark: SparkSession, data_dir: str, lines: Sequence[str] = (), start=None,
                       end=None) -> DataFrame:
    """Mean overall OTP of the latest calendar month in each year."""
    return V.year_over_year(_trends(spark, data_dir, lines, start, end))


def best_worst_month(spark: SparkSession, data_dir: str, lines: Sequence[str] = (), start=None,
                     end=None) -> DataFrame:
    """Best and worst month by mean overall OTP."""
    return V.best_worst_month(_trends(spark, data_dir, lines, start, end))


# Delay causes ---------------------------------------------------------------

def cause_totals(spark: SparkSession, data_dir: str, lines: Sequence[str] = ()) -> DataFrame:
    """Delays per cause with share of all delays and the biggest cause."""
    return V.cause_totals(V.filter_lines(Layers(spark, data_dir).mart_delay_causes, lines))


def monthly_cause_mix(spark: SparkSession, data_dir: str, lines: Sequence[str] = ()) -> DataFrame:
    """Each cause's share of each month's delays."""
    return V.monthly_cause_mix(V.filter_lines(Layers(spark, data_dir).mart_delay_causes, lines))


# Scorecards -------------------------------------------------------------------

def line_month_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reliability, delay totals, severity and top cause per line-month."""
    layers = Layers(spark, data_dir)
    return SC.line_month(layers.mart_line_reliability, layers.mart_delay_analysis, layers.mart_delay_causes)


def borough_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station tiers and ridership recovery per borough."""
    layers = Layers(spark, data_dir)
    return SC.borough(layers.mart_station_performance, layers.mart_ridership_recovery)


def ridership_weighted_otp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger-weighted and plain mean OTP per month."""
    return SC.weighted_otp(Layers(spark, data_dir).mart_line_reliability)


# Anomalies ---------------------------------------------------------------------

def otp_robust_z(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust z-score of every line-month OTP against its line's history."""
    return A.robust_z(Layers(spark, data_dir).mart_line_reliability)


def otp_robust_z_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust z-score with sketch medians for very long series."""
    return A.robust_z_approx(Layers(spark, data_dir).mart_line_reliability)


def otp_anomalies(spark: SparkSession, data_dir: str, z_threshold: float = 3.5,
                  min_dev: float = 8.0) -> DataFrame:
    """Flagged line-months with their known service event, worst first."""
    layers = Layers(spark, data_dir)
    return A.flag(A.robust_z(layers.mart_line_reliability), layers.table("service_events"),
                  z_threshold, min_dev)


def anomaly_summary(spark: SparkSession, data_dir: str, z_threshold: float = 3.5,
                    min_dev: float = 8.0) -> DataFrame:
    """Rows scored, rows flagged and flags matched to events."""
    layers = Layers(spark, data_dir)
    scored = A.robust_z(layers.mart_line_reliability)
    return A.summary(scored, A.flag(scored, layers.table("service_events"), z_threshold, min_dev), z_threshold)


def line_otp_series(spark: SparkSession, data_dir: str, lines: Sequence[str] = (), start=None,
                    end=None) -> DataFrame:
    """Weekday OTP series per line for the line-performance chart."""
    return V.line_series(_filtered(spark, data_dir, lines, start, end), "otp_pct")


def rolling_otp_series(spark: SparkSession, data_dir: str, lines: Sequence[str] = (), start=None,
                       end=None) -> DataFrame:
    """Rolling three-month OTP series per line for the time-trend chart."""
    return V.line_series(_trends(spark, data_dir, lines, start, end).withColumn("division", F.lit(None)
                                                                                .cast("string")),
                         "rolling_3mo_otp_pct")


def station_otp_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: latest weekday OTP over all its daytime routes (mean and worst route)."""
    layers = Layers(spark, data_dir)
    return SC.station_routes_otp(layers.stg_stations, layers.stg_terminal_otp, layers.latest_month("terminal_otp"))


def delay_cause_trend_by_line(spark: SparkSession, data_dir: str, months: int = 12) -> DataFrame:
    """Per line and cause: trailing-year delays against the year before."""
    layers = Layers(spark, data_dir)
    causes = layers.mart_delay_causes
    return SC.cause_trend(causes, causes.agg(F.max("period")).scalar(), months)


def anomaly_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay causes behind each unusually bad line-month."""
    layers = Layers(spark, data_dir)
    return A.causes(A.robust_z(layers.mart_line_reliability), layers.mart_delay_causes)


def rider_time_lost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger hours lost per line and month."""
    return SC.rider_time_lost(Layers(spark, data_dir).stg_customer_journey)
