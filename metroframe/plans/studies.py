"""Study jobs: drivers, forecast, anomalies and recovery, and their publication.

Each study result is published as a one-row JSON document (nested fields) in a
publish folder, replacing the previous one; the insights reader treats a
missing document as empty.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from metroframe.operators import anomalies as A
from metroframe.operators import drivers as DR
from metroframe.operators import forecast as FC
from metroframe.operators import recovery as R
from metroframe.plans.layers import Layers
from metroframe.session import new_work_dir

log = logging.getLogger(__name__)

STUDIES = ("drivers", "forecast", "anomalies", "recovery")


# Drivers -----------------------------------------------------------------------

def drivers_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete-case line-month panel for the driver regression."""
    return DR.panel(Layers(spark, data_dir).mart_line_reliability)


def drivers_panel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept and dropped rows of the driver panel."""
    return DR.panel_counts(Layers(spark, data_dir).mart_line_reliability)


def drivers_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised OLS of OTP on ridership, wait assessment and fleet reliability."""
    return DR.regression(spark, drivers_panel(spark, data_dir))


def drivers_cv_r2(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Five-fold cross-validated R squared of the driver regression."""
    return DR.cross_validated_r2(spark, drivers_panel(spark, data_dir), folds)


def ridership_otp_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of monthly system passengers with monthly mean OTP."""
    return DR.system_correlation(Layers(spark, data_dir).mart_line_reliability)


# Forecast ----------------------------------------------------------------------

def _series(spark, data_dir) -> DataFrame:
    return FC.series(Layers(spark, data_dir).mart_line_reliability)


def seasonal_naive_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line: MAE and RMSE of the same-month-last-year forecast over nine steps."""
    return FC.naive_backtest(_series(spark, data_dir))


def holt_winters_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line: rolling-origin Holt-Winters and seasonal-naive errors."""
    return FC.holt_winters_backtest(FC.holt_winters_steps(_series(spark, data_dir)))


def forecast_backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Macro-mean errors of both methods, smoothing wins and the verdict."""
    return FC.backtest_summary(holt_winters_backtest(spark, data_dir))


def forward_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-month forecast for the example line."""
    return FC.forward(_series(spark, data_dir))


# Publication -------------------------------------------------------------------

def _drivers_doc(spark, layers: Layers) -> DataFrame:
    """One row per driver, with how well all drivers together explain punctuality."""
    panel = DR.panel(layers.mart_line_reliability)
    meaning = F.create_map(*[F.lit(x) for pair in DR.LABELS.items() for x in pair])
    unseen = DR.cross_validated_r2(spark, panel)
    return DR.regression(spark, panel).select(
        F.col("feature").alias("driver"), meaning[F.col("feature")].alias("meaning"), F.col("driver_rank").alias("place"),
        F.round("std_coef", 3).alias("effect"), F.round("corr_with_otp", 3).alias("correlation"), F.round("p_value", 4).alias("chance"),
        F.round("r_squared", 3).alias("explained"),
        F.round(unseen.select("cv_r_squared_mean").scalar(), 3).alias("explained_unseen"),
        F.round(unseen.select("cv_r_squared_std").scalar(), 3).alias("explained_unseen_spread"),
        F.col("n_observations").alias("line_months"))


def _forecast_doc(spark, layers: Layers) -> DataFrame:
    """One row per method: its errors, the lines it forecasts best, and for smoothing the months ahead."""
    s = FC.series(layers.mart_line_reliability)
    if FC.eligible(s).isEmpty():
        raise ValueError("no line has enough history since the regime start to backtest")
    ahead = FC.forward(s).agg(F.array_sort(F.collect_list(F.struct("month", "line_name", "forecast_otp_pct"))).alias("a"))
    method = lambda name, short, lines_won, outlook: F.struct(
        F.lit(name).alias("method"), F.round(f"{short}_mae", 2).alias("typical_error"), F.round(f"{short}_rmse", 2).alias("squared_error"),
        lines_won.alias("lines_won"), outlook.alias("outlook"))
    months = ahead.select("a").scalar()
    return FC.backtest_summary(FC.holt_winters_backtest(FC.holt_winters_steps(s))).select(
        F.inline(F.array(method("smoothing", "hw", F.col("hw_wins"), months),
                         method("seasonal_naive", "naive", F.col("n_lines") - F.col("hw_wins"), F.slice(months, 1, 0)))),
        F.col("n_lines").alias("lines"), F.col("verdict").alias("better_method"))


def _anomalies_doc(spark, layers: Layers, top: int = 25) -> DataFrame:
    scored = A.robust_z(layers.mart_line_reliability)
    flagged = A.flag(scored, layers.table("service_events"))
    summ = A.summary(scored, flagged)
    item = F.struct("anomaly_rank", F.col("line_name").alias("line"), "month",
                    F.round("otp_pct", 1).alias("otp_pct"), F.round("z", 2).alias("z"), "direction", "event")
    tops = flagged.where(F.col("anomaly_rank") <= top).agg(F.array_sort(F.collect_list(item)).alias("t"))
    return summ.select("*", tops.select("t").scalar().alias("top_anomalies"))


def _recovery_doc(spark, layers: Layers) -> DataFrame:
    mart = layers.mart_ridership_recovery
    sys_pct = R.system(mart)
    boroughs = R.by_borough(mart).agg(F.array_sort(F.collect_list(
        F.struct("borough_rank", "borough", "n_complexes", "recovery_pct"))).alias("b"))
    tiers = R.tier_counts(mart).agg(F.collect_list(F.struct("recovery_tier", "complexes")).alias("t"))
    tb = R.top_bottom(mart).agg(F.array_sort(F.collect_list(
        F.struct("list", "position", "station_complex_id", "station_complex", "recovery_pct"))).alias("x"))
    return sys_pct.select("n_complexes", "system_recovery_pct",
                          boroughs.select("b").scalar().alias("by_borough"),
                          tiers.select("t").scalar().alias("tiers"),
                          tb.select("x").scalar().alias("top_bottom"))


_DOCS = {"drivers": _drivers_doc, "forecast": _forecast_doc, "anomalies": _anomalies_doc,
         "recovery": _recovery_doc}


def doc_path(publish_dir: str, study: str) -> str:
    return f"{publish_dir.rstrip('/')}/{study}.json"


def publish_studies(spark: SparkSession, data_dir: str, publish_dir: str,
                    studies=STUDIES) -> list[tuple[str, str]]:
    """Run each study with failure isolation; write one document per successful study."""
    layers = Layers(spark, data_dir)
    # Three studies read the line reliability mart (lines x months rows): keep it once.
    shared = layers.mart_line_reliability.persist(StorageLevel.MEMORY_AND_DISK)
    statuses = []
    try:
        for study in studies:
            try:
                doc = _DOCS[study](spark, layers)
                doc.coalesce(1).write.mode("overwrite").json(doc_path(publish_dir, study))
                statuses.append((study, "ok"))
            except Exception as exc:  # one failed study must not stop the others
                log.error("study %s failed: %s", study, exc)
                statuses.append((study, "failed"))
    finally:
        shared.unpersist()
    return statuses


def run_studies(spark: SparkSession, data_dir: str, publish_dir: str | None = None) -> DataFrame:
    """Run the four studies in order; one row per study with status 'ok' or 'failed'."""
    publish_dir = publish_dir or new_work_dir(spark, "studies")
    statuses = publish_studies(spark, data_dir, publish_dir)
    return spark.createDataFrame(statuses, "study string, status string")


def read_doc(spark: SparkSession, publish_dir: str, study: str) -> DataFrame | None:
    """A published document, or None when it is missing."""
    try:
        df = spark.read.json(doc_path(publish_dir, study))
        return df if df.columns else None
    except AnalysisException:
        return None


INSIGHT_SCHEMA = T.StructType([
    T.StructField("section", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("item", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("detail", T.StringType()),
])


def _entry(position: int, item: str, value, detail):
    return F.struct(F.lit(position).alias("p"), F.lit(item).alias("i"), value.cast("double").alias("v"),
                    detail.alias("d"))


def insights(spark: SparkSession, publish_dir: str, anomalies_shown: int = 12) -> DataFrame:
    """Rows for the insights view from the published documents.

    Sections: 'driver' (ranked drivers, weakest first), 'forecast' (summary
    figures and verdict), 'anomaly' (the first anomalies, a blank event shown
    as an em dash).  Missing documents contribute no rows.
    """
    parts = []
    drivers = read_doc(spark, publish_dir, "drivers")
    if drivers is not None:
        weakest_first = F.max("place").over(Window.partitionBy()) - F.col("place") + 1  # over a few rows
        parts.append(drivers.select(F.lit("driver").alias("section"), weakest_first.cast("int").alias("position"), F.col("driver").alias("item"),
                                    F.col("effect").cast("double").alias("value"), F.col("meaning").alias("detail")).orderBy("position"))
    forecast = read_doc(spark, publish_dir, "forecast")
    if forecast is not None:
        smoothing = F.col("method") == "smoothing"
        won = _entry(3, "holt_winters_wins", F.col("lines_won"), F.concat(F.col("lines").cast("string"), F.lit(" lines")))
        rows = F.when(smoothing, F.array(_entry(1, "holt_winters_mae", F.col("typical_error"), F.col("better_method")), won)).otherwise(
            F.array(_entry(2, "seasonal_naive_mae", F.col("typical_error"), F.col("better_method"))))
        parts.append(forecast.select(F.explode(rows).alias("r")).select(
            F.lit("forecast").alias("section"), F.col("r.p").cast("int").alias("position"),
            F.col("r.i").alias("item"), F.col("r.v").alias("value"), F.col("r.d").alias("detail")))
    anomalies = read_doc(spark, publish_dir, "anomalies")
    if anomalies is not None and "top_anomalies" in anomalies.columns:
        top = anomalies.select(F.explode(F.slice("top_anomalies", 1, anomalies_shown)).alias("a"))
        parts.append(top.select(
            F.lit("anomaly").alias("section"), F.col("a.anomaly_rank").cast("int").alias("position"),
            F.concat_ws(" ", F.col("a.line"), F.col("a.month")).alias("item"),
            F.col("a.z").cast("double").alias("value"),
            F.coalesce(F.col("a.event"), F.lit("—")).alias("detail")))
    out = spark.createDataFrame([], INSIGHT_SCHEMA)
    for p in parts:
        out = out.unionByName(p)
    return out


def published_insights(spark: SparkSession, data_dir: str, publish_dir: str | None = None) -> DataFrame:
    """Publish the studies (into a fresh folder unless one is given) and read them back."""
    if publish_dir is None:
        publish_dir = new_work_dir(spark, "studies")
        publish_studies(spark, data_dir, publish_dir)
    return insights(spark, publish_dir)
