"""Reports and forecasts over a folder of raw feeds."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroframe import spec
from metroframe.functions import exprs as X
from metroframe.operators import coverage, known, nearest, prediction, shifts, totals
from metroframe.operators.dedupe import keep_latest
from metroframe.operators.staging import stage_stations, stage_trains_delayed
from metroframe.plans.layers import Layers
from metroframe.session import work_root

log = logging.getLogger(__name__)
_LINE_FEEDS = ("terminal_otp", "customer_journey", "trains_delayed", "wait_assessment")


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    work_root(spark)
    return prediction.predict(layers.mart_delay_analysis, layers.mart_line_reliability).checkpoint()


def delay_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's delays of the last twelve months, as predicted from the months before; logs how good that was."""
    found = _predictions(spark, data_dir)
    score = prediction.accuracy(found).first()
    log.info("mean absolute error over %s rows: model %s, seasonal-naive %s", score.n_rows, score.model_mae, score.naive_mae)
    return found.drop("naive_delays")


def delay_prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute errors of the delay prediction and of the seasonal-naive forecast."""
    return prediction.accuracy(_predictions(spark, data_dir))


def panel_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """The driver study's panel with the figures known when each month began."""
    layers = Layers(spark, data_dir)
    return known.panel_as_known(*map(layers.raw, ("terminal_otp", "wait_assessment", "customer_journey", "mdbf")))


def delay_totals_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay totals of the system, its divisions, lines and causes; of equally late loads, the most delays count."""
    raw = Layers(spark, data_dir).raw("trains_delayed").where("line is not null").withColumn("delays", X.nan_to_null("delays"))
    return totals.delay_totals(stage_trains_delayed(keep_latest(raw, spec.DATASETS["trains_delayed"].key, ["delays", "division"])))


def nearest_accessible_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's nearest fully accessible one; of equally late loads of a stop, the greatest station id counts."""
    raw = Layers(spark, data_dir).raw("stations").dropna(subset=["gtfs_stop_id"]).where("gtfs_latitude is not null and gtfs_longitude is not null")
    rest = [c for c in spec.DATASETS["stations"].column_names if c not in ("gtfs_stop_id", "station_id")]
    return nearest.nearest_accessible(stage_stations(keep_latest(raw, ["gtfs_stop_id"], ["station_id", *rest])))


def otp_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a line's weekday punctuality moved to a lasting new level."""
    return shifts.otp_level_shifts(Layers(spark, data_dir).stg_terminal_otp)


def joint_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Times in which at least two feeds of a line miss data at once."""
    layers = Layers(spark, data_dir)
    return coverage.joint_outages(coverage.gaps([
        coverage.reported_months(layers.mart_input(feed), feed, "line_name") for feed in _LINE_FEEDS]))
