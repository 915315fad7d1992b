"""Staged tables and marts as jobs over a folder of raw feeds.

Each function takes a session and the folder holding the raw tables and
returns the model as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metroframe.plans.layers import Layers


def stg_terminal_otp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current on-time performance per line, month and day type."""
    return Layers(spark, data_dir).stg_terminal_otp


def stg_customer_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current journey metrics per line, month and period."""
    return Layers(spark, data_dir).stg_customer_journey


def stg_trains_delayed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current delay counts per line, month, day type and cause."""
    return Layers(spark, data_dir).stg_trains_delayed


def stg_wait_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current wait assessment per line, month, day type and period."""
    return Layers(spark, data_dir).stg_wait_assessment


def stg_mdbf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current fleet reliability per car class and month."""
    return Layers(spark, data_dir).stg_mdbf


def stg_station_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ridership per station complex and month."""
    return Layers(spark, data_dir).stg_station_ridership


def stg_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current station dimension with decoded borough and primary route."""
    return Layers(spark, data_dir).stg_stations


def mart_delay_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delays per line and month with trend, change and severity rank."""
    return Layers(spark, data_dir).mart_delay_analysis


def mart_delay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delays per line, month and cause with line and system shares."""
    return Layers(spark, data_dir).mart_delay_causes


def mart_line_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Composite line health per line, month and division."""
    return Layers(spark, data_dir).mart_line_reliability


def mart_time_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday/weekend/overall OTP and journey time per line and month."""
    return Layers(spark, data_dir).mart_time_trends


def mart_station_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: primary route OTP, tier and trailing complex ridership."""
    return Layers(spark, data_dir).mart_station_performance


def mart_ridership_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station complex: baseline vs trailing ridership, recovery percent and tier."""
    return Layers(spark, data_dir).mart_ridership_recovery
