"""Streaming quality monitor as a job over a folder of landed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metroframe.session import new_work_dir
from metroframe.sources.tables import table_path
from metroframe.streaming import quality_monitor as QM


def stream_quality_monitor(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the landed records once through the monitor and return the running counts."""
    work = work_dir or new_work_dir(spark, "quality-monitor")
    result = f"{work}/counts.parquet"
    query = QM.start(spark, table_path(data_dir, "landed_rows"), result, f"{work}/checkpoint")
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(result)
