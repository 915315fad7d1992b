"""Landing-folder sources: fetched JSON pages and CSV files as landed records.

A fetch of one feed leaves files in a landing folder: JSON pages (JSON lines,
or arrays with ``multi_line``) whose objects carry the feed's column names,
or CSV files with raw title-case headers.  Both readers keep every value as
text and turn each row into a landed record: feed, source format, file name,
row position in the file and a JSON payload.  The records then go through the
same conforming as any other landed record.

Row positions come from ``monotonically_increasing_id``, which grows with the
file offset within a file, ranked per file; the ranking window is partitioned
by file.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metroframe import spec

_ORDINAL = "__ordinal"


def _as_landed(rows: DataFrame, feed: str, source_format: str, fetched_at: dt.datetime | None) -> DataFrame:
    fields = [c for c in rows.columns if c != _ORDINAL and c != "__file"]
    by_file = Window.partitionBy("__file").orderBy(_ORDINAL)
    fetched = F.lit(fetched_at) if fetched_at is not None else F.current_timestamp()
    return rows.select(
        F.col(_ORDINAL).alias("record_id"),
        F.lit(feed).alias("feed"),
        F.lit(source_format).alias("source_format"),
        F.col("__file").alias("file_name"),
        (F.row_number().over(by_file) - 1).cast("bigint").alias("row_no"),
        fetched.cast("timestamp").alias("fetched_at"),
        F.to_json(F.struct(*[F.col(f"`{c}`") for c in fields])).alias("payload"),
    )


def read_json_pages(spark: SparkSession, path: str, feed: str, multi_line: bool = False,
                    fetched_at: dt.datetime | None = None) -> DataFrame:
    """JSON pages of one feed as landed records; values are read as text, extra fields dropped."""
    ds = spec.DATASETS[feed]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ds.column_names])
    rows = (spark.read.schema(schema).option("multiLine", multi_line).json(path)
            .withColumn("__file", F.input_file_name())
            .withColumn(_ORDINAL, F.monotonically_increasing_id()))
    return _as_landed(rows, feed, "json", fetched_at)


def read_csv_files(spark: SparkSession, path: str, feed: str,
                   fetched_at: dt.datetime | None = None) -> DataFrame:
    """CSV files of one feed as landed records; headers are normalised, every value stays text.

    Columns are matched by each file's own header, so files may order them differently.
    Files with the same header are read together.
    """
    ds = spec.DATASETS[feed]
    first_lines = (spark.read.text(path).select("_metadata.file_path", "_metadata.file_block_start", "value",
                                                F.monotonically_increasing_id().alias("at"))
                   .where("file_block_start = 0").groupBy("file_path").agg(F.min_by("value", "at").alias("header")))
    alike = first_lines.groupBy("header").agg(F.sort_array(F.collect_list("file_path")).alias("files")).collect()
    parts = []
    for row in sorted(alike, key=lambda r: r.files):
        raw = spark.read.option("header", True).option("inferSchema", False).csv(row.files)
        place = {_clean(c): f"_c{k}" for k, c in enumerate(raw.columns)}
        values = raw.toDF(*(f"_c{k}" for k in range(len(raw.columns))))
        parts.append(values.select(*(F.col(place[c]).alias(c) if c in place else F.lit(None).cast("string").alias(c)
                                     for c in ds.column_names), F.input_file_name().alias("__file")))
    empty = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in (*ds.column_names, "__file")))
    rows = reduce(DataFrame.union, parts, empty).withColumn(_ORDINAL, F.monotonically_increasing_id())
    return _as_landed(rows, feed, "csv", fetched_at)


def _clean(header: str) -> str:
    """Header normalisation for column names (as landed payload keys are normalised)."""
    return header.strip().lower().replace(" ", "_")

