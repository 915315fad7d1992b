"""Parquet table store.

A store is a folder holding one Parquet table per name at ``<root>/<name>.parquet``
(a single file or a folder of part files; Spark reads both the same way).  Raw
feeds, staged tables and marts all live in stores, so the same code reads a
published snapshot and a warehouse that ingestion appends to.

Writes are all or nothing.  Each goes to a folder of its own under
``<root>/<name>.versions`` and counts once a commit record, a single small file,
lists it.  Readers see the latest record's folders only, so a write that stopped
halfway changes nothing and can be repeated.  Replaced folders stay until they are
cleaned up from outside.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from metroframe import spec


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


class Versions:
    """Folders of Parquet files that become visible together, by one commit record each time."""

    SCHEMA = "version bigint, parts array<string>, note string"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def latest(self) -> Row | None:
        """The latest commit record (version, parts, note), or None before the first."""
        try:
            log = self.spark.read.schema(self.SCHEMA).parquet(f"{self.path}/log")
            return log.orderBy(F.desc("version")).first()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def new_part(self) -> str:
        """A fresh folder to write to; invisible until it is published."""
        return f"{self.path}/data-{uuid.uuid4().hex}"

    def publish(self, parts: list[str], note: str | None = None) -> None:
        """Makes exactly these folders the content of the table."""
        last = self.latest()
        record = self.spark.createDataFrame([((last.version if last else 0) + 1, parts, note)], self.SCHEMA)
        record.coalesce(1).write.mode("append").parquet(f"{self.path}/log")


def versions(spark: SparkSession, root: str, name: str) -> Versions:
    return Versions(spark, f"{root.rstrip('/')}/{name}.versions")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table as last committed, or its plain snapshot if nothing was committed yet."""
    last = versions(spark, root, name).latest()
    return spark.read.parquet(*(last.parts if last else [table_path(root, name)]))


class TableStore:
    """Named Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def read_or_none(self, name: str) -> DataFrame | None:
        """The table, or None when it does not exist yet."""
        try:
            return self.read(name)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def exists(self, name: str) -> bool:
        return self.read_or_none(name) is not None

    def append(self, df: DataFrame, name: str) -> None:
        self.swap(df, name, replaced=[])

    def parts(self, name: str) -> list[str]:
        """The folders or files that make up the table now; none when it does not exist."""
        last = versions(self.spark, self.root, name).latest()
        return list(last.parts) if last else [self.path(name)] if self.exists(name) else []

    def swap(self, df: DataFrame, name: str, replaced: list[str]) -> None:
        """Adds ``df`` and drops the ``replaced`` parts in one commit."""
        log = versions(self.spark, self.root, name)
        kept = [p for p in self.parts(name) if p not in replaced]
        df.write.parquet(part := log.new_part())
        log.publish([*kept, part])

    def replace(self, df: DataFrame, name: str, note: str | None = None) -> None:
        log = versions(self.spark, self.root, name)
        df.write.parquet(part := log.new_part())
        log.publish([part], note)


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw feed with its declared columns (plus ``_loaded_at``) in declared order."""
    ds = spec.DATASETS[name]
    df = read_table(spark, root, name)
    return df.select(*ds.column_names, spec.LOADED_AT)
