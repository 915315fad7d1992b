"""Tables that the corpus operators write on their way to a result, and their removal.

A result is computed when it is read, so an operator can't remove its tables itself.  A
caller that stores the result does, by calling the operator and storing the result
inside ``removed_after``.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from metroframe.session import new_work_dir

_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def new_table(spark: SparkSession, purpose: str) -> str:
    """A fresh path in the shared work folder."""
    path = new_work_dir(spark, purpose)
    made = _made.get()
    if made is not None:
        made.append(path)
    return path


def in_buckets(rows: DataFrame, key: str, purpose: str) -> DataFrame:
    """``rows`` stored in buckets by ``key``, so that later joins by it don't shuffle them again."""
    spark = rows.sparkSession
    path = new_table(spark, purpose)
    name, buckets = path.rsplit("/", 1)[-1].replace("-", "_"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.repartition(buckets, key).write.bucketBy(buckets, key).options(path=path, compression="zstd").format("parquet").saveAsTable(name)
    return spark.table(name)


@contextmanager
def removed_after(spark: SparkSession) -> Iterator[None]:
    """Removes the tables that operators write inside the block when it ends, and no others."""
    made: list[str] = []
    outer = _made.set(made)
    try:
        yield
    finally:
        _made.reset(outer)
        for table in made:
            spark.sql(f"DROP TABLE IF EXISTS {table.rsplit('/', 1)[-1].replace('-', '_')}")
            path = spark._jvm.org.apache.hadoop.fs.Path(table)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
