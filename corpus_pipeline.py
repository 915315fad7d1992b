"""Prepares a corpus for training: documents in, packed training sequences out.

Each stage gets all documents that the one before kept.  Its result is written to the
shared work folder and read again, so a stopped run loses at most one stage and no stage
recomputes an earlier one.  All stages but the last return the columns of their input.

The filtering stages choose documents by id: rows that share an id stay or go together.  Rows
without an id are one document to the quality rules and are never taken for copies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroframe.llm.exact_dedup import exact_duplicates
from metroframe.llm.intermediate import removed_after
from metroframe.llm.near_dedup import near_duplicates
from metroframe.llm.packing import pack_documents
from metroframe.llm.personal_data import find_personal_data
from metroframe.llm.quality_rules import judge
from metroframe.session import new_work_dir


def _only_kept(docs: DataFrame, judged: Callable[[], DataFrame]) -> DataFrame:
    """The documents that are ``kept``; the operator's own tables go as soon as its verdicts are stored."""
    with removed_after(docs.sparkSession):
        kept = judged().where("coalesce(kept, true)").select(F.col("doc_id").alias("kept_id")).checkpoint()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi").select(docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the learned quality rules do not reject."""
    return _only_kept(docs, lambda: judge(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _only_kept(docs, lambda: exact_duplicates(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return _only_kept(docs, lambda: near_duplicates(docs))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind; n_chars follows the text."""
    hidden = find_personal_data(docs.withColumn("doc_id", F.struct(*(c for c in docs.columns if c != "text"))), redact=True)
    whole = hidden.select("doc_id.*", F.col("redacted").alias("text"))
    if "n_chars" in docs.columns:
        whole = whole.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast(docs.schema["n_chars"].dataType))
    return whole.select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token pieces with their places in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stored = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return docs
