"""Corpus jobs over a folder of tables: each reads its table, applies one operator and
returns one row per document, page, conversation or piece, with digests of the texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroframe.llm.byte_bpe import encode_documents
from metroframe.llm.exact_dedup import exact_duplicates
from metroframe.llm.fill_in_middle import fill_in_middle, restored
from metroframe.llm.license_scan import license_scan
from metroframe.llm.near_dedup import near_duplicates
from metroframe.llm.packing import pack_documents
from metroframe.llm.page_text import extract_text
from metroframe.llm.personal_data import BASE_KINDS, find_personal_data
from metroframe.llm.quality_rules import judge
from metroframe.llm.repeated_spans import remove_repeated_spans
from metroframe.llm.repeats import remove_repeats
from metroframe.llm.target_resampling import resample


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind and the places of all spans."""
    found = find_personal_data(_table(spark, folder, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["base"])
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements in every document."""
    return license_scan(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces with their places in training sequences of 4096 tokens."""
    return pack_documents(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates(_table(spark, folder, "documents"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays for each document, of those with equal text."""
    return exact_duplicates(_table(spark, folder, "documents"))


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level token ids of every document, there and back, as digests."""
    coded = encode_documents(_table(spark, folder, "documents"), with_decoded=True)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(_table(spark, folder, "pages").select("page_id", "url", "html")).withColumn(
        "n_chars", F.length("text").cast("long"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether the learned rules keep it."""
    judged = judge(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur elsewhere."""
    sizes, left = remove_repeats(_table(spark, folder, "documents"))
    changed = left.select("key", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
    return sizes.join(changed, "key", "left").select(
        F.col("id").alias("doc_id"), "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"), F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its rank if it is drawn."""
    return resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of the example and of the text restored from it."""
    made = fill_in_middle(_table(spark, folder, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(made.form, made.output), 256).alias("restored_sha256"))


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without runs of 13 words that an earlier document has."""
    every, left = remove_repeated_spans(_table(spark, folder, "documents"))
    changed = left.select("key", "n_removed", F.sha2("text", 256).alias("left_sha256"))
    whole = every.select("key", F.col("id").alias("doc_id"), "n_words", F.sha2("text", 256).alias("whole_sha256"))
    return whole.join(changed, "key", "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("left_sha256", "whole_sha256").alias("kept_sha256"))
