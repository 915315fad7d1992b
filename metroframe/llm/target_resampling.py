"""Chooses documents that look like a target set, by importance resampling over hashed words.

Every word falls into one of ``BUCKETS`` buckets.  A bucket's gain says how much more often
the target uses it than the corpus does (in thousandths of a nat); a document's weight is
the mean gain of its words.  Noise that depends only on seed and id turns the highest
scores into a random draw without replacement, in proportion to the weights.

Weights come from bit planes: plane i holds bit i of a document's count in each bucket, and
another set of planes holds the gains in two's complement.  The bits that two planes have in
common, times their powers of two, add up to the exact sum of counts times gains.

Defined results: lower-casing covers A-Z only.  A text without words (null included) weighs 0.
Repeated rows are documents of their own, in any order among each other.  A row without an id
gets a weight, but no score, and is not drawn.  Columns other than id and text are not read.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metroframe.llm.intermediate import new_table

BUCKETS = 10_000
_PLANE_BYTES = -(-BUCKETS // 64) * 8
_WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")
_GAP = re.compile(rb"[^0-9A-Za-z\x80-\xff]")
_PIECE = 1 << 20
#: Bit planes are built for so many documents at a time.
_GROUP = 256


def word_buckets(text: bytes) -> Iterator[np.ndarray]:
    """The bucket of every word, for about a megabyte of text at a time."""
    start = 0
    while start < len(text):
        gap = _GAP.search(text, start + _PIECE)
        end = gap.start() if gap else len(text)
        words = _WORDS.findall(text[start:end].lower())
        yield np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % BUCKETS
        start = end


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    return (text.as_py() or b"" for text in batch.column("text").cast(pa.binary()))


def bucket_totals(texts: DataFrame) -> np.ndarray:
    """How many words of a whole table fall into each bucket; one number per bucket reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in _texts(batch):
                for found in word_buckets(text):
                    np.add.at(total, found, 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    totals = np.zeros(BUCKETS, np.int64)
    for row in texts.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row.bucket] = row.n
    return totals


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of the smoothed shares of each bucket, in thousandths, rounded down."""
    s, t = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((int(b) + 1) * s / ((int(a) + 1) * t))) for a, b in zip(corpus, target)])


def gain_planes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bit planes of signed values, and what a bit in each plane is worth (the last one is negative)."""
    width = int(np.abs(values).max()).bit_length() + 1
    bits = (values[None] >> np.arange(width)[:, None]) & 1
    planes = np.zeros((width, _PLANE_BYTES * 8), np.uint8)
    planes[:, :BUCKETS] = bits
    worth = 1 << np.arange(width, dtype=np.int64)
    worth[-1] *= -1
    return np.packbits(planes, axis=1, bitorder="little").view(np.uint64), worth


def summed_gains(owner: np.ndarray, bucket: np.ndarray, count: np.ndarray, documents: int,
                 planes: np.ndarray, worth: np.ndarray) -> np.ndarray:
    """Sum of count times gain for each document; each pair of owner and bucket comes once."""
    total = np.zeros(documents, np.int64)
    place, bit = owner * _PLANE_BYTES + bucket // 8, 1 << (bucket % 8)
    for i in range(int(count.max(initial=0)).bit_length()):
        there = (count >> i) & 1 == 1
        plane = np.bincount(place[there], bit[there], documents * _PLANE_BYTES).astype(np.uint8)
        plane = plane.reshape(documents, _PLANE_BYTES).view(np.uint64)
        for gain, value in zip(planes, worth):
            total += np.bitwise_count(plane & gain).sum(axis=1, dtype=np.int64) * (value << i)
    return total


def weights(texts: DataFrame, values: np.ndarray) -> DataFrame:
    """id, n_features and weight of every text."""
    planes, worth = gain_planes(values)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, _GROUP):
                part = batch.slice(first, _GROUP)
                keys, counts, n = [], [], np.zeros(part.num_rows, np.int64)
                for k, text in enumerate(_texts(part)):
                    pieces = [np.unique(found, return_counts=True) for found in word_buckets(text)]
                    if len(pieces) > 1:
                        total = np.zeros(BUCKETS, np.int64)
                        for bucket, count in pieces:
                            total[bucket] += count
                        pieces = [(np.flatnonzero(total), total[total > 0])]
                    for bucket, count in pieces:
                        keys.append(bucket + k * BUCKETS)
                        counts.append(count)
                        n[k] = count.sum()
                key = np.concatenate(keys) if keys else np.zeros(0, np.int64)
                count = np.concatenate(counts) if counts else np.zeros(0, np.int64)
                total = summed_gains(key // BUCKETS, key % BUCKETS, count, len(n), planes, worth)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(n), pa.array(total // np.maximum(n, 1))],
                                                 ["id", "n_features", "weight"])

    return texts.mapInArrow(weigh, "id bigint, n_features bigint, weight bigint")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_features, weight, score, and rank (from 1) if it is drawn.

    ``percent`` of the documents with at least ``min_words`` words are drawn; ties go to the smaller id.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    wanted = bucket_totals(target.select(F.col(text_col).alias("text")))
    stored = new_table(spark, "weights")
    weights(texts, gains(bucket_totals(texts.select("text")), wanted)).write.parquet(stored)

    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    scored = spark.read.parquet(stored).withColumn("score", F.col("weight") + noise).withColumn(
        "able", (F.col("n_features") >= min_words) & F.col("score").isNotNull())
    # Scores are whole numbers in a narrow range, so one row for each is a small table at any corpus size.
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    starts = scored.where("able").groupBy("score").agg(F.count("*").alias("n")).select(
        "score", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("start"),
        F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("drawn"), F.lit(True).alias("able"))
    place = F.col("start") + F.row_number().over(Window.partitionBy("able", "score").orderBy("id"))
    return scored.join(starts, ["able", "score"], "left").withColumn("place", place).select(
        F.col("id").alias(id_col), "n_features", "weight", "score", F.when(F.col("place") <= F.col("drawn"), F.col("place")).alias("rank"))
