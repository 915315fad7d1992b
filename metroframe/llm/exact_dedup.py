"""Exact duplicates through an extendible-hash index on shared files.

Every text, with white space normalised, gets a 64-bit key.  Index entries (key, text,
smallest id, rows) are combined within each batch first, so a group of copies reaches
the index as a few entries however many rows it has.  The entries are written to
the shared work folder, with the ids of their rows and the size and digest of the text,
so the documents are read, normalised and hashed only once.  A directory over the leading
key bits doubles until no bucket holds more than ``bucket_bytes`` of entries or it has its
full size, and each bucket is one range of keys owned by one task.  The owner chains entries
of equal key and compares their bytes, so different texts with the same key stay apart.

Defined results: null counts as the empty text; all empty texts are equal.  Of equal
texts the smallest id stays, in each row that has it.  Rows without an id count in the
group, and stay only if no row of it has an id.  Columns other than id and text are not read.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metroframe.llm.intermediate import new_table
from metroframe.llm.textbytes import give_back_memory

#: The directory has at most 2 ** MAX_DEPTH slots, whatever the size of the corpus; buckets are streamed, so they may grow.
MAX_DEPTH = 17
ENTRY = "key bigint, text string, keep_id bigint, group_size bigint"
#: What an entry takes besides its text.
ENTRY_BYTES = 32
#: Stands for a missing id, so that any other is smaller.
NO_ID = (1 << 63) - 1


def normalised(text: Column) -> Column:
    """Each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal texts of a batch as one entry with their smallest id, number and ids."""
    for batch in batches:
        yield from pa.Table.from_batches([batch]).group_by(["key", "text", "text_sha256", "n_bytes"]).aggregate(
            [("id", "min"), ("id", "count"), ("own_id", "list")]).select(
            ["key", "text", "id_min", "id_count", "text_sha256", "n_bytes", "own_id_list"]).rename_columns(
            ["key", "text", "keep_id", "group_size", "text_sha256", "n_bytes", "ids"]).to_batches()


def grow_directory(loads: np.ndarray, capacity: int) -> np.ndarray:
    """Bucket of each directory slot; ``loads`` has the load of each slot of the largest directory allowed.

    Starts with one bucket and splits all overfull ones, doubling the directory each time,
    until none is overfull or the largest directory is reached.
    """
    directory, overfull, used = np.zeros(1, np.int64), np.ones(1, bool), 1
    while len(directory) < len(loads):
        overfull &= loads.reshape(len(directory), -1).sum(axis=1) > capacity
        if not overfull.any():
            break
        directory, overfull = np.repeat(directory, 2), np.repeat(overfull, 2)
        upper = np.flatnonzero(overfull)[1::2]
        directory[upper] = np.arange(used, used + len(upper))
        used += len(upper)
    return directory


def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merges entries of equal bytes; entries must come sorted by key."""
    key, found = None, []

    def closed(rows: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.int64(), pa.int64()))],
            ["key", "text_sha256", "keep_id", "group_size"])

    done: list = []
    for batch in batches:
        for k, text, keep, n in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "keep_id", "group_size"))):
            if k != key:
                done += [(key, hashlib.sha256(t.encode()).hexdigest(), i, m) for t, i, m in found]
                key, found = k, []
            for entry in found:
                if entry[0] == text:
                    entry[1], entry[2] = min(entry[1], keep), entry[2] + n
                    break
            else:
                found.append([text, keep, n])
        if done:
            yield closed(done)
            done = []
    if found:
        yield closed([(key, hashlib.sha256(t.encode()).hexdigest(), i, m) for t, i, m in found])
    del found, done
    give_back_memory()


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     bucket_bytes: int = 32 << 20, key_bits: int = 64) -> DataFrame:
    """One row per document: id, keep_id, group_size, kept, text_sha256 (of the normalised text).

    ``key_bits`` below 64 shortens the keys, which makes unequal texts collide.
    """
    spark = docs.sparkSession
    key = F.shiftleft(F.xxhash64("text"), 64 - key_bits) if key_bits < 64 else F.xxhash64("text")
    index = new_table(spark, "text-index")
    stored = f"{ENTRY}, text_sha256 string, n_bytes int, ids array<{docs.schema[id_col].dataType.simpleString()}>"
    docs.select(F.col(id_col).alias("own_id"), normalised(F.col(text_col)).alias("text")).select(
        key.alias("key"), "text", F.sha2("text", 256).alias("text_sha256"), F.octet_length("text").alias("n_bytes"),
        F.coalesce(F.col("own_id").cast("long"), F.lit(NO_ID)).alias("id"), "own_id") \
        .mapInArrow(combine, stored).write.parquet(index)
    entries = spark.read.schema(stored).parquet(index)

    # At most 16 slots for each bucket that the entries fill.
    load = F.coalesce(F.sum(F.col("n_bytes") + ENTRY_BYTES), F.lit(0)).alias("load")
    depth = min(MAX_DEPTH, 4 + max(0, math.ceil(math.log2(max(1, entries.agg(load).first()["load"]) / bucket_bytes))))
    slot = F.shiftrightunsigned("key", 64 - depth)
    loads = np.zeros(1 << depth, np.int64)
    for filled in entries.groupBy(slot.alias("slot")).agg(load).collect():
        loads[filled["slot"]] = filled["load"]
    directory = grow_directory(loads, bucket_bytes).tolist()
    wide = (1 << depth) // len(directory)
    owner = spark.createDataFrame([(k, b) for k, b in enumerate(directory)], "place long, bucket int")
    groups = (entries.join(F.broadcast(owner), (slot / wide).cast("long") == F.col("place"))
              .select("bucket", *(f.split()[0] for f in ENTRY.split(", ")))
              .repartitionById(max(directory) + 1, "bucket").sortWithinPartitions("key", "keep_id")
              .mapInArrow(chain, "key bigint, text_sha256 string, keep_id bigint, group_size bigint"))

    rows = entries.select(F.explode("ids").alias(id_col), "key", "text_sha256")
    return rows.join(groups, ["key", "text_sha256"]).select(
        id_col, F.nullif("keep_id", F.lit(NO_ID)).alias("keep_id"), "group_size",
        (F.coalesce(F.col(id_col), F.lit(NO_ID)) == F.col("keep_id")).alias("kept"), "text_sha256")
