"""Removes passages that occur more than once in a corpus, by sorting suffixes.

A byte goes when it lies in a stretch of ``length`` bytes that also starts somewhere else.
Sorting a suffix for every byte would multiply the corpus, so suffixes are sampled:
each stretch of ``length`` bytes contains one content-defined anchor (the gram with the
smallest hash), and equal stretches have it at the same place.  The sampled suffixes are
range-partitioned by their leading tokens with splitters that Spark samples, sorted
token by token within each range and compared with their neighbours, also across the
ranges' borders.  A token stands for a hashed block of bytes.

One pass settles most anchors: either the anchor's gram is unique, or everything it
stands for occurs twice.  Only where a repeated passage begins or ends, finer suffixes
are sorted in two further passes, down to single bytes, so the result is exact.

Defined results: null counts as the empty text; texts shorter than ``length`` lose nothing.
Matches never cross documents.  Every row counts as a document of its own, also when its id is
null or repeated.  Columns other than id and text are not read.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroframe.llm.intermediate import new_table
from metroframe.llm.textbytes import Texts, mix, signed, slices

#: Stretches of this many neighbouring starts are compared together in the second pass.
NODE = 16
_LOW = np.uint64(0xFFFFFFFF)
_RUN = pa.list_(pa.struct([(c, pa.int64()) for c in ("k1", "k2", "anchor", "lo", "hi")]))
RUN_TYPE = "array<struct<k1:bigint,k2:bigint,anchor:bigint,lo:bigint,hi:bigint>>"


def anchors(texts: Texts, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """The runs of starts that share an anchor: text, anchor, first start, last start (places in the slice)."""
    n, width = len(texts.data), length - gram + 1
    ends = np.repeat(texts.bounds[1:], np.diff(texts.bounds))
    starts = np.flatnonzero(np.arange(n) + length <= ends)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 4
    at = np.arange(n - gram + 1)
    keys = texts.hashes(at, at + gram) & ~_LOW | at.astype(np.uint64)
    blocks = np.full(-(-len(keys) // width) * width, ~np.uint64(0))
    blocks[:len(keys)] = keys
    blocks = blocks.reshape(-1, width)
    to_left = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    to_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    chosen = (np.minimum(to_right[starts], to_left[starts + width - 1]) & _LOW).astype(np.int64)
    owner = np.searchsorted(texts.bounds, starts, "right") - 1
    new = np.flatnonzero(np.diff(chosen, prepend=-1) | np.diff(owner, prepend=-1))
    last = np.append(new[1:], len(starts)) - 1
    return owner[new], chosen[new], starts[new], starts[last]


def _structs(fields: tuple[np.ndarray, ...], counts: np.ndarray) -> pa.Array:
    """One list of runs per text; ``fields`` in the order of _RUN."""
    items = pa.StructArray.from_arrays([pa.array(f, pa.int64()) for f in fields], fields=list(_RUN.value_type))
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), items)


def first_pass(docs: DataFrame, length: int, gram: int) -> DataFrame:
    """Per row (key, id, text): also size, digest and the text's sampled suffixes with their leading tokens."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = Texts(batch.column("text"))
            owner, anchor, lo, hi = anchors(texts, length, gram)
            k1, k2 = texts.hashes(anchor, anchor + gram), texts.hashes(lo, hi + length)
            base = texts.bounds[owner]
            runs = _structs((signed(k1), signed(k2), anchor - base, lo - base, hi - base), np.bincount(owner, minlength=len(texts)))
            whole = [hashlib.sha256(texts.data[a:b]).hexdigest() for a, b in zip(texts.bounds, texts.bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["key", "id", "text"]).columns, pa.array(np.diff(texts.bounds)), pa.array(whole, pa.string()), runs],
                ["key", "id", "text", "n_bytes", "whole_sha256", "runs"])

    return docs.mapInArrow(sample, f"key bigint, id bigint, text string, n_bytes bigint, whole_sha256 string, runs {RUN_TYPE}")


def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Marks rows whose tokens equal those of the row before or after; rows must come sorted.

    some: the first token is shared; every: both are; head: first of its equals; border:
    first or last row of the range.
    """

    def marked(batch: pa.RecordBatch, before: tuple | None, after: tuple | None) -> pa.RecordBatch:
        k1, k2 = batch.column("k1").to_numpy(), batch.column("k2").to_numpy()
        near1, near2 = np.zeros(len(k1) + 1, bool), np.zeros(len(k1) + 1, bool)
        near1[1:-1] = k1[1:] == k1[:-1]
        near2[1:-1] = near1[1:-1] & (k2[1:] == k2[:-1])
        for place, other, row in ((0, before, 0), (-1, after, -1)):
            if other:
                near1[place] = other[0] == k1[row]
                near2[place] = near1[place] and other[1] == k2[row]
        border = np.zeros(len(k1), bool)
        border[0] |= before is None
        border[-1] |= after is None
        marks = (near1[1:] | near1[:-1], near2[1:] | near2[:-1], ~near2[:-1], border)
        return pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, marks)],
                                          [*batch.schema.names, "some", "every", "head", "border"])

    held, before = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        if held is not None:
            yield marked(held, before, tuple(batch.column(c)[0].as_py() for c in ("k1", "k2")))
            before = tuple(held.column(c)[-1].as_py() for c in ("k1", "k2"))
        held = batch
    if held is not None:
        yield marked(held, before, None)


def compared(suffixes: DataFrame) -> DataFrame:
    """``suffixes`` (key, k1, k2, anchor, lo, hi) with two flags.

    every: all starts from lo to hi begin a repeated stretch.  open: finer suffixes must
    decide, either for this row or, with it as their partner, for others.
    """
    spark = suffixes.sparkSession
    stored = new_table(spark, "suffixes")
    fields = "key bigint, k1 bigint, k2 bigint, anchor bigint, lo bigint, hi bigint"
    (suffixes.select("key", "k1", "k2", "anchor", "lo", "hi").repartitionByRange("k1", "k2", "key", "lo")
     .sortWithinPartitions("k1", "k2")
     .mapInArrow(neighbours, f"{fields}, some boolean, every boolean, head boolean, border boolean")
     .where("some or border").write.parquet(stored))
    rows = spark.read.parquet(stored)
    # At most two rows of each range: equal tokens on both sides of a border.
    ends = rows.where("border").select("k1", "k2").collect()
    firsts = [k for k, n in Counter(r.k1 for r in ends).items() if n > 1]
    both = [k for k, n in Counter((r.k1, r.k2) for r in ends).items() if n > 1]
    some = F.col("some") | F.col("k1").isin(firsts)
    every = F.col("every") | (F.col("k1").isin([k for k, _ in both]) & F.col("k2").isin([k for _, k in both]))
    return rows.where(some).select("key", "anchor", "lo", "hi", every.alias("every"), (~every | F.col("head")).alias("open"))


def finer(texts: DataFrame, rows: DataFrame, length: int, node: int) -> DataFrame:
    """Suffixes for parts of ``node`` starts each, counted from the anchor so that equal stretches are cut alike."""
    places = rows.groupBy("key").agg(F.collect_list(F.struct("anchor", "lo", "hi")).alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            held = Texts(batch.column("text"))
            lists = batch.column("places")
            counts = lists.value_lengths().to_numpy()
            anchor, lo, hi = (lists.flatten().field(k).to_numpy() for k in range(3))
            base = np.repeat(held.bounds[:-1], counts)
            owner = np.repeat(np.arange(len(held)), counts)
            first, last = (anchor - hi) // node, (anchor - lo) // node
            each = last - first + 1
            pick = np.repeat(np.arange(len(anchor)), each)
            part = np.arange(len(pick)) - np.repeat(np.cumsum(each) - each, each) + first[pick]
            near, far = anchor[pick] - part * node, anchor[pick] - part * node - (node - 1)
            low, high = np.maximum(lo[pick], far), np.minimum(hi[pick], near)
            base, salt = base[pick], mix(part.astype(np.uint64) + np.uint64(1))
            k1 = held.hashes(base + near, base + far + length) + salt
            # A part that the anchor does not own in full equals no other as a whole.
            whole = (low == far) & (high == near)
            k2 = np.where(whole, held.hashes(base + low, base + high + length),
                          mix(batch.column("key").to_numpy()[owner[pick]].astype(np.uint64) * _LOW + low.astype(np.uint64)))
            columns = (batch.column("key").to_numpy()[owner[pick]], signed(k1), signed(k2), anchor[pick], low, high)
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["key", "k1", "k2", "anchor", "lo", "hi"])

    return texts.join(places, "key").mapInArrow(cut, "key bigint, k1 bigint, k2 bigint, anchor bigint, lo bigint, hi bigint")


def _without(texts: DataFrame, covers: DataFrame, length: int) -> DataFrame:
    """Texts with covered bytes taken out: key, n_removed, n_spans, kept (bytes)."""
    places = covers.groupBy("key").agg(F.collect_list(F.struct("lo", "hi")).alias("places"))

    def take_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            held = Texts(batch.column("text"))
            lists = batch.column("places")
            lo, hi = (lists.flatten().field(k).to_numpy() for k in range(2))
            base = np.repeat(held.bounds[:-1], lists.value_lengths().to_numpy())
            depth = np.zeros(len(held.data) + 1, np.int64)
            np.add.at(depth, base + lo, 1)
            np.add.at(depth, base + hi + length, -1)
            gone = np.cumsum(depth)[:-1] > 0
            _, _, first = held.runs(gone)
            kept = [held.data[a:b][~gone[a:b]].tobytes() for a, b in zip(held.bounds, held.bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(held.per_text(gone)), pa.array(np.diff(first), pa.int64()), pa.array(kept, pa.binary())],
                ["key", "n_removed", "n_spans", "kept"])

    return texts.join(places, "key").mapInArrow(take_out, "key bigint, n_removed bigint, n_spans bigint, kept binary")


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Two tables: size and digest of every text, and what is left of those that lose bytes.

    The first has key, id, n_bytes, whole_sha256; the second key, n_removed, n_spans and kept, the
    remaining bytes end to end (they need not be valid UTF-8).  ``key`` is the row's own.
    """
    spark = docs.sparkSession
    docs = docs.select(F.monotonically_increasing_id().alias("key"), F.col(id_col).cast("long").alias("id"),
                       F.coalesce(text_col, F.lit("")).alias("text"))
    sampled, held = new_table(spark, "sampled"), new_table(spark, "repeating-texts")
    first_pass(docs, length, max(4, length // 5)).write.option("compression", "zstd").parquet(sampled)
    rows = spark.read.parquet(sampled)

    runs = compared(rows.select("key", F.explode("runs").alias("r")).select("key", "r.*"))
    rows.select("key", "text").join(runs.select("key").distinct(), "key").write.parquet(held)
    texts = spark.read.parquet(held)
    parts = compared(finer(texts, runs.where("open"), length, NODE))
    single = compared(finer(texts, parts.where("open"), length, 1))
    covers = runs.where("every").union(parts.where("every")).union(single.where("every"))
    return rows.select("key", "id", "n_bytes", "whole_sha256"), _without(texts, covers, length)
