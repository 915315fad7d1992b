"""Removes passages that an earlier document already has, as repeated paths of a word graph.

Every run of ``width`` consecutive words is an edge of a De Bruijn graph, from its first to
its last ``width - 1`` words.  A word goes if one of the edges over it also starts in a
document with a smaller id.  The graph is never held edge by edge:

* Successive edges with the same anchor (the gram of words with the smallest hash in each of
  them) form a path.  Anchors are sorted in ranges; one that stands alone drops its path.
* A path that is the same wherever its anchor stands doesn't branch: it is settled as one.
  Where paths branch, one copy of each is taken apart into edges.
* Joins attach the source, the place in the smallest document, to every other occurrence.
  Occurrences that go on in the same source are compacted into long spans.
* A span goes only if its words have the digest of the words at its source coordinates.

Minima are taken before rows are shuffled, and no step gathers the documents of a passage.

Defined results: null counts as the empty text.  Repeated rows stay rows of their own; rows
with the same id take nothing from each other, and a null id is larger than all others.
Columns other than id and text are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metroframe.llm.intermediate import in_buckets, new_table, removed_after
from metroframe.llm.textbytes import SLICE_BYTES, Texts, mix, signed, slices

_LOW = np.uint64(0xFFFFFFFF)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: So many spans of one source document are verified together; its text is sent once for each such group.
_SPANS_TOGETHER = 5_000


def spaced(docs: DataFrame) -> DataFrame:
    """Texts with single spaces between their words: id, n_words, text."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = [b" ".join((text.as_py() or b"").split()) for text in batch.column("text").cast(pa.binary())]
            counts = [text.count(b" ") + 1 if text else 0 for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(counts, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                                             ["id", "n_words", "text"])

    return docs.mapInArrow(join, "id bigint, n_words bigint, text string")


def blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, int, pa.Array]]:
    """Rows with the number of words before their texts and the texts, in slices of about a megabyte.

    A longer text comes in several blocks; two neighbours share ``width - 1`` words, so that
    each run of ``width`` words lies in exactly one.
    """
    for batch in slices(batches, "text"):
        text = batch.column("text")
        if batch.num_rows > 1 or text.nbytes <= 2 * SLICE_BYTES:
            yield batch, 0, text
            continue
        data, start, words = text.cast(pa.binary())[0].as_buffer().to_pybytes(), 0, 0
        while True:
            end = data.find(b" ", start + SLICE_BYTES)
            while end >= 0 and data.count(b" ", start, end) < width:
                end = data.find(b" ", end + 1)
            if end < 0:
                yield batch, words, pa.array([data[start:]], pa.binary()).cast(pa.string())
                break
            yield batch, words, pa.array([data[start:end]], pa.binary()).cast(pa.string())
            following = end
            for _ in range(width - 1):
                following = data.rfind(b" ", start, following)
            words += data.count(b" ", start, following + 1)
            start = following + 1


def paths(text: pa.Array, width: int, gram: int) -> tuple[np.ndarray, ...]:
    """The paths of some texts: text, first edge, last edge, anchor's hash; then all words and each text's first."""
    texts = Texts(text)
    starts, ends, first = texts.words()
    words = texts.digests(starts, ends)
    owner = np.repeat(np.arange(len(texts)), np.maximum(np.diff(first) - width + 1, 0))
    if not len(owner):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64), words, first)
    at = np.arange(len(owner)) - np.repeat(np.searchsorted(owner, np.arange(len(texts))), np.bincount(owner, minlength=len(texts))) + first[owner]
    grams = np.zeros(len(words) - gram + 1, np.uint64)
    for k in range(gram):
        grams = grams * _FACTOR + words[k:k + len(grams)]
    grams = mix(grams)
    order = grams & ~_LOW | np.arange(len(grams), dtype=np.uint64)
    least = order[at]
    for k in range(1, width - gram + 1):
        least = np.minimum(least, order[at + k])
    anchor = (least & _LOW).astype(np.int64)
    new = np.flatnonzero(np.diff(anchor, prepend=-1) | np.diff(owner, prepend=-1))
    last = np.append(new[1:], len(at)) - 1
    return owner[new], at[new], at[last], grams[anchor[new]], words, first


def run_hashes(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A hash of each run of words."""
    total = mix(lengths.astype(np.uint64))
    for k in range(int(lengths.max(initial=0))):
        longer = np.flatnonzero(lengths > k)
        total[longer] = total[longer] * _FACTOR + words[starts[longer] + k]
    return mix(total)


def anchor_rows(texts: DataFrame, width: int, gram: int) -> DataFrame:
    """(anchor, key): the anchors in each text, once each."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, text in blocks(batches, width):
            owner, _, _, anchor, _, _ = paths(text, width, gram)
            order = np.lexsort((anchor, owner))
            owner, anchor = owner[order], anchor[order]
            new = np.diff(owner, prepend=-1).astype(bool) | (np.concatenate([[0], anchor[:-1]]) != anchor)
            yield pa.RecordBatch.from_arrays([pa.array(signed(anchor[new])), batch.column("key").take(pa.array(owner[new]))],
                                             ["anchor", "key"])

    return texts.select("key", "text").mapInArrow(find, "anchor bigint, key bigint")


def in_company(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows, sorted by anchor, with the anchor of a neighbour.  The first and last of a batch stay too: a few
    anchors too many do no harm, as only equal paths count later."""
    for batch in batches:
        anchor = batch.column("anchor").to_numpy()
        same = np.ones(len(anchor) + 1, bool)
        same[1:-1] = anchor[1:] == anchor[:-1]
        yield batch.filter(pa.array(same[1:] | same[:-1]))


def _flat(batch: pa.RecordBatch, column: str) -> tuple[np.ndarray, list[np.ndarray]]:
    """The structs in a column of lists: their row, and their fields."""
    lists = batch.column(column)
    items = lists.flatten()
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), [f.to_numpy() for f in items.flatten()]


def shared_paths(texts: DataFrame, width: int, gram: int) -> DataFrame:
    """Paths with an anchor from the text's list ``anchors``: anchor, path (hash of its words), id, key, lo, hi."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, before, text in blocks(batches, width):
            owner, lo, hi, anchor, words, first = paths(text, width, gram)
            shared = np.flatnonzero(np.isin(signed(anchor), batch.column("anchors").flatten().to_numpy()))
            owner, lo, hi, anchor = owner[shared], lo[shared], hi[shared], anchor[shared]
            base, take = before - first[owner], pa.array(owner)
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(anchor)), pa.array(signed(run_hashes(words, lo, hi - lo + width))), batch.column("id").take(take),
                 batch.column("key").take(take), pa.array(lo + base), pa.array(hi + base)], ["anchor", "path", "id", "key", "lo", "hi"])

    return texts.select("key", "id", "text", "anchors").mapInArrow(
        find, "anchor bigint, path bigint, id bigint, key bigint, lo bigint, hi bigint")


def single_edges(texts: DataFrame, width: int) -> DataFrame:
    """The edges of the text's list ``places`` (anchor, lo, hi): anchor, edge (hash of its words), id, key, lo."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, before, text in blocks(batches, width):
            held = Texts(text)
            starts, ends, first = held.words()
            words = held.digests(starts, ends)
            owner, (anchor, lo, hi) = _flat(batch, "places")
            n = hi - lo + 1
            pick = np.repeat(np.arange(len(n)), n)
            at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + lo[pick]
            here = at - before + first[owner[pick]]
            inside = np.flatnonzero((at >= before) & (here + width <= first[owner[pick] + 1]))
            pick, here = pick[inside], here[inside]
            take = pa.array(owner[pick])
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[pick]), pa.array(signed(run_hashes(words, here, np.full(len(here), width)))),
                 batch.column("id").take(take), batch.column("key").take(take), pa.array(at[inside])], ["anchor", "edge", "id", "key", "lo"])

    return texts.select("key", "id", "text", "places").mapInArrow(
        find, "anchor bigint, edge bigint, id bigint, key bigint, lo bigint")


def stored(rows: DataFrame, path: str) -> DataFrame:
    """``rows``, written to a table and read from it."""
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.parquet(path)


def _source() -> Column:
    return F.min(F.struct("id", "key", F.col("lo").alias("at"))).alias("source")


def with_sources(found: DataFrame) -> DataFrame:
    """The shared paths (``found``) with the place of each in its smallest document."""
    return found.join(found.groupBy("anchor", "path").agg(_source()), ["anchor", "path"]).select(
        "anchor", "path", "key", "lo", "hi", (F.col("id") > F.col("source.id")).alias("repeated"),
        F.col("source.key").alias("source_key"), F.col("source.at").alias("source_at"))


def branching_places(placed: DataFrame) -> DataFrame:
    """By text, the first documents' paths with anchors that stand on several paths: key, places.

    The first document of each path answers for all others, so only its edges need comparing.
    """
    first = placed.where("not repeated").select("anchor", "path", "key", "lo", "hi")
    branching = first.groupBy("anchor").agg((F.min("path") < F.max("path")).alias("branches")).where("branches").select("anchor")
    return first.join(branching, "anchor").groupBy("key").agg(F.collect_list(F.struct("anchor", "lo", "hi")).alias("places"))


def repeated_runs(placed: DataFrame, edges: DataFrame) -> DataFrame:
    """Runs of edges that also start in a document with a smaller id: key, lo, hi, source_key, source_at."""
    single = edges.join(edges.groupBy("anchor", "edge").agg(_source()), ["anchor", "edge"]).where("id > source.id")
    return placed.where("repeated").select("key", "lo", "hi", "source_key", "source_at").union(
        single.select("key", "lo", F.col("lo").alias("hi"), "source.key", "source.at"))


def compacted(runs: DataFrame, width: int) -> DataFrame:
    """Long spans from runs that follow each other in text and source alike: key, a, n (words), source_key, source_a."""
    line = ["key", "source_key", "shift"]
    before = Window.partitionBy(*line).orderBy("lo", "hi").rowsBetween(Window.unboundedPreceding, -1)
    up_to = Window.partitionBy(*line).orderBy("lo", "hi").rowsBetween(Window.unboundedPreceding, 0)
    new = F.coalesce(F.col("lo") > F.col("reached") + 1, F.lit(True)).cast("int")
    return (runs.withColumn("shift", F.col("source_at") - F.col("lo"))
            .withColumn("reached", F.max("hi").over(before)).withColumn("span", F.sum(new).over(up_to))
            .groupBy(*line, "span").agg(F.min("lo").alias("a"), (F.max("hi") - F.min("lo") + width).alias("n"))
            .select("key", "a", "n", "source_key", (F.col("a") + F.col("shift")).alias("source_a")))


def _edges_of_words(text: bytes) -> np.ndarray:
    """The byte before each word, and the one behind the last."""
    return np.concatenate([[-1], np.flatnonzero(np.frombuffer(text, np.uint8) == 32), [len(text)]])


def _digest(text: bytes, gaps: np.ndarray, a: int, n: int) -> bytes:
    return hashlib.blake2b(text[gaps[a] + 1:gaps[a + n]], digest_size=16).digest()


def source_digests(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """The digest of each span's words at its source: source_key, source_a, n, digest."""
    wanted = spans.select("source_key", "source_a", "n").distinct()
    groups = wanted.groupBy("source_key").agg(F.ceil(F.count("*") / _SPANS_TOGETHER).alias("groups"))
    lists = (wanted.join(groups, "source_key").withColumn("group", F.pmod(F.xxhash64("source_a", "n"), "groups"))
             .groupBy("source_key", "group").agg(F.collect_list(F.struct(F.col("source_a").alias("a"), "n")).alias("places")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = []
            for key, text, places in zip(*(batch.column(c) for c in ("source_key", "text", "places"))):
                key, text = key.as_py(), text.as_buffer().to_pybytes()
                gaps = _edges_of_words(text)
                rows += [(key, p["a"], p["n"], _digest(text, gaps, p["a"], p["n"])) for p in places.as_py()]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), ["source_key", "source_a", "n", "digest"])

    return texts.select(F.col("key").alias("source_key"), "text").join(lists, "source_key").select(
        "source_key", "text", "places").mapInArrow(read, "source_key bigint, source_a bigint, n bigint, digest binary")


def without(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Texts without their spans (key, a, n, digest), where the words have the source's digest: key, n_removed, text."""
    lists = spans.groupBy("key").agg(F.collect_list(F.struct("a", "n", "digest")).alias("places"))

    def take_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            removed, kept = [], []
            for text, places in zip(batch.column("text"), batch.column("places")):
                text = text.as_buffer().to_pybytes()
                gaps = _edges_of_words(text)
                depth = np.zeros(len(gaps), np.int64)
                for p in places.as_py():
                    if _digest(text, gaps, p["a"], p["n"]) == p["digest"]:
                        depth[p["a"]] += 1
                        depth[p["a"] + p["n"]] -= 1
                gone = np.cumsum(depth)[:-1] > 0
                turns = np.flatnonzero(np.diff(gone, prepend=True, append=True))  # where kept runs begin and end
                kept.append(b" ".join(text[gaps[a] + 1:gaps[b]] for a, b in turns.reshape(-1, 2).tolist()))
                removed.append(int(gone.sum()))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                                             ["key", "n_removed", "text"])

    return texts.select("key", "text").join(lists, "key").select("key", "text", "places").mapInArrow(
        take_out, "key bigint, n_removed bigint, text string")


def remove_repeated_spans(docs: DataFrame, width: int = 13, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Two tables: all documents (key, id, n_words, text) and what is left of those with repeats (key, n_removed, text).

    Words are separated by one space.  ``key`` is the row's own.
    """
    spark, gram = docs.sparkSession, max(1, width // 2)
    last = F.lit((1 << 63) - 1)
    every = in_buckets(spaced(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))).withColumn(
        "key", F.monotonically_increasing_id()), "key", "spaced-texts")
    texts = every.withColumn("id", F.coalesce("id", last))

    placed_paths, long_spans = new_table(spark, "placed-paths"), new_table(spark, "spans")
    with removed_after(spark):
        anchors = stored(anchor_rows(texts, width, gram), new_table(spark, "anchors"))
        shared = anchors.repartitionByRange("anchor", "key").sortWithinPartitions("anchor").mapInArrow(
            in_company, "anchor bigint, key bigint")
        lists = shared.groupBy("key").agg(F.collect_list("anchor").alias("anchors"))
        found = stored(shared_paths(texts.join(lists, "key"), width, gram), new_table(spark, "shared-paths"))
        placed = stored(with_sources(found), placed_paths)
    with removed_after(spark):
        edges = stored(single_edges(texts.join(branching_places(placed), "key"), width), new_table(spark, "edges"))
        spans = stored(compacted(repeated_runs(placed, edges), width), long_spans)
    checked = spans.join(source_digests(texts, spans), ["source_key", "source_a", "n"])
    return every, without(texts, checked.select("key", "a", "n", "digest"))
