"""Near duplicates by an inverted join over MinHash signature coordinates.

A document is the set of its distinct five-word shingles.  Each signature coordinate
posts the document under its value.  Two sets with similarity ``threshold`` agree in
about that share of the coordinates, so a pair is a candidate when it agrees in at
least ``min_matches`` of them (4.6 standard deviations below the mean).  The join
never looks at all pairs:

* documents with equal sets are one document from the start;
* long posting lists are skipped: two documents with ``min_matches`` common values must
  share one outside each one's ``min_matches - 1`` most frequent values;
* first every member of a list is compared with one leader of the list, and linked
  documents become one component.  Only documents that still lie in different components
  are then compared with each other, in blocks for long lists, which emit links only.

Every link is confirmed on the full sets before it counts.

Defined results: lower-casing covers A-Z only.  A text with fewer words than a
shingle is one shingle; a null or empty text has no shingle and no link.  Rows that share
an id are one document.  A row without an id is linked by an equal set only, and stays
if no document with an id has that set.  Columns other than id and text are not read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroframe.llm.components import components
from metroframe.llm.intermediate import new_table
from metroframe.llm.textbytes import Texts, mix, signed, slices, windows

COORDINATES = 64
#: Coordinates that decide whether a document can have any partner: 0.25 ** 10 of the links at the threshold are missed.
PROBES = 10
#: Longer posting lists are compared in blocks of this many documents.
BLOCK = 2_000
SHORT_LIST = 40
_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
_SALTS = mix(np.arange(1001, 1001 + COORDINATES, dtype=np.uint64))


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, end to end, and where each text begins."""
    texts = Texts(column, lower=True)
    starts, ends, first = texts.words()
    words = texts.digests(starts, ends)
    grams, at = windows(words, first, width)
    begins = np.searchsorted(at, first)
    sets = []
    for k in range(len(texts)):
        n = first[k + 1] - first[k]
        if 0 < n < width:
            whole = np.uint64(n)
            for w in words[first[k]:first[k + 1]].tolist():
                whole = np.uint64((int(whole) * 0x9E3779B97F4A7C15 + w) % (1 << 64))
            sets.append(mix(np.array([whole])))
        else:
            sets.append(np.unique(grams[begins[k]:begins[k + 1]]))
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), bounds


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(signed(np.ascontiguousarray(values))))


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """id, number of shingles, 128-bit key of the set, and the signature (empty without shingles)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            shingles, bounds = shingle_sets(batch.column("text"), width)
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            keys = np.zeros((2, len(sizes)), np.uint64)
            found = np.zeros((len(full), COORDINATES), np.uint64)
            if len(full):
                at = bounds[full]
                keys[0, full] = np.add.reduceat(mix(shingles + _SALTS[0]), at)
                keys[1, full] = np.add.reduceat(mix(shingles ^ _SALTS[1]), at)
                for k in range(COORDINATES):
                    found[:, k] = np.minimum.reduceat(shingles * _FACTORS[k], at) ^ _SALTS[k]
            ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, COORDINATES, 0))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(signed(keys[0])), pa.array(signed(keys[1])),
                 _lists(found.reshape(-1), ends)], ["id", "n_shingles", "key1", "key2", "signature"])

    return docs.mapInArrow(sign, "id bigint, n_shingles bigint, key1 bigint, key2 bigint, signature array<bigint>")


def full_sets(docs: DataFrame, width: int) -> DataFrame:
    """id and its whole shingle set."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), _lists(*shingle_sets(batch.column("text"), width))], ["id", "shingles"])

    return docs.mapInArrow(collect, "id bigint, shingles array<bigint>")


def confirmed(pairs: DataFrame, sets: DataFrame, threshold_percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    common = F.size(F.array_intersect("s", "t"))
    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("s")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("t")), "b")
            .where(100 * common >= threshold_percent * (F.size("s") + F.size("t") - common)).select("a", "b"))


def _by_rarity(signed_docs: DataFrame, min_matches: int) -> DataFrame:
    """id, tokens (shared values, rarest first) and weight, for documents that share enough values to have a partner.

    The weight is highest for the document of a family that has most in common with the others.
    """
    postings = signed_docs.select("id", F.explode("signature").alias("token"))
    shared = postings.groupBy("token").agg(F.count("*").alias("docs")).where("docs > 1")
    return (postings.join(shared, "token").groupBy("id")
            .agg(F.sort_array(F.collect_list(F.struct("docs", "token"))).alias("tokens"), F.sum("docs").alias("weight"))
            .where(F.size("tokens") >= min_matches)
            .select("id", F.col("tokens.token").alias("tokens"), "weight"))


def _leader_pairs(postings: DataFrame) -> DataFrame:
    """Each document with the leader (heaviest document) that it meets in most lists."""
    leaders = postings.groupBy("token").agg(F.max(F.struct("weight", "id"))["id"].alias("b"))
    return (postings.join(leaders, "token").where("id <> b").groupBy("id", "b").agg(F.count("*").alias("hits"))
            .groupBy(F.col("id").alias("a")).agg(F.max_by("b", F.struct("hits", "b")).alias("b")))


def _linked(rows: pd.DataFrame, min_matches: int, threshold_percent: int) -> pd.DataFrame:
    """Links between asking and held documents of one posting list that lie in different components.

    A pair meets in several lists; it is looked at in that of its rarest common value only.
    """
    held, asked = rows[~rows.asks], rows[rows.asks]
    found: list[tuple[int, int]] = []
    if len(held) and len(asked):
        token = rows.token.iloc[0]
        table, ids, parts = np.stack(held.signature), held.id.to_numpy(), held.component.to_numpy()
        sets = held.shingles.to_numpy()
        for x, part, signature, tokens, own in zip(asked.id, asked.component, asked.signature, asked.tokens, asked.shingles):
            order = np.argsort(tokens)
            rank = order[np.minimum(np.searchsorted(tokens, signature, sorter=order), len(order) - 1)]
            rank = np.where(tokens[rank] == signature, rank, COORDINATES)
            same = table == signature
            near = np.flatnonzero((same.sum(axis=1) >= min_matches) & (parts != part))
            near = near[signature[np.where(same[near], rank, COORDINATES + 1).argmin(axis=1)] == token]
            if not len(near):
                continue
            sizes = np.array([len(sets[k]) for k in near])
            common = np.add.reduceat(np.isin(np.concatenate([sets[k] for k in near]), own), np.cumsum(sizes) - sizes)
            linked = ids[near[100 * common >= threshold_percent * (sizes + len(own) - common)]]
            found += [(x, y) for y in linked.tolist()]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _cross_links(postings: DataFrame, signed_docs: DataFrame, rarity: DataFrame, sets: DataFrame, min_matches: int,
                 threshold_percent: int) -> DataFrame:
    """Links between documents of a common list that still lie in different components.

    ``postings`` has token, id, component.
    """
    sizes = postings.groupBy("token", "component").agg(F.count("*").alias("n")).groupBy("token").agg(
        F.sum("n").alias("total"), F.count("*").alias("parts"), F.max(F.struct("n", "component")).alias("main"))
    mixed = postings.join(sizes.where("parts > 1"), "token").checkpoint()

    short = mixed.where(F.col("total") <= SHORT_LIST).select("token", "id", "component")
    other = short.select("token", F.col("id").alias("b"), F.col("component").alias("other"))
    agreeing = F.size(F.filter(F.zip_with("s", "t", lambda x, y: x == y), lambda same: same))
    few = (short.join(other, "token").where("id < b and component <> other").select(F.col("id").alias("a"), "b").distinct()
           .join(signed_docs.select(F.col("id").alias("a"), F.col("signature").alias("s")), "a")
           .join(signed_docs.select(F.col("id").alias("b"), F.col("signature").alias("t")), "b")
           .where(agreeing >= min_matches).select("a", "b"))

    # Long lists: the documents outside the list's main component ask all others, block by block.
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    deal = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), blocks(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), blocks(n) - 1))
    long = (mixed.where(F.col("total") > SHORT_LIST).withColumn("outside", F.col("total") - F.col("main.n"))
            .join(signed_docs, "id").join(sets, "id").join(rarity.select("id", "tokens"), "id"))
    held = long.withColumn("block", deal(F.col("total"), 0)).withColumn("turn", every(F.col("outside"))).withColumns(
        {"asks": F.lit(False), "tokens": F.lit(None).cast("array<bigint>")})
    asking = long.where("component <> main.component").withColumn("turn", deal(F.col("outside"), 1)).withColumn(
        "block", every(F.col("total"))).withColumn("asks", F.lit(True))
    columns = ["token", "block", "turn", "asks", "id", "component", "signature", "tokens", "shingles"]
    many = held.select(columns).union(asking.select(columns)).groupBy("token", "block", "turn").applyInPandas(
        lambda rows: _linked(rows, min_matches, threshold_percent), "a bigint, b bigint")
    return confirmed(few, sets, threshold_percent).union(many)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    threshold_percent: int = 75) -> DataFrame:
    """One row per document: id, n_shingles, component_id (smallest id reachable over links), kept."""
    spark = docs.sparkSession
    share = threshold_percent / 100
    min_matches = max(1, math.floor(COORDINATES * share - 4.6 * math.sqrt(COORDINATES * share * (1 - share))))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    stored = new_table(spark, "signatures")
    signatures(texts, width).write.parquet(stored)
    every = spark.read.parquet(stored)
    heads = every.where("n_shingles > 0").groupBy("key1", "key2").agg(F.min("id").alias("head")).checkpoint()

    # Heads that share a value in the probed coordinates with another head; the others have no partner.
    first = every.join(heads.select(F.col("head").alias("id")), "id").select("id", "signature")
    probes = first.select("id", F.explode(F.slice("signature", 1, PROBES)).alias("token"))
    met = probes.groupBy("token").agg(F.count("*").alias("docs")).where("docs > 1")
    able = probes.join(met, "token").select("id").distinct()
    signed_docs = first.join(able, "id").checkpoint()
    rarity = _by_rarity(signed_docs, min_matches).checkpoint()
    # Without each document's min_matches - 1 most frequent values.
    postings = rarity.select("id", "weight", F.explode(F.slice(
        "tokens", F.lit(1), F.size("tokens") - (min_matches - 1))).alias("token"))

    kept_sets = new_table(spark, "shingle-sets")
    full_sets(texts.join(rarity.select("id"), "id").select("id", "text"), width).write.parquet(kept_sets)
    sets = spark.read.parquet(kept_sets)

    links = confirmed(_leader_pairs(postings), sets, threshold_percent).checkpoint()
    part = components(links)
    placed = postings.join(part, "id", "left").select("token", "id", F.coalesce("component", "id").alias("component"))
    more = _cross_links(placed, signed_docs, rarity, sets, min_matches, threshold_percent)
    part = components(links.union(more)).select(F.col("id").alias("head"), "component")

    groups = heads.join(part, "head", "left").select("key1", "key2", F.coalesce("component", "head").alias("group"))
    component = F.when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.col("group"))
    return every.select("id", "n_shingles", "key1", "key2").join(groups, ["key1", "key2"], "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
