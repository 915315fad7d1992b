"""Packs tokenised documents into as few fixed-length training sequences as it can.

Only the lengths matter for packing, and there are at most ``capacity`` different ones.
So the plan is made from the histogram of piece lengths, whose size does not grow with
the corpus:

1. Martello-Toth dominance: the largest length left is paired for good with a partner
   when no other choice can be better (the two fill a sequence exactly, nothing
   fits beside it, only one more piece can fit, or the best single partner is as long as
   the best two).
2. What is left is packed best fit, longest first.

Each planned group of equal sequences takes a range of the pieces of each length; Spark
numbers the pieces and looks their places up.

Defined results: null and empty texts are one piece that holds only the end token.  Pieces
longer than ``capacity`` cannot occur, as documents are cut.  Columns other than id and
text are not read.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from metroframe.llm.intermediate import new_table
from metroframe.llm.textbytes import Texts, slices

#: Texts tokenised together, so that a word they share is encoded once.
TOGETHER_BYTES = 4 << 20
#: Words remembered between slices, at about 40 bytes each.
MEMORY = 1_000_000
#: Parts in which pieces of one length are numbered.
SPREAD = 32


#: A byte-level vocabulary writes printable Latin-1 bytes as themselves and the others as code points from 256 on.
_PRINTABLE = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
_BYTE_SIGNS = {b: 256 + k for k, b in enumerate(sorted(set(range(256)).difference(_PRINTABLE)))}
#: Signs that may end a word and are then a pre-token of their own.
_TAIL = ".,;:!?*#$%&|"


class WordMemory:
    """Token ids of words, in arrays: a word's two hashes, then the place and number of its ids.

    When it is full, only the words asked for since it was last full stay.
    """

    def __init__(self, size: int):
        self.size = size
        self.key, self.check = np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        self.start, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.used, self.ids = np.zeros(0, bool), np.zeros(0, np.uint32)

    def find(self, key: np.ndarray, check: np.ndarray) -> np.ndarray:
        """The place of each word, or -1."""
        if not len(self.key):
            return np.full(len(key), -1)
        at = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
        known = (self.key[at] == key) & (self.check[at] == check)
        self.used[at[known]] = True
        return np.where(known, at, -1)

    def add(self, key: np.ndarray, check: np.ndarray, ids: list[list[int]]) -> None:
        if len(self.key) + len(key) > self.size:
            stay = np.flatnonzero(self.used)
            self.ids, self.start = self.of(stay), np.cumsum(self.count[stay]) - self.count[stay]
            self.key, self.check, self.count = self.key[stay], self.check[stay], self.count[stay]
            self.used = np.zeros(len(stay), bool)
        count = np.fromiter(map(len, ids), np.int64, len(ids))
        joined = np.concatenate([self.key, key])
        order = np.argsort(joined, kind="stable")
        self.key, self.check = joined[order], np.concatenate([self.check, check])[order]
        self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(count) - count])[order]
        self.count = np.concatenate([self.count, count])[order]
        self.used = np.concatenate([self.used, np.ones(len(ids), bool)])[order]
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.uint32, count.sum())])

    def of(self, places: np.ndarray) -> np.ndarray:
        """The ids of the words at these places, one after the other."""
        count = self.count[places]
        return self.ids[np.arange(count.sum()) + np.repeat(self.start[places] - np.cumsum(count) + count, count)]


class WordEncoder:
    """Token ids of words without white space, for a tokenizer that never joins words."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known = WordMemory(MEMORY)

    def _encode(self, word: str) -> list[int]:
        if word.isalpha():  # one pre-token; the model can be asked without the steps before it
            plain = word if word.isascii() else self._plain(word)
            if plain:
                return [t.id for t in self.tokenizer.model.tokenize(plain)]
        core = word.rstrip(_TAIL)
        if core != word and core.isalpha():
            return self._encode(core) + self._tail(word[len(core):])
        return self._tail(word)

    @lru_cache(maxsize=50_000)
    def _tail(self, word: str) -> list[int]:
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    @staticmethod
    def _plain(word: str) -> str:
        """The word as the vocabulary writes it; empty where letters depend on their neighbours."""
        low = word.lower()
        if "\u03a3" in word or not low.isalpha() or not unicodedata.is_normalized("NFC", word):
            return ""
        return low.encode().decode("latin-1").translate(_BYTE_SIGNS)

    def texts(self, column: pa.Array) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(column, "")))
        flat = words.flatten().dictionary_encode()
        distinct = Texts(flat.dictionary)
        key, check = (distinct.digests(distinct.bounds[:-1], distinct.bounds[1:], salt) for salt in (1, 2))
        new = np.flatnonzero(self.known.find(key, check) < 0)
        self.known.add(key[new], check[new], [self._encode(w) for w in flat.dictionary.take(pa.array(new)).to_pylist()])
        at = self.known.find(key, check)[flat.indices.to_numpy()]
        ends = np.concatenate([[0], np.cumsum(self.known.count[at])])
        ids = self.known.of(at)
        last = np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy())])
        for a, b in zip(ends[last[:-1]].tolist(), ends[last[1:]].tolist()):
            yield ids[a:b].astype("<u4").tobytes()


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, so that what it remembers serves them all."""
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1,
                 id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """The pieces of each document: id, piece, start, length, ids_crc32 and, if wanted, the ids."""
    columns = [id_col, "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, last = word_encoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
        for batch in slices(batches, "text", TOGETHER_BYTES):
            rows = []
            for doc, ids in zip(batch.column("id").to_pylist(), encoder.texts(batch.column("text"))):
                ids += last
                for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                    part = ids[4 * start:4 * (start + capacity)]
                    row = (doc, piece, start, len(part) // 4, zlib.crc32(part))
                    rows.append((*row, np.frombuffer(part, "<u4")) if with_ids else row)
            types = [batch.schema.field("id").type, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], columns)

    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(cut, schema)


#: How many equal sequences, and the (length, number) of the pieces in each.
Group = tuple[int, list[tuple[int, int]]]


def reduce_by_dominance(left: np.ndarray, capacity: int) -> list[Group]:
    """Fixes sequences that some best packing contains, and takes their pieces out of ``left``."""
    fixed: list[Group] = []
    changed = True
    while changed:
        changed = False
        for w in np.flatnonzero(left)[::-1].tolist():
            while left[w]:
                left[w] -= 1
                lengths = np.flatnonzero(left[:capacity - w + 1])
                smallest = np.repeat(lengths[:3], np.minimum(left[lengths[:3]], 3))[:3]
                left[w] += 1
                room = capacity - w
                if not len(lengths):
                    fixed.append((int(left[w]), [(w, 1)]))
                    left[w] = 0
                    break
                partner = int(lengths[-1])
                sure = partner == room or smallest[:2].sum() > room or len(smallest) < 2
                if not sure and (len(smallest) < 3 or smallest.sum() > room):
                    other = lengths[np.maximum(np.searchsorted(lengths, room - lengths, "right") - 1, 0)]
                    sums = lengths + other
                    sure = partner >= sums[sums <= room].max(initial=0)
                if not sure:
                    break
                n = int(left[w] // 2 if partner == w else min(left[w], left[partner]))
                fixed.append((n, [(w, 2)] if partner == w else [(w, 1), (partner, 1)]))
                left[w] -= n
                left[partner] -= n
                changed = True
    return fixed


def best_fit(left: np.ndarray, capacity: int) -> list[Group]:
    """Best fit, longest first; equal sequences are handled as one group."""
    by_room: dict[int, list[Group]] = {}
    for w in np.flatnonzero(left)[::-1].tolist():
        n = int(left[w])
        while n:
            room = min((r for r in by_room if r >= w), default=None)
            if room is None:
                room, (count, items) = capacity, (n, [])
            else:
                count, items = by_room[room].pop()
                if not by_room[room]:
                    del by_room[room]
            each = min(room // w, n)
            used = min(count, n // each)
            by_room.setdefault(room - each * w, []).append((used, [*items, (w, each)]))
            if count > used and items:
                by_room.setdefault(room, []).append((count - used, items))
            n -= used * each
    return [g for groups in by_room.values() for g in groups]


def plan(histogram: dict[int, int], capacity: int) -> list[Group]:
    """Groups of equal sequences that together hold every piece once."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        left[length] = n
    return reduce_by_dominance(left, capacity) + best_fit(left, capacity)


def _places(groups: list[Group]) -> np.ndarray:
    """Rows (length, first rank, pieces per sequence, first sequence, offset), sorted by length and rank."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for count, items in groups:
        offset = 0
        for length, each in items:
            rows.append((length, used.get(length, 0), each, sequence, offset))
            used[length] = used.get(length, 0) + count * each
            offset += length * each
        sequence += count
    table = np.array(rows, np.int64).reshape(-1, 5)
    return table[np.lexsort((table[:, 1], table[:, 0]))]


def pack(pieces: DataFrame, capacity: int = 4096, key: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` with their sequence_id and offset; ``key`` names a piece, ``length`` is its size."""
    spark = pieces.sparkSession
    spread = pieces.withColumn("_part", F.pmod(F.xxhash64(*key), F.lit(SPREAD)).cast("int"))
    counts = spread.groupBy("length", "_part").agg(F.count("*").alias("_n")).checkpoint()
    histogram = {r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("_n")).collect()}
    places = _places(plan(histogram, capacity))

    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    ranked = (spread.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_part").orderBy(*key)) - 1)
              .join(shifts, ["length", "_part"])
              .select(*pieces.columns, (F.col("_rank") + F.col("_before")).alias("_rank")))

    columns = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wide = np.int64(1) << 48
        starts = places[:, 0] * wide + places[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "_rank"))
            _, first, each, sequence, offset = places[np.searchsorted(starts, length * wide + rank, "right") - 1].T
            bin_, slot = np.divmod(rank - first, each)
            kept = [batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence + bin_), pa.array(offset + slot * length)],
                                             [*columns, "sequence_id", "offset"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return ranked.mapInArrow(place, f"{fields}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 4096, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Every piece of every document with its place in a training sequence.

    ``tokenizer_file`` defaults to word_bpe_49k.json in the folder TOKENIZER_DIR.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    stored = new_table(docs.sparkSession, "pieces")
    token_pieces(docs, path, capacity, end_id, id_col, text_col, with_ids).write.parquet(stored)
    return pack(docs.sparkSession.read.parquet(stored), capacity, (id_col, "piece"))
