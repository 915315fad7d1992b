"""Byte-level BPE: texts to token ids and back, from a rank file.

Pre-tokens that are whole vocabulary entries are resolved by a minimal perfect hash
over the vocabulary, for all new pre-tokens of a slice at once.  The rest are merged
with a heap over linked bytes, so even a pre-token of many thousand bytes takes
n log n steps.

Defined results: null and empty texts have no ids.  Control strings inside a text are
ordinary text.  Columns other than id and text are not read.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroframe.llm.textbytes import Recent, Texts, mix, slices

#: How texts are cut into pre-tokens: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens remembered between slices.
MEMORY = 400_000


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _hashes(words: list[str] | list[bytes]) -> np.ndarray:
    texts = Texts(pa.array(words, pa.binary()).view(pa.string()) if words else pa.array([], pa.string()))
    return texts.hashes(texts.bounds[:-1], texts.bounds[1:])


class PerfectHash:
    """Each of n keys has its own slot out of exactly n (hash and displace)."""

    def __init__(self, keys: list[bytes]):
        self.n = np.uint64(len(keys))
        hashes = _hashes(keys)
        buckets = (hashes >> np.uint64(32)) % self.n
        order = np.argsort(buckets, kind="stable")
        begins = np.flatnonzero(np.diff(buckets[order].astype(np.int64), prepend=-1))
        groups = np.split(order, begins[1:])
        self.moves = np.zeros(len(keys), np.int64)
        taken = np.zeros(len(keys), bool)
        groups.sort(key=len, reverse=True)
        alone = next((k for k, g in enumerate(groups) if len(g) == 1), len(groups))
        for members in groups[:alone]:
            own, move = hashes[members], 0
            while True:
                slots = self._slots(own, np.uint64(move))
                if len(set(slots.tolist())) == len(slots) and not taken[slots].any():
                    break
                move += 1
            taken[slots] = True
            self.moves[buckets[members[0]]] = move
        # Buckets of one key take the free slots directly, noted as negative numbers.
        free = np.flatnonzero(~taken)
        single = np.array([g[0] for g in groups[alone:]], np.int64)
        self.moves[buckets[single]] = -1 - free[:len(single)]
        self.key_at = np.zeros(len(keys), np.int64)
        self.key_at[self.slots(hashes)] = np.arange(len(keys))

    def _slots(self, hashes: np.ndarray, moves: np.ndarray) -> np.ndarray:
        return (mix(hashes + moves) % self.n).astype(np.int64)

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        moves = self.moves[(hashes >> np.uint64(32)) % self.n]
        return np.where(moves < 0, -1 - moves, self._slots(hashes, np.maximum(moves, 0).astype(np.uint64)))


class Encoder:
    """Ids of pre-tokens; remembers the latest ones."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = list(ranks)
        self.ids = list(ranks.values())
        self.index = PerfectHash(self.tokens)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.known = Recent(MEMORY)

    def merge(self, word: bytes) -> tuple[int, ...]:
        """Joins neighbouring parts, lowest rank first and leftmost among equals."""
        ranks, n = self.ranks, len(word)
        end = list(range(1, n + 1)) + [0]  # of the part that begins here; 0: none does
        before = list(range(-1, n))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(word[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if not middle or middle >= stop or end[middle] != stop:
                continue
            end[i], end[middle], before[stop] = stop, 0, i
            if i and (r := ranks.get(word[before[i]:stop])) is not None:
                heapq.heappush(heap, (r, before[i], stop))
            if stop < n and (r := ranks.get(word[i:end[stop]])) is not None:
                heapq.heappush(heap, (r, i, end[stop]))
        ids, i = [], 0
        while i < n:
            ids.append(ranks[word[i:end[i]]])
            i = end[i]
        return tuple(ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        cut = [self.split(t) for t in texts]
        distinct = list(set(chain.from_iterable(cut)))
        coded, new = self.known.recall(distinct)
        words = [distinct[k].encode() for k in new]
        for k, word, key in zip(new, words, self.index.key_at[self.index.slots(_hashes(words))].tolist()):
            ids = (self.ids[key],) if self.tokens[key] == word else self.merge(word)
            coded[k] = self.known[distinct[k]] = np.array(ids, "<i4").tobytes()
        found = dict(zip(distinct, coded)).__getitem__
        return [b"".join(map(found, words)) for words in cut]


@lru_cache(maxsize=1)
def byte_encoder(path: str) -> Encoder:
    """One encoder for all tasks of a Python worker, so that its index is built once."""
    return Encoder(read_ranks(path))


def encode_documents(docs: DataFrame, rank_file: str | None = None, id_col: str = "doc_id",
                     text_col: str = "text", with_decoded: bool = False) -> DataFrame:
    """id and ids of every document; ``with_decoded`` adds the bytes that the ids stand for.

    ``rank_file`` defaults to byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR.
    """
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    names = [id_col, "ids"] + ["decoded"] * with_decoded

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(path)
        token_of = dict(zip(encoder.ids, encoder.tokens)).__getitem__
        for batch in slices(batches, "text"):
            ids = encoder.encode([t or "" for t in batch.column("text").to_pylist()])
            ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
            flat = np.frombuffer(b"".join(ids), "<i4")
            columns = [batch.column("id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))]
            if with_decoded:
                columns.append(pa.array([b"".join(map(token_of, flat[a:b].tolist())) for a, b in zip(ends, ends[1:])], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names)

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        encode, f"`{id_col}` {id_type}, ids array<int>" + ", decoded binary" * with_decoded)
