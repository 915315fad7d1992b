"""Text columns as byte arrays: word bounds, counts per text and hashes of any stretch.

The operators that look at every word or byte of a corpus work on Arrow batches.
A batch is cut into slices of a few megabytes, so the memory of a task does not
depend on the batch, only on the longest single text.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_HASHED_TOGETHER = 1 << 17

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 1
_WRAP = 1 << 64


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), _BASE if kind == "up" else pow(_BASE, -1, _WRAP), np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


def give_back_memory() -> None:
    """Returns freed memory to the system: a Python worker lives on after its task, beside the executor's heap."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of text (a longer text comes alone)."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False),
                         dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop
    give_back_memory()


class Recent(dict):
    """A memory for results by key that forgets what was not used lately.

    It holds between ``size`` and about twice as many entries, besides those of the
    current slice.
    """

    def __init__(self, size: int):
        super().__init__()
        self.size, self.older = size, {}

    def recall(self, keys: list) -> tuple[list, list[int]]:
        """Results of a slice's keys, and the places of those without one (None)."""
        if len(self) > self.size:
            self.older = dict(self)
            self.clear()
        found, new = list(map(self.get, keys)), []
        for k, value in enumerate(found):
            if value is None:
                found[k] = value = self.older.get(keys[k])
                if value is None:
                    new.append(k)
                else:
                    self[keys[k]] = value
        return found, new


class Texts:
    """The UTF-8 bytes of one Arrow text column, end to end; nulls count as empty."""

    def __init__(self, column: pa.Array, lower: bool = False):
        column = pc.fill_null(column, "")
        offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
        raw = column.buffers()[2]
        data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw and len(column) else np.zeros(0, np.uint8)
        self.data = _LOWER[data] if lower else data
        self.bounds = offsets.astype(np.int64) - offsets[0] if len(column) else np.zeros(1, np.int64)
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        return span_sums(flags, self.bounds[:-1], self.bounds[1:])

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Maximal runs of flagged bytes that stay within a text: starts, ends, first run of each text."""
        edge = np.zeros(len(inside) + 1, bool)
        edge[self.bounds] = True
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1] | edge[1:-1]
        stops[:-1] &= ~inside[1:] | edge[1:-1]
        starts = np.flatnonzero(begins)
        return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, self.bounds)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words between ASCII white space: starts, ends, first word of each text (and the total)."""
        return self.runs(~_SPACE[self.data])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each stretch; equal bytes hash equally wherever they stand."""
        if self._sums is None:
            n = len(self.data)
            self._sums = np.zeros(n + 1, np.uint64)
            np.cumsum(_CODES[self.data] * _power("up", n), out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * _power("down", len(self.data) + 1)[starts])

    def digests(self, starts: np.ndarray, ends: np.ndarray, salt: int = 1) -> np.ndarray:
        """A 64-bit hash of each stretch, for stretches in order that don't overlap; another for each salt.

        Each byte is mixed with its place before the sum, so no texts are known to collide;
        ``hashes`` is cheaper for stretches that overlap.
        """
        found, sizes = np.zeros(len(starts), np.uint64), np.cumsum(ends - starts)
        first = 0
        while first < len(starts):
            done = sizes[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(sizes, done + _HASHED_TOGETHER, "right")))
            lengths = ends[first:last] - starts[first:last]
            begins = np.cumsum(lengths) - lengths
            place = np.arange(lengths.sum()) - np.repeat(begins, lengths)
            codes = mix((place * 256 + self.data[np.repeat(starts[first:last], lengths) + place]).astype(np.uint64) + np.uint64(salt << 56))
            sums = np.zeros(len(codes) + 1, np.uint64)
            np.cumsum(codes, out=sums[1:])
            found[first:last] = mix(sums[begins + lengths] - sums[begins] + lengths.astype(np.uint64))
            first = last
        return found


def span_sums(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` over each half-open span."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[ends] - sums[starts]


def windows(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` consecutive items within each group, and the index each window starts at.

    ``first`` holds the first item of each group and, last, the number of items.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + hashes[k:k + n]
    left = np.repeat(first[1:], np.diff(first))[:n] - np.arange(n)
    at = np.flatnonzero(left >= width)
    return mix(total[at]), at


def signed(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values as the signed longs that Spark stores."""
    return x.view(np.int64)
