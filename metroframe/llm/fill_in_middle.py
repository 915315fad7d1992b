"""Turns documents into fill-in-the-middle examples: prefix, suffix, then the middle to predict.

Two cuts, drawn from seed and id, split a text into prefix, middle and suffix.  They are
given in code points, while texts are stored as bytes.  To find them, a rolling hash over
the bytes cuts each text into chunks at places that depend on the content alone, so shared
passages fall into equal chunks.  A memory keyed by a chunk's bytes holds its summary: how
many code points it has, whether it holds a marker, and its first and last bytes, with
which markers across a border are found.  Adding up the summaries leads to the chunk that
holds a cut, and only this chunk is searched.

Defined results: null counts as the empty text.  Empty texts, texts that hold a marker and
a share of all others stay plain.  Every row is an example of its own, repeated ones too;
a null id counts as an empty one.  Columns other than id and text are not read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metroframe.llm.textbytes import slices

#: Markers in front of the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
#: A chunk ends where the hash of eight bytes has this many leading zero bits: after 1 KB on average.
CHUNK_BITS = 10
LONGEST_CHUNK = 1 << 14
_BLOCK = 1 << 20
_MEMORY_BYTES = 16 << 20


def chunk_ends(text: bytes) -> Iterator[int]:
    """Where the chunks of a text end."""
    data, last = np.frombuffer(text, np.uint8), 0
    for start in range(0, max(len(data) - 7, 0), _BLOCK):
        window = data[start:start + _BLOCK + 7].astype(np.uint64)
        for step in (1, 2, 4):  # hashes of two, four and then eight bytes
            window = window[:-step] * np.uint64(0x9E3779B97F4A7C15 >> step | 1) + window[step:]
        found = np.flatnonzero(window * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - CHUNK_BITS) == 0)
        for end in (found + (start + 8)).tolist():
            yield from range(last + LONGEST_CHUNK, end, LONGEST_CHUNK)
            yield end
            last = end
    yield from range(last + LONGEST_CHUNK, len(data), LONGEST_CHUNK)
    if last < len(data):
        yield len(data)


class Summaries:
    """Summaries of chunks by their bytes; forgets all when the chunks held exceed a size."""

    def __init__(self, markers: tuple[str, ...]):
        self.marker = re.compile("|".join(map(re.escape, markers)).encode())
        self.edge = max(len(m.encode()) for m in markers) - 1
        self.known: dict[bytes, tuple[int, bool, bytes, bytes]] = {}
        self.held = 0

    def of(self, chunk: bytes) -> tuple[int, bool, bytes, bytes]:
        """Code points that begin in the chunk, whether it holds a marker, its first and its last bytes."""
        summary = self.known.get(chunk)
        if summary is None:
            if self.held > _MEMORY_BYTES:
                self.known, self.held = {}, 0
            summary = (int(np.count_nonzero(np.frombuffer(chunk, np.uint8) & 0xC0 != 0x80)),
                       self.marker.search(chunk) is not None, chunk[:self.edge], chunk[-self.edge:])
            self.known[chunk] = summary
            self.held += len(chunk) + 200
        return summary


class Measured:
    """A text with the code points before each of its chunks."""

    def __init__(self, text: bytes, summaries: Summaries):
        self.text, self.starts, self.before, self.marked = text, [], [], False
        start, points, tail = 0, 0, b""
        for end in chunk_ends(text):
            n, marked, first, last = summaries.of(text[start:end])
            self.starts.append(start)
            self.before.append(points)
            self.marked = self.marked or marked or summaries.marker.search(tail + first) is not None
            tail = (tail + last)[-summaries.edge:]
            start, points = end, points + n
        self.points = points

    def byte_of(self, point: int) -> int:
        """The byte that the given code point starts at."""
        if point >= self.points:
            return len(self.text)
        k = int(np.searchsorted(self.before, point, "right")) - 1
        end = self.starts[k + 1] if k + 1 < len(self.starts) else len(self.text)
        chunk = np.frombuffer(self.text, np.uint8)[self.starts[k]:end]
        return self.starts[k] + int(np.flatnonzero(chunk & 0xC0 != 0x80)[point - self.before[k]])


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, plain_percent: int = 10,
                   suffix_first_percent: int = 20, markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """One row per document: id, n (code points), form, prefix_chars, middle_chars and output.

    form is plain (the text itself), psm (prefix, suffix, middle) or spm (suffix, prefix,
    middle; ``suffix_first_percent`` of the split ones).  ``restored`` undoes it.
    """
    if any(set(m[1:]) & {n[0] for n in markers} or len(m) < 2 for m in markers) or len(set(markers)) < 3:
        raise ValueError("markers must differ, and their first characters may occur nowhere else in them")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long").alias(f"h{k + 1}") for k in range(4)]
    before_prefix, before_suffix, before_middle = (m.encode() for m in markers)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries = Summaries(markers)
        for batch in slices(batches, "text"):
            rows = []
            h = [batch.column(f"h{k}").to_pylist() for k in (1, 2, 3, 4)]
            for value, h1, h2, h3, h4 in zip(batch.column("text").cast(pa.binary()), *h):
                text = Measured(value.as_py() or b"", summaries)
                n = text.points
                if not n or text.marked or h3 % 100 >= 100 - plain_percent:
                    rows.append((n, "plain", None, None, text.text))
                    continue
                first, second = sorted((h1 % (n + 1), h2 % (n + 1)))
                a, b = text.byte_of(first), text.byte_of(second)
                prefix, middle, suffix = text.text[:a], text.text[a:b], text.text[b:]
                if h4 % 100 < suffix_first_percent:
                    form, parts = "spm", (before_suffix, suffix, before_prefix, prefix, before_middle, middle)
                else:
                    form, parts = "psm", (before_prefix, prefix, before_suffix, suffix, before_middle, middle)
                rows.append((n, form, first, second - first, b"".join(parts)))
            n, form, prefix_chars, middle_chars, output = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n, pa.int64()), pa.array(form), pa.array(prefix_chars, pa.int64()),
                 pa.array(middle_chars, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
                ["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *draws).mapInArrow(
        split, f"id {id_type}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
    ).withColumnRenamed("id", id_col)


def restored(form: Column, output: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The original text of an example."""
    parts = F.split(output, "|".join(f"\\Q{m}\\E" for m in markers))
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
