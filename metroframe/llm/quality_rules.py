"""Quality rules: text statistics and decision lists learned from labelled documents.

Sequential covering: one rule at a time is grown as a conjunction of thresholds that
separates low-quality documents from good ones on two thirds of the labelled rows,
pruned on the last third, and kept only if it is precise there.  The rows it covers
are removed and the next rule is learned.  The ordered list becomes one Spark
conditional expression, so applying it needs no Python.

Defined results: a null or empty text has all counts 0 and fails the base rule.
Labels that are null are not learned from; without labelled rows of both classes the
list is empty and only the base rule decides.  Other columns of the input are kept
out of the statistics, whatever they are called.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metroframe.llm.textbytes import Texts, mix, slices, span_sums, windows

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_upper", "n_digits", "n_marks")
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def _bytes(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars.encode())] = True
    return table


_SYMBOLS, _DIGITS, _MARKS = _bytes("#*$%&|<>"), _bytes("0123456789"), _bytes("!?")
_UPPER = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def count_texts(texts: Texts) -> dict[str, np.ndarray]:
    """The statistics named in COUNTS, one value per text."""
    data = texts.data
    starts, ends, first = texts.words()
    n_words = np.diff(first)
    in_words = np.zeros(len(data) + 1, np.int8)
    in_words[starts] += 1
    np.subtract.at(in_words, ends, 1)
    in_words = np.cumsum(in_words[:-1]).astype(bool)

    lines, line_ends, first_line = texts.runs(data != 10)
    spoken = span_sums(in_words, lines, line_ends) > 0
    line_text = np.repeat(np.arange(len(texts)), np.diff(first_line))[spoken]
    keys = mix(texts.digests(lines[spoken], line_ends[spoken]) + mix(line_text.astype(np.uint64) + np.uint64(1)))
    _, once = np.unique(keys, return_index=True)
    n_lines = np.bincount(line_text, minlength=len(texts))
    n_distinct = np.bincount(line_text[once], minlength=len(texts))

    grams, at = windows(texts.digests(starts, ends), first, REPEAT_WINDOW)
    word_text = np.repeat(np.arange(len(texts), dtype=np.uint64), n_words)
    grams = grams + mix(word_text[at] + np.uint64(1))
    order = np.argsort(grams)
    same = grams[order][1:] == grams[order][:-1]
    repeated = np.zeros(len(grams), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    cover = np.zeros(len(starts) + 1, np.int64)
    np.add.at(cover, at[repeated], 1)
    np.subtract.at(cover, at[repeated] + REPEAT_WINDOW, 1)
    covered = np.cumsum(cover)[:-1] > 0

    return {
        "n_words": n_words,
        "word_chars": texts.per_text(in_words & ((data & 0xC0) != 0x80)),
        "n_symbols": texts.per_text(_SYMBOLS[data]),
        "n_dup_lines": n_lines - n_distinct,
        "n_repeat_words": span_sums(covered, first[:-1], first[1:]),
        "n_lines": n_lines,
        "n_upper": texts.per_text(_UPPER[data]),
        "n_digits": texts.per_text(_DIGITS[data]),
        "n_marks": texts.per_text(_MARKS[data]),
    }


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and the counts named in COUNTS."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = count_texts(Texts(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(found[c], pa.int64()) for c in COUNTS)], [id_col, *COUNTS])

    id_type = docs.schema[id_col].dataType.simpleString()
    schema = ", ".join([f"`{id_col}` {id_type}", *(f"{c} bigint" for c in COUNTS)])
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(count, schema)


def base_failed() -> Column:
    """Too few words, or too many of them in repeated passages."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def rates() -> dict[str, Column]:
    """What rules compare with thresholds: shares that do not depend on the length of a text."""
    words, chars = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("word_chars"), F.lit(1))
    return {
        "chars_per_word": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "dup_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / words,
        "upper_share": F.col("n_upper") / chars,
        "digit_share": F.col("n_digits") / chars,
        "marks_per_word": F.col("n_marks") / words,
        "words_per_line": F.col("n_words") / F.greatest(F.col("n_lines"), F.lit(1)),
    }


@dataclass(frozen=True)
class Test:
    """``rate > threshold`` if above, else ``rate <= threshold``."""

    rate: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return (table[self.rate] > self.threshold) == self.above

    def column(self) -> Column:
        rate = rates()[self.rate]
        return rate > self.threshold if self.above else rate <= self.threshold


Rule = tuple[Test, ...]


def _covers(rule: Rule, table: dict[str, np.ndarray], n: int) -> np.ndarray:
    hit = np.ones(n, bool)
    for test in rule:
        hit &= test.holds(table)
    return hit


def _grow(table: dict[str, np.ndarray], bad: np.ndarray, cuts: int) -> Rule:
    """Adds the test with the best information gain until only bad rows are covered."""
    rule: Rule = ()
    hit = np.ones(len(bad), bool)
    while (hit & ~bad).any() and len(rule) < 4:
        p, n = (hit & bad).sum(), (hit & ~bad).sum()
        before, best, chosen = np.log2(p / (p + n)), 0.0, None
        for name, values in table.items():
            for threshold in np.unique(np.quantile(values[hit & bad], np.linspace(0, 1, cuts))):
                for above in (True, False):
                    now = hit & ((values > threshold) == above)
                    q, m = (now & bad).sum(), (now & ~bad).sum()
                    gain = q * (np.log2(q / (q + m)) - before) if q else 0.0
                    if gain > best + 1e-9:
                        best, chosen = gain, Test(name, above, float(threshold))
        if chosen is None:
            break
        rule += (chosen,)
        hit &= chosen.holds(table)
    return rule


def _prune(rule: Rule, table: dict[str, np.ndarray], bad: np.ndarray) -> tuple[Rule, float, int]:
    """Drops final tests while that does not lower the rule's worth; also its precision and hits."""
    best: tuple[Rule, float, int] = ((), 0.0, 0)
    worth = -1.0
    for k in range(len(rule), 0, -1):
        hit = _covers(rule[:k], table, len(bad))
        p, n = int((hit & bad).sum()), int((hit & ~bad).sum())
        if (value := (p - n) / max(p + n, 1)) >= worth and p:
            worth, best = value, (rule[:k], p / (p + n), p)
    return best


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, min_precision: float = 0.95,
                min_hits: int = 3, max_rules: int = 20, cuts: int = 24) -> list[Rule]:
    """An ordered list of rules, each of which marks low-quality rows."""
    n = len(bad)
    test_rows = np.arange(n) % 3 == 2
    left = np.ones(n, bool)
    rules: list[Rule] = []
    while len(rules) < max_rules:
        grow, prune = left & ~test_rows, left & test_rows
        if not (bad & grow).any() or not (bad & prune).any():
            break
        rule = _grow({k: v[grow] for k, v in table.items()}, bad[grow], cuts)
        rule, precision, hits = _prune(rule, {k: v[prune] for k, v in table.items()}, bad[prune])
        if not rule or precision < min_precision or hits < min_hits:
            break
        rules.append(rule)
        left &= ~_covers(rule, table, n)
    return rules


def train(statistics: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality",
          max_rows: int = 20_000) -> list[Rule]:
    """Learns from at most ``max_rows`` labelled documents, chosen by a hash of their id.

    ``label_col`` is 1 for good and 0 for low quality.  Rows the base rule already
    rejects are not learned from, so the list adds to it.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(
        F.col(id_col), (F.col(label_col) == 0).alias("is_low_quality"))
    rows = (statistics.where(~base_failed()).join(known, id_col)
            .select(F.xxhash64(id_col).alias("spread"), "is_low_quality",
                    *(c.cast("double").alias(k) for k, c in rates().items())))
    # Only the smallest hashes are sorted and sent: a fifth more rows than are wanted.
    share = 1.2 * max_rows / max(rows.count(), 1)
    if share < 1:
        rows = rows.where(F.col("spread") < int((2 * share - 1) * (1 << 63)))
    rows = rows.orderBy("spread").limit(max_rows).toPandas()
    if rows.empty:
        return []
    return learn_rules({k: rows[k].to_numpy() for k in rates()}, rows["is_low_quality"].to_numpy(dtype=bool))


def verdict(rules: list[Rule]) -> Column:
    """True for documents to keep: the first rule that fits rejects, otherwise the document stays."""
    keep = F.when(base_failed(), F.lit(False))
    for rule in rules:
        fits = F.lit(True)
        for test in rule:
            fits = fits & test.column()
        keep = keep.when(fits, F.lit(False))
    return keep.otherwise(F.lit(True))


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics of every document with ``base_failed`` and the decision ``kept``."""
    statistics = text_statistics(docs, id_col, text_col).checkpoint()
    rules = train(statistics, labels, id_col)
    return statistics.select("*", base_failed().alias("base_failed"), verdict(rules).alias("kept"))
