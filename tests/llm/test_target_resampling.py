"""Importance resampling against the formula worked word by word."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from metroframe.llm.target_resampling import BUCKETS, gain_planes, resample, summed_gains, word_buckets

WORDS = ["Metro", "train", "délai", "x1", "the", "THE", "a", "2024", "ünder", "bus"]


def buckets(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [zlib.crc32(w.encode()) % 10000 for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)]


def plain(rows, target, percent, min_words):
    s, t = Counter(b for _, x in rows for b in buckets(x)), Counter(b for x in target for b in buckets(x))
    total_s, total_t = sum(s.values()) + 10000, sum(t.values()) + 10000
    found = {}
    for i, text in rows:
        b = buckets(text)
        gain = sum(math.floor(1000 * math.log((t[k] + 1) * total_s / ((s[k] + 1) * total_t))) for k in b)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = gain // len(b) if b else 0
        found[i] = [len(b), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((i for i in found if found[i][0] >= min_words), key=lambda i: (-found[i][2], i))
    for rank, i in enumerate(able[:len(able) * percent // 100], 1):
        found[i][3] = rank
    return found


def test_equals_the_formula(spark, make):
    rng = random.Random(4)
    text = lambda: rng.choice([" ", "-", "\n", "_"]).join(rng.choices(WORDS, range(1, 11), k=rng.randint(0, 60)))
    rows = [(i, text()) for i in range(400)] + [(500, None), (501, ""), (502, "?!"), (503, "the " * 70_000)]
    target = ["délai délai metro", None, "", "unseen x1"]
    benchmark = spark.createDataFrame([(k, x) for k, x in enumerate(target)], "item_id long, text string")
    got = {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in resample(make(rows), benchmark).collect()}
    assert got == plain(rows, target, 10, 20)
    assert sum(v[3] is not None for v in got.values()) > 20


def test_repeated_rows_missing_ids_and_empty_tables(spark, make):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    rows = [(1, "a b"), (1, "a b"), (2, "a b"), (None, "a b"), (None, None)]
    got = resample(make(rows), benchmark, percent=100, min_words=1).collect()
    assert len(got) == 5
    assert sorted(r["rank"] for r in got if r.doc_id) == [1, 2, 3]
    assert [(r.score, r["rank"]) for r in got if r.doc_id is None] == [(None, None)] * 2
    assert resample(make([]), benchmark).collect() == []


def test_bit_planes_add_up_to_the_plain_sum():
    rng = np.random.default_rng(1)
    values = rng.integers(-9000, 9000, BUCKETS)
    counts = rng.integers(0, 70_000, (3, BUCKETS)) * (rng.random((3, BUCKETS)) < 0.1)
    owner, bucket = np.nonzero(counts)
    got = summed_gains(owner, bucket, counts[owner, bucket], 3, *gain_planes(values))
    assert got.tolist() == (counts * values).sum(axis=1).tolist()


def test_long_texts_are_cut_between_words_only():
    text = ("wörd" * 400_000 + " Next ").encode() * 2
    assert np.concatenate(list(word_buckets(text))).tolist() == buckets(text.decode())
