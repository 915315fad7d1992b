"""Repeated runs of words against a search of every run."""

import random

import pyarrow as pa
import pytest

from metroframe.llm import repeated_spans
from metroframe.llm.repeated_spans import blocks, remove_repeated_spans


def plain(rows, width):
    words = [(i, (t or "").split()) for i, t in rows]
    order = lambda i: float("inf") if i is None else i
    least = {}
    for i, w in words:
        for k in range(len(w) - width + 1):
            run = tuple(w[k:k + width])
            least[run] = min(least.get(run, float("inf")), order(i))
    found = []
    for i, w in words:
        gone = set()
        for k in range(len(w) - width + 1):
            if least[tuple(w[k:k + width])] < order(i):
                gone |= set(range(k, k + width))
        found.append((order(i), len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(found)


def result(docs, width):
    every, changed = remove_repeated_spans(docs, width)
    left = {r.key: r for r in changed.collect()}
    return sorted((float("inf") if r.id is None else r.id, r.n_words, left[r.key].n_removed if r.key in left else 0,
                   left[r.key].text if r.key in left else r.text) for r in every.collect())


def documents(seed, letters="abcdeé"):
    rng = random.Random(seed)
    words = lambda n: [rng.choice(letters) + rng.choice(letters + "XYZ") for _ in range(n)]
    shared = [words(n) for n in (12, 13, 14, 20, 40, 90)]
    texts = [None, "", " \n", "one", "a " * 60, "a b " * 40, " ".join(words(300))]
    for _ in range(120):
        parts = words(rng.randint(0, 15))
        for _ in range(rng.randint(0, 3)):
            part = list(rng.choice(shared))
            if rng.random() < 0.5:
                part[rng.randrange(len(part))] = "new"
            a = rng.choice([0, 0, rng.randrange(10)])
            parts += part[a:] + words(rng.randint(0, 15))
        texts.append(rng.choice([" ", "\n", "  "]).join(parts))
    return texts


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_a_search_of_every_run(make, seed):
    texts = documents(seed)
    ids = random.Random(seed).sample(range(1000), len(texts))
    rows = list(zip(ids, texts)) + [(2000 + k, t) for k, t in enumerate(texts[20:40])]
    assert result(make(rows), 13) == plain(rows, 13)


def test_repeated_rows_and_missing_ids(make):
    long = " ".join(f"w{k}" for k in range(30))
    rows = [(5, long), (5, long), (7, "x " + long), (None, long + " y"), (None, None), (3, "only this")]
    assert result(make(rows), 13) == plain(rows, 13)
    assert result(make([]), 13) == []


def test_long_texts_in_blocks(make, monkeypatch):
    monkeypatch.setattr(repeated_spans, "SLICE_BYTES", 40)
    texts = documents(3)
    for text in texts[6:30]:
        text = " ".join(text.split())
        batch = pa.record_batch([pa.array([text])], ["text"])
        runs = [(k + before, tuple(w[k:k + 13])) for _, before, part in blocks(iter([batch]), 13)
                for w in [part[0].as_py().split()] for k in range(len(w) - 12)]
        w = text.split()
        assert runs == [(k, tuple(w[k:k + 13])) for k in range(len(w) - 12)]
