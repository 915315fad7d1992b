"""Repeated passages against a search of every stretch."""

import hashlib
import random
from collections import Counter

from metroframe.llm.repeats import remove_repeats


def plain(rows, length):
    data = {i: (t or "").encode() for i, t in rows}
    seen = Counter(d[k:k + length] for d in data.values() for k in range(len(d) - length + 1))
    found = {}
    for i, d in data.items():
        gone = bytearray(len(d))
        for k in range(len(d) - length + 1):
            if seen[d[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        runs = sum(1 for k, g in enumerate(gone) if g and (not k or not gone[k - 1]))
        found[i] = (len(d), sum(gone), runs, hashlib.sha256(bytes(b for b, g in zip(d, gone) if not g)).hexdigest())
    return found


def result(docs, length):
    sizes, left = remove_repeats(docs, length)
    changed = {r.key: r for r in left.collect()}
    found = {}
    for r in sizes.collect():
        c = changed.get(r.key)
        found[r.id] = (r.n_bytes, c.n_removed, c.n_spans, hashlib.sha256(c.kept).hexdigest()) if c else (r.n_bytes, 0, 0, r.whole_sha256)
    return found


def test_equals_a_search_of_every_stretch(make):
    rng = random.Random(3)
    letters = "abcdefghé "
    text = lambda n: "".join(rng.choice(letters) for _ in range(n))
    shared = [text(n) for n in (39, 40, 41, 60, 90, 200)]
    texts = [None, "", "short", "a" * 300, "ab" * 60, text(500)]
    for k in range(120):
        parts = [text(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            part = rng.choice(shared)
            if rng.random() < 0.5:  # a piece of it, or with one letter changed
                a = rng.randint(0, 20)
                part = part[a:] if rng.random() < 0.5 else part[:a] + "X" + part[a + 1:]
            parts += [part, text(rng.randint(0, 60))]
        texts.append("".join(parts))
    rows = list(enumerate(texts + texts[20:30]))
    assert result(make(rows), 40) == plain(rows, 40)


def test_empty_and_unrepeated_tables(make):
    assert result(make([]), 400) == {}
    assert result(make([(1, "x" * 399), (2, None)]), 400) == plain([(1, "x" * 399), (2, None)], 400)
