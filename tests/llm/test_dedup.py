"""Exact and near duplicates against plain comparisons of all pairs."""

import hashlib
import random
import re

import numpy as np

from metroframe.llm.components import components
from metroframe.llm.exact_dedup import exact_duplicates, grow_directory
from metroframe.llm.near_dedup import near_duplicates

WORDS = [f"w{k}é" if k % 7 == 0 else f"Word{k}" for k in range(400)]


def sample(seed=1):
    """Made-up texts: families of near copies, copies that differ in spacing, empty and odd rows."""
    rng = random.Random(seed)
    texts = [None, "", "", "  \n", "one two", "One  two ", "a", "x" * 70_000]
    for _ in range(12):
        base = [rng.choice(WORDS) for _ in range(rng.randint(30, 120))]
        texts.append(" ".join(base))
        texts.append("\n".join(base))
        for edits in (1, 1, 2, 3, 4, 6):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return list(enumerate(texts, start=5))


def joined(links, ids):
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(least[a], least[b])
            if least[a] != m or least[b] != m:
                least[a] = least[b] = m
                changed = True
    return least


def test_exact_duplicates_match_plain_grouping(make):
    rows = sample()
    norm = {i: re.sub(r"[ \t-\r]+", " ", t or "") for i, t in rows}
    for bits in (64, 2):  # with 2-bit keys nearly all texts collide
        got = exact_duplicates(make(rows), bucket_bytes=1_000, key_bits=bits).collect()
        assert len(got) == len(rows)
        for r in got:
            same = [i for i in norm if norm[i] == norm[r.doc_id]]
            assert (r.keep_id, r.group_size, r.kept) == (min(same), len(same), r.doc_id == min(same))
            assert r.text_sha256 == hashlib.sha256(norm[r.doc_id].encode()).hexdigest()


def test_exact_duplicates_read_the_documents_once(make, spark, tmp_path):
    path = str(tmp_path / "documents")
    rows = [(3, "a  b"), (None, "a b"), (3, "a b"), (4, "c"), (4, "d"), (None, None), (None, "")]  # made up, with repeated and missing ids
    make(rows).selectExpr("cast(doc_id as int) doc_id", "text").write.parquet(path)
    found = exact_duplicates(spark.read.parquet(path))
    assert found.inputFiles() and not any(path in f for f in found.inputFiles())  # the rest comes from the index
    assert dict(found.dtypes)["doc_id"] == "int"
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found.collect()), key=repr) == sorted(
        [(3, 3, 3, True), (3, 3, 3, True), (None, 3, 3, False), (4, 4, 1, True), (4, 4, 1, True), (None, None, 2, True),
         (None, None, 2, True)], key=repr)


def test_exact_duplicates_of_an_empty_table(make):
    assert exact_duplicates(make([])).collect() == []


def test_directory_doubles_only_where_needed():
    loads = np.zeros(16, int)
    assert grow_directory(loads, 10).tolist() == [0]
    loads[[0, 1, 15]] = 8, 8, 3
    directory = grow_directory(loads, 10).tolist()
    assert directory[0] != directory[1] and len(directory) == 16
    assert len(set(directory[8:])) == 1
    assert len(grow_directory(np.eye(16, dtype=int)[3] * 100, 10)) == 16  # one hot slot ends the splitting


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (200, 150)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: c for i, c in joined(links, {x for p in links for x in p}).items()}


def near_truth(rows):
    sets = {}
    for i, t in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    return sets, joined(links, sets)


def test_near_duplicates_match_all_pairs(make):
    rows = sample(2)
    sets, least = near_truth(rows)
    got = near_duplicates(make(rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), least[r.doc_id], least[r.doc_id] == r.doc_id)


def test_near_duplicates_in_one_large_family(make):
    """Longer posting lists than are joined pair by pair."""
    rng = random.Random(5)
    base = [rng.choice(WORDS) for _ in range(90)]
    rows = []
    for i in range(150):
        copy = list(base)
        for _ in range(rng.randint(0, 7)):
            copy[rng.randrange(len(copy))] = f"new{rng.random()}"
        rows.append((i, " ".join(copy)))
    _, least = near_truth(rows)
    assert {r.doc_id: r.component_id for r in near_duplicates(make(rows)).collect()} == least


def test_near_duplicates_of_an_empty_table(make):
    assert near_duplicates(make([])).collect() == []
