"""Fill-in-the-middle examples against plain slicing, and back."""

import hashlib
import random

import pytest

from metroframe.llm.fill_in_middle import Measured, Summaries, chunk_ends, fill_in_middle, restored


def plain(i, text):
    text = text or ""
    h = [int(hashlib.sha256(f"1:{i}".encode()).hexdigest()[k:k + 8], 16) for k in (0, 8, 16, 24)]
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_equals_plain_slicing_and_restores(make):
    rng = random.Random(2)
    shared = "".join(rng.choice("aé漢😀 \n<S") for _ in range(5000))
    texts = [None, "", "x", "<", "<P", "a<M>b", "漢" * 40_000, "a" * 70_000, shared + "<S>" + shared, "<P><S><M>", "\\Q<\\E>"]
    for _ in range(300):
        a, n = rng.randrange(5000), rng.choice([3, 50, 4000])
        texts.append(rng.choice(["", "é"]) + shared[a:a + n] + rng.choice(["", shared]))
    rows = list(enumerate(texts, 3)) + [(3, "again"), (3, "again")]
    made = fill_in_middle(make(rows))
    got = made.withColumn("back", restored(made.form, made.output)).collect()
    key = lambda r: (r[0], r[1] or "")
    assert len(got) == len(rows)
    for (i, text), r in zip(sorted(rows, key=key), sorted(got, key=lambda r: (r.doc_id, r.back))):
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain(i, text)
        assert r.back == (text or "")
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_markers_across_chunk_borders_are_found(monkeypatch):
    monkeypatch.setattr("metroframe.llm.fill_in_middle.LONGEST_CHUNK", 1)
    for text, marked in ((b"aa<S>aa", True), (b"<S", False), (b"<<P>", True), (b"< S>", False)):
        assert list(chunk_ends(text)) == list(range(1, len(text) + 1))
        assert Measured(text, Summaries(("<P>", "<S>", "<M>"))).marked == marked


def test_chunks_of_a_shared_passage_are_equal():
    rng = random.Random(1)
    passage = rng.randbytes(50_000)
    cut = lambda text: {text[a:b] for a, b in zip([0, *chunk_ends(text)], chunk_ends(text))}
    assert len(cut(passage) & cut(b"other start" + passage)) > 30


def test_empty_table_missing_ids_and_ambiguous_markers(make):
    assert fill_in_middle(make([])).collect() == []
    assert len(fill_in_middle(make([(None, "some text"), (None, None)])).collect()) == 2
    with pytest.raises(ValueError):
        fill_in_middle(make([]), markers=("<P>", "<<", "<M>"))
