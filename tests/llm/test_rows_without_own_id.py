"""Rows with a null or repeated id: each row gives one row, in every operator that returns a row per document."""

from collections import Counter

import pytest

from metroframe.llm.byte_bpe import encode_documents
from metroframe.llm.exact_dedup import exact_duplicates
from metroframe.llm.fill_in_middle import fill_in_middle
from metroframe.llm.license_scan import license_scan
from metroframe.llm.near_dedup import near_duplicates
from metroframe.llm.personal_data import find_personal_data
from metroframe.llm.quality_rules import judge
from metroframe.llm.repeated_spans import remove_repeated_spans
from metroframe.llm.repeats import remove_repeats
from metroframe.llm.target_resampling import resample

TEXT = "All rights reserved by the people who wrote this small text for a test of rows that share one id"
ROWS = [(None, TEXT), (None, TEXT), (None, "another text"), (4, TEXT), (4, TEXT), (5, None), (5, "different " + TEXT)]


@pytest.mark.parametrize("operator", [
    encode_documents, exact_duplicates, fill_in_middle, license_scan, near_duplicates, find_personal_data,
    lambda docs: judge(docs, docs.sparkSession.createDataFrame([(4, 1)], "doc_id long, quality long")),
    lambda docs: resample(docs, docs.select("text")),
    lambda docs: remove_repeats(docs, 40)[0].withColumnRenamed("id", "doc_id"),
    lambda docs: remove_repeated_spans(docs)[0].withColumnRenamed("id", "doc_id")],
    ids=["byte tokens", "exact duplicates", "middle examples", "licences", "near duplicates", "personal data", "quality",
         "resampling", "repeated passages", "repeated spans"])
def test_one_row_for_each_row(make, operator):
    assert Counter(r.doc_id for r in operator(make(ROWS)).collect()) == Counter(i for i, _ in ROWS)


def test_repeated_rows_are_counted_apart(make):
    found = [(r.doc_id, r.n_base) for r in license_scan(make(ROWS)).collect()]
    assert Counter(found) == Counter((i, int("rights" in (t or ""))) for i, t in ROWS)
    _, left = remove_repeats(make(ROWS), 40)
    # The text stands in five rows; one of them has a word of its own before it.
    assert sorted(bytes(r.kept) for r in left.collect()) == [b""] * 4 + [b"different "]


def test_of_equal_texts_the_row_with_an_id_stays(make):
    rows = [(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(make(ROWS)).collect()]
    assert Counter(rows) == Counter({(None, 4, 4, False): 2, (4, 4, 4, True): 2, (None, None, 1, True): 1, (5, 5, 1, True): 2})
