"""Digests that the corpus jobs derive, on the smallest tables."""

import hashlib
import re
from collections import Counter

from metroframe.llm import jobs
from metroframe.llm.personal_data import BASE_KINDS, base_spans
from metroframe.llm.quality_rules import text_statistics


def test_personal_data_digests(spark, data_root):
    folder = f"{data_root}/sf0.01"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = 0
    for r in jobs.personal_data(spark, folder).collect():
        spans = base_spans(texts[r.doc_id])
        assert [r[f"n_{k}"] for k in BASE_KINDS] == [sum(s[0] == k for s in spans) for k in BASE_KINDS]
        written = [f"{k}:{a}:{b}" for k, a, b in spans]
        assert r.base_sha256 == hashlib.sha256(",".join(written).encode()).hexdigest()
        assert set(written) <= set(r.spans.split(",")) or not written
        found += len(spans)
    assert found


def test_quality_verdicts_on_labelled_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    judged = jobs.quality_verdicts(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    n = {(r.quality, r.kept): r["count"] for r in judged.where("not base_failed and quality is not null").groupBy("quality", "kept").count().collect()}
    assert n[1, True] / (n[1, True] + n.get((1, False), 0)) > 0.99
    assert n.get((0, False), 0) / (n.get((0, False), 0) + n.get((0, True), 0)) > 0.8


def test_page_texts_are_the_articles(spark, data_root):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").collect()}
    article = re.compile("<article>(.*?)</article>", re.S)
    wrong = 0
    for r in jobs.page_texts(spark, f"{data_root}/sf0.01").collect():
        words = lambda markup: re.sub("<[^>]*>", " ", markup).replace("&amp;", "&").replace("&quot;", '"').split()
        wrong += r.text.split() != words("".join(article.findall(pages[r.page_id]))) or r.n_chars != len(r.text)
    assert wrong == 0


def quality_counts(text):
    """The statistics of a text, counted word by word."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
    repeated = {k + j for k in range(len(words) - 7) if runs[tuple(words[k:k + 8])] > 1 for j in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def thue_morse(first, second):
    """1,024 letters; swapping both letters gives a text that weak polynomial hashes can't tell from it."""
    return "".join(second if k.bit_count() % 2 else first for k in range(1024))


def test_quality_statistics_equal_plain_counts(spark, data_root, make):
    texts = [r.text or "" for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()]
    texts += ["", "a\n a\na\n\n\n", "x " * 30, f"{thue_morse('a', 'b')}\n{thue_morse('b', 'a')}", "é€ <b>\r\né€ <b>\r"]
    got = {r.doc_id: tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
           for r in text_statistics(make(list(enumerate(texts)))).collect()}
    assert got == {k: quality_counts(t) for k, t in enumerate(texts)}
