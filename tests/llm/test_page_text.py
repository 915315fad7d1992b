"""Page text on held-out labelled pages and on odd markup.  All pages are made up for the test."""

from metroframe.llm.page_text import extract_text, labelled_pages, leaf_blocks, main_texts, train

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">home</a></li><li><a href="/b">news</a></li></ul></nav><!-- ad 1 --><div class="ad">Buy it now, it is good.</div>
<article><h1>A &amp;amp; B </h1><p><b>First  line\n of&nbsp;text.<br><p>Second &lt;p&gt; line &copy; here.</p><div class="ad">Buy more.</div></article>
<div class="comments"><p>I liked this text a lot.</p></div><footer>&copy; example &middot; All the rest.</footer>"""


def test_held_out_pages():
    model, right, total = train(), 0, 0
    for html, labels in labelled_pages(80, seed=5):
        blocks = leaf_blocks(html)
        assert len(blocks) == len(labels)
        wanted = "\n".join(b.text for b, keep in zip(blocks, labels) if keep)
        right, total = right + (main_texts([html], model) == [wanted]), total + 1
    assert right / total > 0.95


def test_omitted_and_self_closed_tags_lose_no_text():
    texts = lambda html: [b.text for b in leaf_blocks(html)]
    assert texts("<html><head><title>t</title><body><p>one<p>two") == ["one", "two"]
    assert texts("<head><title>t</title><meta charset=x><p>one") == ["one"]
    assert texts("<head><title>t</title>one<p>two") == ["one", "two"]
    assert texts("<p>one <svg/> two</p><p>three") == ["one two", "three"]
    assert texts("<p>one <svg><path d='x'/><title>no</title></svg>two</p>") == ["one two"]
    assert texts("<p>one <script>var a = '<p>no</p>';</script>two <style>p{}</style>three</p>") == ["one two three"]
    assert texts("<p>one <noscript><div>no</div></noscript><img src=x>two<hr>three</p>") == ["one two", "three"]
    assert texts("<div>one <button>no</div><div>two</div>") == ["one", "two"]
    assert texts("<div/>one</div><select><option>no<option>no</select>two") == ["one", "two"]


def test_odd_pages(spark):
    rows = [(1, "u", PAGE, "x"), (2, None, None, None), (3, "u", "", "x"), (4, "u", "<article><p>" + "long words " * 9000, "x"),
            (5, "u", "<" * 500 + "<!-- open", "x")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in extract_text(table).collect()}
    assert got[1] == "A &amp; B\nFirst line of text.\nSecond <p> line © here."
    assert got[2] == got[3] == "" and got[4] == ("long words " * 9000).strip()
    assert len(got) == 5
    assert extract_text(table.limit(0)).collect() == []
