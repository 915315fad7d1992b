"""Main text of web pages: a conditional random field over the leaf blocks of the DOM.

A page is cut into leaf blocks, each with the text between two block-level tags.  A
linear-chain conditional random field labels the sequence of blocks as article or not,
from the tags and the class and id names around a block and from its text.  It is trained
on a small set of labelled pages.

Defined results: a null or empty page, or one without article blocks, has the empty text.
Character references are decoded once, white space inside a block becomes one space,
and blocks are joined by line feeds.  Comments, scripts, styles and the head are not text.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroframe.llm.crf import ChainModel
from metroframe.llm.textbytes import slices

_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike "
                    "strong sub sup time tt u var wbr label output ruby rb rt rp picture map".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not text of the page.
_SILENT = frozenset("head title script style noscript template iframe svg object select option textarea button audio video canvas".split())
#: Elements that stand inside a line of text without ending it.
_WITHIN = (_SILENT | _VOID) - {"head", "title", "col", "hr"}
_OF_HEAD = frozenset("base link meta noscript script style template title".split())
#: Tags that an opening tag of the same group closes.
_CLOSES = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
           "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
_ENDS_P = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr "
                    "main nav ol p pre section table ul".split())
_REGIONS = ("nav", "header", "footer", "aside", "form", "article", "main", "figure", "dialog", "menu", "address")
#: Parts of class and id names that tell what a box is for.
_HINTS = {
    "menu": ("nav", "menu", "breadcrumb", "tabs"), "advert": ("ad", "ads", "advert", "sponsor", "promo", "banner"),
    "side": ("sidebar", "side", "widget", "related", "recommended"), "talk": ("comment", "comments", "reply", "replies", "discussion", "disqus"),
    "notice": ("cookie", "consent", "notice", "gdpr", "popup", "modal", "alert", "newsletter", "subscribe"),
    "foot": ("footer", "copyright", "legal"), "head": ("header", "masthead", "topbar", "logo"), "share": ("share", "social", "login", "search"),
    "text": ("content", "article", "post", "entry", "story", "body", "text", "main"),
}
_HINT_OF = {word: hint for hint, words in _HINTS.items() for word in words}


class Block(NamedTuple):
    tag: str
    region: str
    hint: str
    text: str
    linked: int  # characters inside links


class _Blocks(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str]] = []
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = self.links = self.silent = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            tags = [t for t, _ in self.open]
            region = next((t for t in reversed(tags) if t in _REGIONS), "")
            hint = next((h for _, h in reversed(self.open) if h), "")
            self.blocks.append(Block(tags[-1] if tags else "", region, hint, text, self.linked))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.parts.append(" ")
            return
        if self.in_head() and tag not in _OF_HEAD:  # its end tag may be left out
            self.pop()
        if self.silent or tag in _WITHIN:
            if tag not in _VOID:
                self.open.append((tag, ""))
                self.silent += tag in _SILENT
            return
        self.end_block()
        self.links = 0
        closes = _CLOSES.get(tag, set()) | ({"p"} if tag in _ENDS_P else set())
        while self.open and self.open[-1][0] in closes:
            self.pop()
        if tag not in _VOID:
            names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
            hint = next((_HINT_OF[w] for w in re.split("[^a-z]+", names) if w in _HINT_OF), "")
            self.open.append((tag, hint))
            self.silent += tag in _SILENT

    def in_head(self) -> bool:
        return bool(self.open) and self.open[-1][0] == "head"

    def pop(self) -> str:
        tag = self.open.pop()[0]
        self.silent -= tag in _SILENT
        return tag

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        # Only drawings and formulas may close themselves; elsewhere the slash means nothing.
        if tag not in ("svg", "math") and not any(t == "svg" for t, _ in self.open):
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in _INLINE:
            self.links -= tag == "a" and self.links > 0
            return
        tags = [t for t, _ in self.open]
        known = tag in tags
        around = tags[:len(tags) - 1 - tags[::-1].index(tag)] if known else tags
        if tag not in _WITHIN and _SILENT.isdisjoint(around):
            self.end_block()
        if known:
            while self.pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self.in_head() and data.strip():
            self.pop()
        if not self.silent:
            self.parts.append(data)
            self.linked += len(data) * (self.links > 0)


def leaf_blocks(html: str) -> list[Block]:
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


def features(block: Block) -> tuple:
    size = sum(len(block.text) > n for n in (25, 80, 200))
    links = "links" if 2 * block.linked > len(block.text) else ""
    return (block.region, block.hint, block.tag, f"{size}{links}", "stop" if block.text[-1] in ".!?:;\"'" else "",
            f"{block.region}/{block.hint}", "sign" if "©" in block.text else "")


def labelled_pages(pages: int = 150, seed: int = 11) -> list[tuple[str, list[bool]]]:
    """The labelled set: made-up pages of varied build, with a label for each leaf block."""
    rng = random.Random(seed)
    vocabulary = "the of a river town said new they from market light winter over found letter small green road".split()
    words = lambda a, b: " ".join(rng.choice(vocabulary) for _ in range(rng.randint(a, b)))
    found = []
    for _ in range(pages):
        labels: list[bool] = []

        def block(tag: str, text: str, keep: bool, link: bool = False) -> str:
            labels.append(keep)
            return f"<{tag}>{'<a href=x>' if link else ''}{text}{'</a>' if link else ''}</{tag}>"

        def links(n: int) -> str:
            return "<ul>" + "".join(block("li", words(1, 3), False, True) for _ in range(n)) + "</ul>"

        def side() -> str:
            kind = rng.choice(("ad", "aside", "related", "notice", "form", "share"))
            long = words(3, 60) + rng.choice((".", ""))
            if kind == "form":
                return f"<form>{block('label', words(1, 4), False)}{block('p', long, False)}</form>"
            if kind == "aside":
                return f"<aside>{block('h3', words(1, 4), False)}{block('p', long, False)}</aside>"
            name = {"ad": ("ad", "advert", "sponsor"), "related": ("related", "sidebar"), "notice": ("cookie-notice", "newsletter"),
                    "share": ("share", "social")}[kind]
            return f'<div class="{rng.choice(name)}">' + (block("p", long, False) if rng.random() < 0.5 else labels.append(False) or long) + "</div>"

        parts = []
        if rng.random() < 0.4:
            parts.append(f"<header>{block('p', words(1, 6), False)}</header>")
        if rng.random() < 0.8:
            parts.append(f"<nav>{links(rng.randint(2, 7))}</nav>")
        else:
            parts.append(f'<div class="menu">{links(rng.randint(2, 7))}</div>')
        parts += [side() for _ in range(rng.randint(0, 2))]
        body = [block(rng.choice(("h1", "h2")), words(2, 12), True)]
        for _ in range(rng.randint(1, 9)):
            if rng.random() < 0.12:
                body.append(side())
            tag = rng.choices(("p", "h2", "li", "blockquote", "pre", "td"), (12, 2, 1, 1, 1, 1))[0]
            body.append(block(tag, words(1, 8) if tag in ("h2", "td") else words(2, 80) + rng.choice((".", ".", "?", "")), True))
        around = rng.choice(("<article>{}</article>", "<article>{}</article>", "<main>{}</main>", '<div class="content">{}</div>',
                             '<main><div id="post-body">{}</div></main>'))
        parts.append(around.format("".join(body)))
        if rng.random() < 0.4:
            talk = "".join(block("p", words(2, 50) + ".", False) for _ in range(rng.randint(1, 4)))
            parts.append(f'<{rng.choice(("section", "div"))} class="comments">{talk}')
            parts.append("</section></div>")
        parts += [side() for _ in range(rng.randint(0, 2))]
        if rng.random() < 0.9:
            labels.append(False)
            parts.append(f"<footer>{rng.choice(('&copy; ', ''))}{words(2, 40)}.</footer>")
        found.append(("<html><head><title>x</title></head><body>" + "".join(parts) + "</body></html>", labels))
    return found


def train(pages: list[tuple[str, list[bool]]] | None = None) -> ChainModel:
    chains = []
    for html, labels in labelled_pages() if pages is None else pages:
        blocks = leaf_blocks(html)
        chains.append(([features(b) for b in blocks], ["text" if keep else "other" for keep in labels]))
    return ChainModel(["other", "text"]).train(chains)


def main_texts(pages: list[str], model: ChainModel) -> list[str]:
    blocks = [leaf_blocks(html) for html in pages]
    labels = iter(model.decode([features(b) for own in blocks for b in own], [len(own) for own in blocks]))
    return ["\n".join(b.text for b in own if next(labels) == "text") for own in blocks]


def extract_text(pages: DataFrame, html_col: str = "html", labelled: list[tuple[str, list[bool]]] | None = None) -> DataFrame:
    """``pages`` with the column ``text`` in place of the markup (and of any column of that name)."""
    model = train(labelled)
    kept = [c for c in pages.columns if c not in (html_col, "text")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_html"):
            texts = main_texts([h or "" for h in batch.column("_html").to_pylist()], model)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.string())], [*kept, "text"])

    fields = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in kept)
    return pages.select(*kept, F.col(html_col).alias("_html")).mapInArrow(extract, f"{fields}, text string")
