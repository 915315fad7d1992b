"""Personal data in texts: fixed formats by rule, the rest by a conditional random field.

E-mail and IP addresses, payment cards and international phone numbers have formats that can
be checked, and every match is reported.  A linear-chain conditional random field over word
shapes, trained on a small labelled table, adds what has no fixed format: passwords, keys
and tokens, and phone numbers written without a country code.  Words whose label cannot
depend on their neighbours are settled without decoding, so the chains are the short
stretches around words with digits, ``@`` or ``=`` and around what follows a cue such as
``password:``.

Defined results: null counts as the empty text, which has no spans.  Positions are code
points with an exclusive end.  A learned span that touches one of the fixed formats is dropped.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroframe.llm.crf import ChainModel
from metroframe.llm.textbytes import slices

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret")
Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
            free = domain.end()
        else:
            free = at + 1
        at = text.find("@", free)


def _addresses(text: str) -> Iterator[Span]:
    for run in _DOTTED.finditer(text):
        parts, start = run[0].split("."), run.start()
        for k in range(0, len(parts) - 3, 4):
            four = parts[k:k + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                yield "ip", start, end
            start = end + 1


def base_spans(text: str) -> list[Span]:
    """Leftmost, non-overlapping matches of each fixed format, by kind and start."""
    found = list(_emails(text)) if "@" in text else []
    if _DIGIT.search(text):
        found += _addresses(text)
        for m in _CARD.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
        for m in _PHONE.finditer(text):
            if 8 <= len(_DIGIT.findall(m[0])) <= 15:
                found.append(("phone", *m.span()))
    return found


#: Words with a digit, @ or = (first group), and all others.
_WORD = re.compile(r"([^\s0-9@=]*+[0-9@=]\S*+)|\S++")
_SIGNS = re.compile("[0-9@=]")
#: A secret's name, a sign and the value, which may have letters only.
_NAMED = re.compile(r"(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|auth|(?:api|access|private|secret)[_-]?key)[\"']?\s?[:=]\s*\S+", re.I)
_CUES = ("pass", "pwd", "secret", "token", "key", "auth", "phone", "tel", "call", "mobile", "fax",
         "order", "invoice", "page", "version", "isbn", "room", "year")


def shape(word: str) -> str:
    """Runs of upper, lower and digit signs, with the length of digit runs (at most 5)."""
    parts = []
    for m in re.finditer(r"[0-9]+|[A-Z]+|[a-z]+|[^A-Za-z0-9]", word[:60]):
        first = m[0][0]
        parts.append(f"9{min(len(m[0]), 5)}" if first.isdigit() and first.isascii() else
                     "A" if "A" <= first <= "Z" else "a" if "a" <= first <= "z" else
                     "x" if first.isalpha() else first)
    return "".join(parts[:14])


def _mixed(word: str) -> str:
    """Whether a word's value part looks random: how often letters and digits alternate."""
    value = re.split("[=:]", word)[-1]
    turns = len(re.findall(r"[A-Za-z][0-9]|[0-9][A-Za-z]", value[:60]))
    return f"{min(turns, 4)}{'long' if len(value) >= 12 else ''}"


def _cue(word: str) -> str:
    low = word.lower()
    return next((c for c in _CUES if c in low), "")


def _words(text: str) -> tuple[list[tuple[int, int]], list[tuple[str, bool]]]:
    """Places of the words, and the words with whether they are marked: by a sign or as part of a named value."""
    found = list(_WORD.finditer(text))
    places = [m.span() for m in found]
    words = [(m[0], m[1] is not None) for m in found]
    if ":" in text or "=" in text:
        starts = [start for start, _ in places]
        for m in _NAMED.finditer(text):
            for k in range(bisect_right(starts, m.start()) - 1, bisect_right(starts, m.end() - 1)):
                words[k] = (words[k][0], True)
    return places, words


def features(words: list[tuple[str, bool]], k: int) -> tuple:
    """``words`` are (word, whether it is marked); plain words only know their neighbours' shapes."""
    word, marked = words[k]
    near = [shape(words[j][0])[:6] if 0 <= j < len(words) and words[j][1] else "" for j in (k - 1, k + 1)]
    if not marked:
        return ("plain", "plain", *near, "", "=" if word == "=" else "")
    before = next(filter(None, (_cue(w) for w, _ in reversed(words[max(0, k - 2):k]))), "")
    return (shape(word), _mixed(word), *near, before, _cue(word) + "=" * ("=" in word))


def labelled_rows(seed: int = 7) -> list[str]:
    """The labelled table: made-up lines with spans written as {kind|text}."""
    rng = random.Random(seed)
    pick = lambda signs, n: "".join(rng.choice(signs) for _ in range(n))
    digits, hexa, alnum = "0123456789", "0123456789abcdef", "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789"
    words = "we met in the old town and he said that it was fine for them to send more next week".split()
    rows = []
    for _ in range(30):
        a, b = (" ".join(rng.sample(words, rng.randint(2, 6))) for _ in range(2))
        value = pick(rng.choice((hexa, alnum)), rng.randint(12, 32))
        phone = rng.choice((f"({pick(digits, 3)}) {pick(digits, 3)}-{pick(digits, 4)}", f"{pick(digits, 3)}-{pick(digits, 3)}-{pick(digits, 4)}"))
        name = rng.choice(("password", "passwd", "token", "api_key", "secret", "auth_token"))
        rows += [
            f"{a} {{secret|{name}={value}}} {b}",
            f'{a} {{secret|{name} = "{value}"}} {b}',
            f"{a} {rng.choice(('phone', 'tel', 'call', 'mobile'))} {{phone|{phone}}} {b}",
            f"{a} {rng.choice(('in', 'order', 'invoice', 'page', 'version', 'since'))} {pick(digits, rng.randint(1, 12))} {b}",
            f"{a} {pick(digits, 1)}.{pick(digits, 2)} {b} {pick(digits, 4)}-{pick(digits, 2)}-{pick(digits, 2)} {a}",
            f"{a} {{email|{pick('abcdef', 5)}.{pick(digits, 2)}@mail.example.org}} {b}",
            f"{a} {{ip|{rng.randint(1, 255)}.{rng.randint(1, 255)}.{rng.randint(1, 255)}.{rng.randint(1, 255)}}} {b}",
            f"{a} {{phone|+{rng.randint(1, 99)} ({pick(digits, 3)}) {pick(digits, 3)}-{pick(digits, 4)}}} {{card|4{pick(digits, 15)}}} {b}",
            f"{a} x={rng.randint(1, 99)} {b} a1 {a} {rng.choice(('covid19', 'mp3', '3rd', '2nd', 'h2o', 'b2b'))}",
        ]
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    for _ in range(30):
        a, b = (" ".join(rng.sample(words, rng.randint(2, 6))) for _ in range(2))
        name = rng.choice(("password", "Password", "passwd", "token", "api_key", "secret"))
        humps = "".join(pick(letters[:26], rng.randint(3, 7)).capitalize() for _ in range(rng.randint(3, 4)))
        rows += [
            f"{a} {{secret|{name}: {rng.choice((humps, pick(letters, rng.randint(12, 24))))}}} {b}",
            f"{a} {{secret|{name}: {pick(alnum, rng.randint(12, 24))}}} {b}",
            f"{a} {name}: {b}",
            f"{a} {name}: {b.capitalize()}",
        ]
    return rows


LABELS = ["O", *(f"{p}-{kind}" for kind in KINDS for p in "BI")]


def train(rows: list[str] | None = None) -> ChainModel:
    """Learns from a labelled table in the form of ``labelled_rows``."""
    chains = []
    for row in labelled_rows() if rows is None else rows:
        text, spans = "", []
        for kind, inside, plain in re.findall(r"\{(\w+)\|([^}]*)\}|([^{]+)", row):
            if kind:
                spans.append((kind, len(text), len(text) + len(inside)))
            text += inside or plain
        places, words = _words(text)
        names = ["O"] * len(words)
        for kind, start, end in spans:
            own = [k for k, (a, b) in enumerate(places) if a < end and start < b]
            for k in own:
                names[k] = f"{'B' if k == own[0] else 'I'}-{kind}"
        chains.append(([features(words, k) for k in range(len(words))], names))
    return ChainModel(LABELS).train(chains)


def learned_spans(texts: list[str], model: ChainModel) -> list[list[Span]]:
    """Spans that the model finds in each text."""
    reach = 2 if model.certain(("plain", "plain", "", "", "", ""), "O") else None
    items, places, lengths = [], [], []
    for t, text in enumerate(texts):
        searched = reach is None or _SIGNS.search(text) or ":" in text and _NAMED.search(text)
        marks, words = _words(text) if searched else ([], [])
        wanted = range(len(words)) if reach is None else sorted(
            {j for k, w in enumerate(words) if w[1] for j in range(max(0, k - reach), min(len(words), k + reach + 1))})
        last = (-1, -2)
        for k in wanted:
            if (t, k - 1) == last:
                lengths[-1] += 1
            else:
                lengths.append(1)
            last = (t, k)
            items.append(features(words, k))
            places.append((t, *marks[k]))
    found: list[list[Span]] = [[] for _ in texts]
    labels = model.decode(items, lengths)
    begins, at = set(), 0
    for n in lengths:
        begins.add(at)
        at += n
    for k, (label, (t, start, end)) in enumerate(zip(labels, places)):
        if label == "O":
            continue
        kind = label[2:]
        if label[0] == "I" and k not in begins and labels[k - 1][2:] == kind:
            found[t][-1] = (kind, found[t][-1][1], end)
        else:
            found[t].append((kind, start, end))
    return found


def _added(text: str, base: list[Span], learned: list[Span]) -> list[Span]:
    """Learned spans without outer punctuation that the formats do not cover or rule out."""
    kept = []
    for kind, start, end in learned:
        while start < end and text[start] in ".,;:!?'\"":
            start += 1
        while end > start and text[end - 1] in ".,;:!?'":
            end -= 1
        digits = len(_DIGIT.findall(text, start, end))
        sound = kind == "secret" and end - start >= 8 or kind == "phone" and 7 <= digits <= 15
        if sound and not any(a < end and start < b for _, a, b in base):
            kept.append((kind, start, end))
    return kept


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       labelled: list[str] | None = None, redact: bool = False) -> DataFrame:
    """id, spans (kind, start, end, base) ordered by kind and start and, if asked for, the redacted text.

    In the redacted text each span reads ``[KIND]``; a null text stays null.
    """
    model = train(labelled)
    place = {kind: k for k, kind in enumerate(KINDS)}
    names = [id_col, "spans"] + ["redacted"] * redact
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())]))

    def hide(text: str | None, spans: list[dict]) -> str | None:
        parts, at = [], 0
        for s in sorted(spans, key=lambda s: (s["start"], -s["end"])):
            if s["end"] > at:
                parts += [text[at:s["start"]], f"[{s['kind'].upper()}]"]
                at = s["end"]
        return text if not parts else "".join(parts) + text[at:]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            given = batch.column("text").to_pylist()
            texts = [t or "" for t in given]
            rows = []
            for text, learned in zip(texts, learned_spans(texts, model)):
                base = base_spans(text)
                spans = [(*s, True) for s in base] + [(*s, False) for s in _added(text, base, learned)]
                spans.sort(key=lambda s: (place[s[0]], s[1]))
                rows.append([dict(zip(("kind", "start", "end", "base"), s)) for s in spans])
            columns = [batch.column("id"), pa.array(rows, span)]
            if redact:
                columns.append(pa.array([hide(t, r) for t, r in zip(given, rows)], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names)

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        find, f"`{id_col}` {id_type}, spans array<struct<kind:string,start:bigint,end:bigint,base:boolean>>"
        + ", redacted string" * redact)
