"""Personal data: fixed formats against plain patterns, learned spans on held-out lines.  All of it is made up."""

import re

from metroframe.llm.personal_data import base_spans, features, find_personal_data, labelled_rows, luhn, train, learned_spans

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
TEXTS = [None, "", "a@b.c@d.e @x.y a@b a.b@c.d.", "é1.2.3.4.5.6.7.8 999.1.1.1 0001.2.3.4 1.2.3", "4111 1111-1111 1111 or 4111111111111112",
         "+1 (988) 555-2485, +49 30 1 +5 +1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6", "x" * 60_000 + "@" + "y" * 60_000, "7" * 50_000,
         "a@b.co_x@d.ef a--@-.-", "+" * 500 + "12345678"]


def plain_spans(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p[-400:]) <= 255 for p in m[0].split(".")),
                    "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                found.append((kind, *m.span()))
    return found


def test_fixed_formats_equal_plain_patterns():
    for text in TEXTS:
        if len(text or "") < 50_000:
            assert base_spans(text or "") == plain_spans(text or ""), text
    assert base_spans(TEXTS[6]) == [] and base_spans(TEXTS[7]) == []


def test_learned_spans_on_held_out_rows():
    model = train()
    right = wrong = missed = 0
    for row in labelled_rows(seed=99):
        text, wanted = "", set()
        for kind, inside, plain in re.findall(r"\{(\w+)\|([^}]*)\}|([^{]+)", row):
            if kind:
                wanted.add((kind, len(text), len(text) + len(inside)))
            text += inside or plain
        got = set(learned_spans([text], model)[0])
        right, wrong, missed = right + len(got & wanted), wrong + len(got - wanted), missed + len(wanted - got)
    assert right / (right + wrong) > 0.95 and right / (right + missed) > 0.95


def test_secrets_of_letters_behind_their_name():
    text = "so password: CorrectHorseBattery was it"
    assert learned_spans([text], train()) == [[("secret", 3, 32)]]
    for plain in ("the password: we said it was fine", "Password: They met in town", "only words here"):
        assert learned_spans([plain], train()) == [[]]


def test_cues_count_in_and_behind_long_words():
    url = "https://example.org/" + "a/" * 30
    assert features([(url, False), ("password:", True), ("9f12bb34f56789a12", True)], 2)[4] == "pass"
    assert features([(url + "?token=9f12bb34f56789a12", True)], 0)[5] == "token="
    text = f"see {url} password: 9f12bb34f56789a12 now"
    assert learned_spans([text], train()) == [[("secret", text.index("password"), text.index(" now"))]]


def test_own_table_without_signs_is_used():
    rows = ["{secret|hidden} {secret|hidden}"] * 20
    assert learned_spans(["words only"], train(rows))[0]


def test_spans_and_redaction(make):
    rows = list(enumerate(TEXTS + ["so token = \"9f12bb34f56789a12\" and password=1a2b3c4d5e6f7a8b. mail a@b.cd now", "clean words only"]))
    got = {r.doc_id: r for r in find_personal_data(make(rows), redact=True).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        assert [(s.kind, s.start, s.end) for s in got[i].spans if s.base] == base_spans(text or "")
    assert got[len(TEXTS)].redacted == "so [SECRET] and [SECRET]. mail [EMAIL] now"
    assert got[len(TEXTS) + 1].redacted == "clean words only" and got[0].redacted is None
    assert find_personal_data(make([])).collect() == []
