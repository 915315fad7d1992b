"""Licence scan: ordered signature rules over the words of each text, in DataFrame functions only.

A text is searched only where one of the rules' keywords stands; there, the keyword's own
rules look at the words before and after it.  Of overlapping detections, one that lies
inside another of at least its priority is dropped; the occurrences of the base phrases
always stay.

Defined results: null and empty texts have no words and score 0.  Lower-casing covers A-Z
only.  Repeated statements count each time, their label once.  Each row gives one row, also
when its id is null or repeated.  Columns other than id and text are not read.
"""

from __future__ import annotations

import json
import string
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metroframe.llm.license_rules import Rule, rules

#: Words looked at on each side of a keyword; no rule is longer.
REACH = 20
PRIORITIES = (1, 2, 3, 4)


def spaced_words(text: Column) -> Column:
    """The lower-cased words of a text with one space between them."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.trim(F.regexp_replace(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))


def _any_of(keys: list[str]) -> str:
    """A pattern for any of the words, grouped by first letter so that most words fail at once."""
    by_letter = defaultdict(list)
    for key in keys:
        by_letter[key[0]].append(key[1:])
    return "|".join(f"{letter}(?:{'|'.join(ends)})" for letter, ends in by_letter.items())


def _table(found: list[Rule]) -> Column:
    """Keyword -> its rules, as a constant map.  Read from one string, since a plan with a literal for each part is slow to build."""
    by_key = defaultdict(list)
    for r in found:
        by_key[r.key].append({"label": r.label, "priority": r.priority, "base": r.base,
                              "head": f"(?<![^ ]){r.head}$", "tail": f"^{r.tail}(?![^ ])"})
    return F.from_json(F.lit(json.dumps(by_key)), "map<string,array<struct<label:string,priority:int,base:boolean,head:string,tail:string>>>")


def _matched_words(text: Column, pattern: Column) -> Column:
    part = F.call_function("regexp_extract", text, pattern, F.lit(0))
    return F.length(part) - F.length(F.replace(part, F.lit(" "), F.lit("")))


def detections(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               found: list[Rule] | None = None) -> DataFrame:
    """One row per document: id, n_words and every detection (label, priority, base, start, end)."""
    found = rules() if found is None else found
    keys = sorted({r.key for r in found})
    table = _table(found)
    spaced = docs.select(F.col(id_col), spaced_words(F.col(text_col)).alias("_spaced"))
    gated = spaced.select(
        id_col,
        F.when(F.col("_spaced") == "", 0).otherwise(
            F.length("_spaced") - F.length(F.replace("_spaced", F.lit(" "), F.lit(""))) + 1).cast("long").alias("n_words"),
        F.when(F.col("_spaced").rlike(rf"(?<![^ ])(?:{_any_of(keys)})(?![^ ])"), F.split("_spaced", " ")).alias("_words"))

    def around(place: Column) -> Column:
        at = place["at"]
        start = F.greatest(at - REACH, F.lit(0))
        return F.struct(
            at.alias("at"), place["word"].alias("word"),
            F.concat_ws("", F.transform(F.slice("_words", start + 1, at - start), lambda w: F.concat(w, F.lit(" ")))).alias("before"),
            F.concat_ws("", F.transform(F.slice("_words", at + 2, F.lit(REACH)), lambda w: F.concat(F.lit(" "), w))).alias("after"))

    def match(place: Column) -> Column:
        own = F.filter(F.element_at(table, place["word"]),
                       lambda r: F.rlike(place["after"], r["tail"]) & F.rlike(place["before"], r["head"]))
        return F.transform(own, lambda r: F.struct(
            r["label"].alias("label"), r["priority"].alias("priority"), r["base"].alias("base"),
            (place["at"] - _matched_words(place["before"], r["head"])).alias("start"),
            (place["at"] + 1 + _matched_words(place["after"], r["tail"])).alias("end")))

    places = F.filter(F.transform("_words", lambda w, i: F.struct(i.alias("at"), w.alias("word"))),
                      lambda p: p["word"].isin(keys))
    return gated.select(id_col, "n_words", F.transform(places, around).alias("_places")).select(
        id_col, "n_words", F.flatten(F.transform("_places", match)).alias("found"))


def _left_after_suppression(ordered: Column) -> Column:
    """Labels (distinct) and highest priority of the detections that are not inside an earlier one of at least their priority.

    ``ordered`` begins with the detections that start first and, of these, the longest.  ``reached`` holds how
    far the detections so far go, for each priority or a higher one.
    """
    start = F.struct(F.array(*[F.lit(-1)] * len(PRIORITIES)).alias("reached"), F.array().cast("array<string>").alias("labels"),
                     F.lit(0).alias("best"))

    def add(so_far: Column, d: Column) -> Column:
        stays = d["base"] | (F.element_at(so_far["reached"], d["priority"]) < d["end"])
        labels = so_far["labels"]
        return F.struct(
            F.transform(so_far["reached"], lambda end, k: F.when(k < d["priority"], F.greatest(end, d["end"])).otherwise(end)).alias("reached"),
            F.when(stays & ~F.array_contains(labels, d["label"]), F.array_append(labels, d["label"])).otherwise(labels).alias("labels"),
            F.when(stays, F.greatest(so_far["best"], d["priority"])).otherwise(so_far["best"]).alias("best"))

    return F.aggregate(ordered, start, add)


def license_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: n_words, the base phrases' places and labels, all labels left after suppression, a score.

    The score is the highest priority among what is left, as a share of the highest there is.
    A document's detections are settled within its row, so nothing is shuffled.
    """
    by_place = F.array_sort(F.transform(F.coalesce("found", F.array()), lambda d: F.struct(
        d["start"].alias("start"), (-d["end"]).alias("back"), (-d["priority"]).alias("below"), d["label"].alias("label"),
        d["base"].alias("base"), d["end"].alias("end"), d["priority"].alias("priority"))))
    rows = detections(docs, id_col, text_col).select(id_col, "n_words", by_place.alias("_found")).select(
        id_col, "n_words", F.filter("_found", lambda d: d["base"]).alias("_base"), _left_after_suppression(F.col("_found")).alias("_left"))
    written = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return rows.select(
        id_col, "n_words",
        F.size("_base").cast("long").alias("n_base"),
        F.array_min("_base.start").cast("long").alias("first_word"),
        F.array_max("_base.start").cast("long").alias("last_word"),
        written(F.col("_base.label")).alias("base_labels"),
        written(F.col("_left.labels")).alias("labels"),
        (F.col("_left.best") / F.lit(PRIORITIES[-1])).alias("score"))
