"""Chat formatting: reply trees to training conversations.

Messages name the message they answer.  Self-joins that double their reach each time
give every message its root, depth and score so far, so a tree of depth d takes about
log2(d) joins.  The best branches of each tree are chosen by their mean score and each
becomes one formatted conversation with the spans that a model is trained on.

Turns are marked by control strings.  A control string inside a text gets a backslash
after its first character (one more if it has some), which ``read_turns`` takes out again.

Defined results: null roles and texts are empty.  A message whose parent does not
exist begins a tree of its own.  Repeated ids within a tree keep the largest row.
Messages that answer each other in a circle have no root and are left out.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
_CONTROL = r"\|[A-Za-z0-9_]+\|>|/?INST\]|/?s>|</?SYS>>"
_PLAIN = re.compile(rf"([<\[])(\\*)({_CONTROL})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)({_CONTROL})")
_TURN = re.compile(re.escape(START) + r"(.*?)\n(.*?)" + re.escape(END), re.S)


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def format_turns(turns: list[tuple[str, str]], trained_role: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the spans of the texts to train on."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head = START + escape(role).replace("\\", "\\\\").replace("\n", "\\n") + "\n"
        body = escape(text)
        if role == trained_role:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that ``format_turns`` was given."""
    signs = {r"\n": "\n", r"\\": "\\"}
    return [(unescape(re.sub(r"\\[n\\]", lambda m: signs[m[0]], role)), unescape(text))
            for role, text in _TURN.findall(formatted)]


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """(tree_id, leaf, node_id) of every message on the ``branches`` best root-to-leaf paths of each tree.

    ``messages`` has tree_id, node_id, parent_id and score.
    """
    nodes = messages.select("tree_id", "node_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score"))
    known = nodes.select("tree_id", F.col("node_id").alias("parent_id"), F.lit(True).alias("known"))
    reach = nodes.join(known, ["tree_id", "parent_id"], "left").select(
        "tree_id", "node_id", F.when(F.col("known"), F.col("parent_id")).alias("up"), F.col("score").alias("total"),
        F.lit(1).cast("long").alias("depth")).checkpoint()
    parents = reach.where("up is not null").select("tree_id", F.col("up").alias("node_id")).distinct()
    jumps = []
    for _ in range(1 + math.ceil(math.log2(max(2, reach.count())))):
        if reach.where("up is not null").isEmpty():
            break
        jumps.append(reach.where("up is not null").select("tree_id", "node_id", "up"))
        above = reach.select("tree_id", F.col("node_id").alias("up"), F.col("up").alias("next"),
                             F.col("total").alias("more"), F.col("depth").alias("further"))
        reach = reach.join(above, ["tree_id", "up"], "left").select(
            "tree_id", "node_id", F.col("next").alias("up"), (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
            (F.col("depth") + F.coalesce("further", F.lit(0))).alias("depth")).checkpoint()
    best = Window.partitionBy("tree_id").orderBy(F.desc(F.col("total") / F.col("depth")), F.desc("depth"), "node_id")
    leaves = reach.where("up is null").join(parents, ["tree_id", "node_id"], "left_anti")
    path = (leaves.withColumn("place", F.row_number().over(best)).where(F.col("place") <= branches)
            .select("tree_id", F.col("node_id").alias("leaf"), "node_id"))
    for jump in reversed(jumps):
        path = path.union(path.join(jump, ["tree_id", "node_id"]).select("tree_id", "leaf", "up")).checkpoint()
    return path.join(reach.select("tree_id", "node_id", "depth"), ["tree_id", "node_id"])


def format_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """tree_id, leaf, formatted and loss_spans for the best branches of each reply tree.

    ``messages`` has tree_id, node_id, parent_id (longs), role, text and score.
    """
    fields = ["parent_id", "role", "text", "score"]
    rows = messages.groupBy("tree_id", "node_id").agg(F.max(F.struct(*fields)).alias("m")).select(
        "tree_id", "node_id", "m.*").checkpoint()
    told = best_branches(rows, branches).join(rows, ["tree_id", "node_id"])
    turns = F.struct("depth", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = told.groupBy("tree_id", "leaf").agg(F.sort_array(F.collect_list(turns)).alias("turns"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            done = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in batch.column("turns").to_pylist()]
            spans = [[{"start": a, "end": b} for a, b in s] for _, s in done]
            yield pa.RecordBatch.from_arrays(
                [batch.column("tree_id"), batch.column("leaf"), pa.array([f for f, _ in done], pa.string()), pa.array(spans, span)],
                ["tree_id", "leaf", "formatted", "loss_spans"])

    return grouped.mapInArrow(write, "tree_id bigint, leaf bigint, formatted string, loss_spans array<struct<start:bigint,end:bigint>>")


def conversation_messages(conversations: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) as reply trees in which each turn answers the one before.

    Rows without a turn number come first; equal numbers are ordered by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    node = F.row_number().over(order).cast("long")
    return conversations.select(F.col("conv_id").cast("long").alias("tree_id"), node.alias("node_id"),
                                (node - 1).alias("parent_id"), "role", "text", F.lit(0.0).alias("score"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of formatted conversations, from nothing but their text and spans.

    tree_id, n_turns, turns_sha256 (role, line feed, text, line feed for each turn), loss_chars
    and loss_sha256 (the texts under the spans, end to end), formatted_chars.
    """
    names = ["tree_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            rows = []
            for tree, text, spans in zip(*(batch.column(c).to_pylist() for c in ("tree_id", "formatted", "loss_spans"))):
                turns = read_turns(text)
                loss = "".join(unescape(text[s["start"]:s["end"]]) for s in spans)
                rows.append((tree, len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), digest(loss), len(text)))
            columns = zip(*rows) if rows else [()] * len(names)
            types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return formatted.select("tree_id", "formatted", "loss_spans").mapInArrow(
        read, "tree_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
