"""Turns trees of replies into one formatted conversation per chosen branch."""

from __future__ import annotations

import re
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agelens.llm.words import extended
from agelens.session import cut_lineage

LEVELS = 40  # of doubling: paths of up to 2^40 messages

# What opens and closes a turn of each role. Other roles are written into their own marks.
MARKS = {"user": ("[INST] ", " [/INST]"), "assistant": ("<s> ", " </s>"), "system": ("<<SYS>> ", " <</SYS>>")}
_CONTROL = re.compile(r"([<\[])(\\*)(?=/?s>|/?INST\]|<SYS>>|</SYS>>|ROLE |/ROLE\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(?=/?s>|/?INST\]|<SYS>>|</SYS>>|ROLE |/ROLE\])")
_OPEN = re.compile(r"\[INST\] |<s> |<<SYS>> |\[ROLE ([^ \]]*)\] ")


def escape(text: str) -> str:
    """Puts a backslash into every control string, so that a text never opens or closes a turn."""
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """The exact reverse of `escape`."""
    return _ESCAPED.sub(r"\1\2", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one string, and the spans of its assistant texts in code points."""
    out, loss, at = [], [], 0
    for role, text in turns:
        opened, closed = MARKS.get(role) or (f"[ROLE {quote(role, safe='')}] ", " [/ROLE]")
        body = escape(text)
        if role == "assistant":
            loss.append((at + len(opened), at + len(opened) + len(body)))
        out += [opened, body, closed]
        at += len(opened) + len(body) + len(closed)
    return "".join(out), loss


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that `format_turns` wrote."""
    turns, at = [], 0
    roles = {opened: (role, closed) for role, (opened, closed) in MARKS.items()}
    while at < len(formatted):
        mark = _OPEN.match(formatted, at)
        role, closed = roles.get(mark[0]) or (unquote(mark[1]), " [/ROLE]")
        end = formatted.index(closed, mark.end())
        turns.append((role, unescape(formatted[mark.end(): end])))
        at = end + len(closed)
    return turns


def _join(left: DataFrame, right: DataFrame, node: str = "node_id", how: str = "inner") -> DataFrame:
    """Joins messages of the same tree by `node`. Messages without a tree id belong to one tree."""
    other = right.withColumnsRenamed({"tree_id": "__tree", node: "__node"})
    return left.join(other, F.col("tree_id").eqNullSafe(F.col("__tree")) & (F.col(node) == F.col("__node")), how).drop("__tree", "__node")


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages on the best root-to-leaf paths of each tree: `tree_id`, `leaf_id`, `rank`, `node_id`, `depth`.

    `messages` has `tree_id`, `node_id` (unique in its tree), `parent_id` and
    `score`. A message without a parent, or whose parent is missing, is a root. A
    branch ranks by its mean score (null: 0), ties by the smaller leaf. Each
    self-join doubles how far a message points up its path, so a path of n
    messages takes log2(n) joins. Parents that form a ring raise an error.
    """
    def doubled(low: DataFrame) -> DataFrame:
        above = low.select("tree_id", F.col("node_id").alias("up"), F.col("up").alias("next"),
                           F.col("total").alias("more"), F.col("depth").alias("longer"))
        ended = low.filter("up IS NULL").select("tree_id", "node_id", "up", "total", "depth")
        return ended.union(_join(low.filter("up IS NOT NULL"), above, "up", "left").select(
            "tree_id", "node_id", F.col("next").alias("up"), (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
            (F.col("depth") + F.coalesce("longer", F.lit(0))).alias("depth")))

    levels = [cut_lineage(messages.select(
        "tree_id", "node_id", F.col("parent_id").alias("up"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total"), F.lit(1).cast("long").alias("depth")))]
    while not levels[-1].filter("up IS NOT NULL").isEmpty():
        if len(levels) > LEVELS:
            raise ValueError("the parents of some messages form a ring")
        levels.append(cut_lineage(doubled(levels[-1])))
    whole = levels.pop()
    parents = messages.select("tree_id", F.col("parent_id").alias("node_id")).dropna(subset=["node_id"])
    order = Window.partitionBy("tree_id").orderBy((F.col("total") / F.col("depth")).desc(), "node_id")
    paths = cut_lineage(_join(whole, parents, how="left_anti").withColumn("rank", F.row_number().over(order))
                        .filter(F.col("rank") <= branches).select("tree_id", F.col("node_id").alias("leaf_id"), "rank", "node_id"))
    for level in reversed(levels):
        up = _join(paths, level.filter("up IS NOT NULL"))
        # Stored each time, as the next join reads these rows twice.
        paths = cut_lineage(paths.union(up.select("tree_id", "leaf_id", "rank", F.col("up").alias("node_id"))))
    return _join(paths, whole.select("tree_id", "node_id", "depth"))


def format_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One row per chosen branch: `tree_id`, `leaf_id`, `rank`, `formatted` and `loss_spans` (start, end).

    `messages` has `role` and `text` besides the columns that `best_paths` needs.
    A null role or text is empty. Spans count code points of `formatted` and
    cover every assistant text.
    """
    chosen = _join(best_paths(messages, branches), messages.select(
        "tree_id", "node_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))
    whole = chosen.groupBy("tree_id", "leaf_id", "rank").agg(
        F.array_sort(F.collect_list(F.struct("depth", "role", "text"))).alias("turns"))
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    keys = ["tree_id", "leaf_id", "rank"]
    schema = extended(whole.select(*keys), "formatted string, loss_spans array<struct<start: bigint, end: bigint>>")

    def write(batches):
        for batch in batches:
            done = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in batch.column("turns").to_pylist()]
            spans = [[{"start": a, "end": b} for a, b in loss] for _, loss in done]
            yield pa.RecordBatch.from_arrays([*map(batch.column, keys), pa.array([x for x, _ in done], pa.string()),
                                              pa.array(spans, pa.list_(span))], names=[*keys, "formatted", "loss_spans"])

    return whole.mapInArrow(write, schema)


def turns_as_tree(rows: DataFrame, tree: str = "conv_id", order: str = "turn") -> DataFrame:
    """Plain conversations as trees without forks: each row replies to the one before it.

    Rows with the same turn follow each other by role and text; repeated rows all
    stay. Rows without a conversation id are one conversation.
    """
    place = F.row_number().over(Window.partitionBy(tree).orderBy(order, "role", "text"))
    return cut_lineage(rows.select(F.col(tree).alias("tree_id"), place.alias("node_id"), "role", "text").withColumns({
        "parent_id": F.when(F.col("node_id") > 1, F.col("node_id") - 1), "score": F.lit(0.0)}))
