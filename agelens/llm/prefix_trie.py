"""The prefix tree of conversations, found by truncation peeling.

A conversation is a path of turns, and its node is the deepest one it reaches.
Peeling starts at the greatest depth: the conversations that end there are merged
with the nodes that are left from below, every node is complete and counted, loses
its last turn, and is merged again one turn further up, until only the root is left.

Paths are sorted over all tasks first, so that a subtree lies in one range and
each task peels its range alone. Only a node on a range's first or last path can go
on in the next range. Such nodes are handed on, few per task, and peeled again.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agelens.llm.words import slices
from agelens.operators.stats import join_per_group
from agelens.session import cut_lineage

ROWS = 100_000  # paths that one task peels on average
STEP = 24  # bytes of a turn in a path: a digest of 16, and its number of words
WORD = r"[^\x20\x09-\x0D]+"
IDS = 4096  # conversation ids in one piece of a list

_COUNTS = "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"
_SCHEMA = f"kind string, path binary, conv_id bigint, depth bigint, parent binary, parent_conv_id bigint, {_COUNTS}, ends string"
_TYPES = {"string": pa.string(), "binary": pa.binary(), "bigint": pa.int64()}
_PART = ["path", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"]
_NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"]


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """`conv_id` and `path`, its turns in order as digests of role and text with their word counts.

    `turns` has `conv_id`, `turn`, `role` and `text`; `conversations` may list ids
    that have no turns. The texts themselves are never gathered.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32)
    step = F.concat(digest, F.lpad(F.hex(F.regexp_count(text, F.lit(WORD)).cast("long")), 16, "0"))
    steps = turns.select("conv_id", F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", step.alias("step")).alias("at"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    in_order = F.array_sort(F.collect_list("at"))
    return steps.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(
        F.unhex(F.array_join(F.transform(in_order, lambda t: t["step"]), "")).alias("path"))


def _key(path: bytes) -> bytes:
    return hashlib.sha256(path).digest()


def _ids_digest(ids: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def peel(parts: list[tuple], edges: tuple[bytes, ...] = (), named: bool = False) -> list[tuple]:
    """The nodes of some paths, deepest first, as rows of the stored schema.

    Each part tells what is known of a node: its path, smallest conversation,
    numbers of conversations, children and leaves, saved tokens, and the digest of
    the conversations that end there. A node on one of the `edges` is returned as
    kind "part" with what is known by now, and its children name it by a digest of
    its path. `named` nodes carry that digest themselves.
    """
    by_depth: dict[int, list[tuple]] = defaultdict(list)
    for part in parts:
        by_depth[len(part[0]) // STEP].append(part)
    out: list[tuple] = []
    nodes: dict[bytes, list] = {}
    stripped: list[tuple] = []  # nodes one turn deeper, which still need their parent's conversation

    def merge(path: bytes, conv_id: int, convs: int, children: int, leaves: int, saved: int, ends: str | None) -> None:
        node = nodes.get(path)
        if node is None:
            nodes[path] = [conv_id, convs, children, leaves, saved, ends]
        else:
            nodes[path] = [min(node[0], conv_id), node[1] + convs, node[2] + children, node[3] + leaves, node[4] + saved, node[5] or ends]

    for depth in range(max(by_depth, default=-1), -1, -1):
        for part in by_depth[depth]:
            merge(*part)
        for parent, row in stripped:
            shared = any(edge.startswith(parent) for edge in edges)
            out.append((*row[:4], _key(parent) if shared else None, None if shared else nodes[parent][0], *row[4:]))
        level, nodes, stripped = nodes, {}, []
        for path, (conv_id, convs, children, leaves, saved, ends) in level.items():
            if any(edge.startswith(path) for edge in edges):
                out.append(("part", path, conv_id, depth, None, None, convs, children, leaves, saved, ends))
                continue
            leaves = leaves or 1
            key = _key(path) if named else None
            if depth:
                saved += (convs - 1) * int.from_bytes(path[16 - STEP:], "big")
                merge(path[:-STEP], conv_id, convs, 1, leaves, saved, None)
                stripped.append((path[:-STEP], ("node", key, conv_id, depth, convs, children, leaves, saved, ends)))
            else:
                out.append(("node", key, conv_id, 0, None, None, convs, children, leaves, saved, ends))
    return out


def _batches(rows: list[tuple]):
    fields = [field.split() for field in _SCHEMA.split(", ")]
    for at in range(0, len(rows), 10_000):
        part = rows[at: at + 10_000]
        yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in part], _TYPES[kind]) for k, (_, kind) in enumerate(fields)],
                                         names=[name for name, _ in fields])


def _peel_conversations(batches):
    """Peels one range of conversations, sorted by path and id."""
    pairs = (pair for batch in slices(batches) for pair in zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist(), strict=True))
    parts, first, last = [], None, None
    for path, group in groupby(pairs, lambda pair: pair[0]):
        last = path, [conv_id for _, conv_id in group]
        first = first or last
        parts.append((path, last[1][0], len(last[1]), 0, 0, 0, _ids_digest(last[1])))
    if not parts:
        return
    # The conversations of the outermost paths may go on in the next range, so their ids are listed, not yet digested.
    listed = [first] if first is last else [first, last]
    for k in (0, -1):
        parts[k] = (*parts[k][:-1], None)
    yield from _batches(peel(parts, (first[0], last[0])))
    yield from _batches([("ids", _key(path), ids[at], *[None] * 7, ",".join(map(str, ids[at: at + IDS])))
                         for path, ids in listed for at in range(0, len(ids), IDS)])


def _peel_parts(last: bool):
    """Peels one range of nodes that earlier ranges have in common; the last time, there is only one range."""
    def run(batches):
        parts = [tuple(row.values()) for batch in batches for row in batch.select(_PART).to_pylist()]
        if parts:
            yield from _batches(peel(parts, () if last else (parts[0][0], parts[-1][0]), named=True))
    return run


def _digest_lists(batches):
    """Digests lists of ids whose pieces arrive in order. No list is ever held as a whole."""
    path, digest = None, None
    for batch in slices(batches, 100):
        done = []
        for row in batch.to_pylist():
            if row["path"] != path:
                if digest:
                    done.append((path, digest.hexdigest()))
                path, digest = row["path"], hashlib.sha256(row["ends"].encode())
            else:
                digest.update(b"," + row["ends"].encode())
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in done], t) for k, t in enumerate((pa.binary(), pa.string()))], names=["path", "listed"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([path], pa.binary()), pa.array([digest.hexdigest()])], names=["path", "listed"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of conversations, from the empty one at depth 0.

    `turns` has a whole-number `conv_id`, `turn`, `role` and `text`; a null role or
    text is empty. Turns stand in the order of their numbers, null first; equal
    numbers are ordered by a digest of what they say. `conversations` may list ids
    without turns, which reach depth 0 only. Rows without an id belong to no
    conversation. Without conversations there is no node.

    Returns the smallest `conv_id` that begins so, `depth` in turns, the parent's
    `parent_conv_id`, `n_convs` that begin so, `n_children`, `n_leaves` in the
    subtree, `saved_tokens` (words that need not be computed again if the subtree's
    nodes are shared), and `ends`, the SHA-256 of the comma-joined ids of the
    conversations that end here.
    """
    paths = cut_lineage(conversation_paths(turns, conversations))
    ranges = -(-paths.count() // ROWS) or 1
    stages = [cut_lineage(paths.repartitionByRange(ranges, "path", "conv_id").sortWithinPartitions("path", "conv_id")
                          .mapInArrow(_peel_conversations, _SCHEMA))]
    before, last = float("inf"), False
    while not last:
        parts = stages[-1].filter("kind = 'part'").select(_PART)
        size = parts.count()
        last = size <= ROWS or size >= before
        placed = parts.repartition(1) if last else parts.repartitionByRange(-(-size // ROWS), "path").sortWithinPartitions("path")
        stages.append(cut_lineage(placed.mapInArrow(_peel_parts(last), _SCHEMA)))
        before = size
    own, *shared = [stage.filter("kind = 'node'") for stage in stages]
    for more in shared[1:]:
        shared[0] = shared[0].union(more)
    lists = (stages[0].filter("kind = 'ids'").select("path", "conv_id", "ends").repartition("path").sortWithinPartitions("path", "conv_id")
             .mapInArrow(_digest_lists, "path binary, listed string"))
    common = cut_lineage(shared[0].join(lists, "path", "left").withColumn("ends", F.coalesce("listed", "ends")).select(own.columns))
    nodes = own.union(common)
    parents = common.select(F.col("path").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below = join_per_group(nodes.filter("parent IS NOT NULL").drop("parent_conv_id"), parents, ["parent"], row_bytes=100)
    done = nodes.filter("parent IS NULL").select(_NODE).union(below.select(_NODE))
    return done.withColumn("ends", F.coalesce("ends", F.sha2(F.lit(""), 256)))
