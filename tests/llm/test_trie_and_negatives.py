"""The prefix tree of conversations and mined hard negatives against plain Python."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from agelens.llm import hard_negatives as hard
from agelens.llm import prefix_trie


def nodes_of(conversations: dict[int, tuple]) -> set[tuple]:
    """All nodes by trying every beginning of every conversation."""
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = leaves[node] or 1
        if node:
            above = node[:-1]
            saved[node] += (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1]))
            children[above] += 1
            leaves[above] += leaves[node]
            saved[above] += saved[node]
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if conversations[c] == node)
    return {(min(found), len(node), min(members[node[:-1]]) if node else None, len(found), children[node], leaves[node], saved[node],
             hashlib.sha256(ends(node).encode()).hexdigest()) for node, found in members.items()}


@pytest.fixture(scope="module")
def conversations():
    """Made-up conversations: shared beginnings, many copies of one, a very long one, and one without turns."""
    pick = random.Random(3)
    said = [("user", "a b"), ("user", "a b "), ("assistant", "a b"), ("", ""), ("user", "x y z\x1cw"), ("system", "word " * 3000)]
    found = {k: tuple(pick.choices(said, k=pick.randrange(7))) for k in range(300)}
    found |= {k: (said[0], said[2], said[0]) for k in range(1000, 1200)}
    found |= {-5: (), 2000: tuple(said[k % 2] for k in range(150)), 2001: tuple(said[k % 2] for k in range(149))}
    return found


def as_rows(spark, conversations):
    rows = [(c, t or None, role or None, text or None, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    return (spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, path string").repartition(5),
            spark.createDataFrame([(c, 0) for c in conversations], "conv_id bigint, turn int"))


@pytest.mark.parametrize("rows", [prefix_trie.ROWS, 40])
def test_trie_equals_all_beginnings(spark, conversations, monkeypatch, rows):
    """With few rows to a range, most nodes near the root reach over several ranges, and copies of one path do too."""
    monkeypatch.setattr(prefix_trie, "ROWS", rows)
    monkeypatch.setattr(prefix_trie, "IDS", 7)
    found = prefix_trie.prefix_trie(*as_rows(spark, conversations)).collect()
    want = nodes_of(conversations)
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_trie_without_conversations_and_ids(spark):
    nobody = spark.createDataFrame([(None, 1, "user", "hello")], "conv_id bigint, turn bigint, role string, text string")
    assert prefix_trie.prefix_trie(nobody).collect() == []
    assert prefix_trie.prefix_trie(nobody.limit(0)).collect() == []


def test_curve_visits_every_cell_by_steps_to_a_neighbour():
    for width, bits in ((2, 4), (3, 3), (5, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * width, indexing="ij"), -1).reshape(-1, width)
        keys = [row.tobytes() for row in hard.hilbert_keys(cells, bits)]
        assert len(set(keys)) == len(cells)
        path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
        assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def mined(ids, labels, vectors, anchors):
    out = set()
    for a in np.flatnonzero(anchors):
        score = vectors @ vectors[a]
        order = [k for k in np.lexsort((ids, -score)) if k != a]
        others = [k for k in order if labels[k] != labels[a]]
        for p in [k for k in order if labels[k] == labels[a]][:5]:
            fits = [k for k in others if 50 * score[p] <= 100 * score[k] <= 95 * score[p]]
            out |= {(ids[a], ids[p], rank + 1, ids[k], score[p], score[k]) for rank, k in enumerate(fits[:3])}
    return out


@pytest.mark.parametrize("files", [1, 4])
def test_negatives_equal_all_comparisons(spark, monkeypatch, files):
    """Vectors around few centres with many ties, copies of one vector, short vectors, and rows that take no part."""
    monkeypatch.setattr(hard, "BLOCK_ROWS", 20)
    monkeypatch.setattr(hard, "ANCHORS", 16)
    monkeypatch.setattr(hard, "FILE_ROWS", -(-900 // files))
    draw = np.random.default_rng(5)
    x = np.round(draw.normal(size=(6, 9))[draw.integers(0, 6, 900)] + draw.normal(0, 0.2, (900, 9)), 1)
    x[300:600] = x[300]
    x[700:, 6:] = 0
    labels = draw.integers(0, 4, 900)
    rows = [(k, int(label), [float(v) for v in (row if k < 700 else row[:6])], "x") for k, (label, row) in enumerate(zip(labels, x, strict=True))]
    rows += [rows[0], (5000, None, [1.0] * 9, "x"), (5050, 1, None, "x"), (5100, 1, [1.0, None], "x"), (5150, 1, [float("nan")], "x"),
             (5200, 1, [float("inf")], "x"), (None, 1, [1.0], "x")]
    table = hard.labelled_vectors(spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<double>, place string"))
    found = hard.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    ids = np.arange(900)
    want = mined(ids, labels, np.floor(x * 256).astype(np.int64), ids % 10 == 0)
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_no_rows_and_no_anchors(spark):
    table = spark.createDataFrame([(1, 1, [0.5, 1.0]), (2, 0, [])], "vec_id bigint, label int, embedding array<float>")
    assert hard.hard_negatives(hard.labelled_vectors(table.limit(0)), F.col("vec_id") > 0).collect() == []
    assert hard.hard_negatives(hard.labelled_vectors(table), F.col("vec_id") > 9).collect() == []
    assert hard.hard_negatives(hard.labelled_vectors(table), F.col("vec_id") > 0).collect() == []


def test_anchors_read_few_blocks_of_separate_clusters(spark, monkeypatch):
    monkeypatch.setattr(hard, "BLOCK_ROWS", 100)
    draw = np.random.default_rng(8)
    centres = np.eye(8) * 100
    x = np.repeat(centres, 1000, axis=0) + draw.normal(0, 2, (8000, 8))
    rows = [(k, k % 3, [int(v) for v in row]) for k, row in enumerate(x)]
    stored = hard.store_blocks(spark.createDataFrame(rows, "vec_id bigint, label bigint, vector array<bigint>").coalesce(1))
    blocks = hard.Blocks(stored.inputFiles()[0])
    assert blocks.count >= 20
    anchors = np.floor(x[:1000:50]).astype(np.int64)
    hard.search(blocks, np.arange(0, 1000, 50), np.arange(0, 1000, 50) % 3, anchors, 5, True)
    assert blocks.reads <= blocks.count / 4
