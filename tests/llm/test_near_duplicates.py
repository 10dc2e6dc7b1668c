"""Near-duplicate classes against comparing every pair of texts."""

import os
import random

import numpy as np
import pytest

from agelens.llm import queries
from agelens.llm.ngram_join import keep_one_of_each, near_duplicates, needed_matches
from agelens.llm.words import words


def _brute(docs, least=0.8):
    """class_id, copies and links of every document by comparing all pairs of distinct texts."""
    sets = {i: frozenset(tuple(w[k: k + 5]) for k in range(max(len(w) - 4, 1))) if (w := words((t or "").encode())) else None
            for i, t in docs.items()}
    keys = {i: tuple(words((t or "").encode())) for i, t in docs.items()}
    first = {}
    for i in sorted(docs):
        first.setdefault(keys[i], i)
    reps = [i for i in first.values() if sets[i]]
    root, links = {i: i for i in docs}, dict.fromkeys(docs, 0)

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    numbers = {}
    rows = [np.array(sorted(numbers.setdefault(s, len(numbers)) for s in sets[i])) for i in reps]
    holders = [[] for _ in numbers]
    for k, row in enumerate(rows):
        for s in row:
            holders[s].append(k)
    for a, row in enumerate(rows):
        shared = np.bincount(np.concatenate([holders[s] for s in row]).astype(int), minlength=len(rows))
        for b in np.flatnonzero(shared[:a]):
            if shared[b] >= least * (len(row) + len(rows[b]) - shared[b]):
                links[reps[a]] += 1
                links[reps[b]] += 1
                x, y = sorted((top(reps[a]), top(reps[b])))
                root[y] = x
    copies = {k: sum(1 for i in docs if keys[i] == k) - 1 for k in set(keys.values()) if k}
    return {i: (top(first[keys[i]]), copies[keys[i]], links[first[keys[i]]]) if keys[i] else (i, 0, 0) for i in docs}


def _rows(frame):
    return {r.doc_id: (r.class_id, r.n_copies, r.n_links) for r in frame.collect()}


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_all_documents(spark, data_dir, size):
    folder = os.path.join(data_dir, size)
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = _rows(queries.near_duplicate_classes(spark, folder))
    assert got == _brute(docs) and any(n for _, _, n in got.values())


def test_a_large_group_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr("agelens.llm.ngram_join.BLOCK", 16)
    pick = random.Random(2)
    base = [f"w{k}" for k in range(120)]
    docs = {}
    for i in range(70):
        text = base[:]
        text[pick.randrange(120)] = f"x{i}"
        docs[i] = " ".join(text)
    docs |= {100: docs[3], 101: docs[3].upper(), 102: "", 103: None, 104: "one two", 105: "One, two!", 106: "one two three"}
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    got = _rows(near_duplicates(frame))
    assert got == _brute(docs)
    assert sorted(r.doc_id for r in keep_one_of_each(frame).collect()) == [0, 102, 103, 104, 106]
    assert near_duplicates(frame.limit(0)).count() == 0


def test_pruning_keeps_pairs_at_the_threshold():
    # With every fifth MinHash value different, a pair is as similar as the threshold and must stay.
    assert all(m <= 0.8 * n for n, m in needed_matches())
    assert all(a < b for (_, a), (_, b) in zip(needed_matches(), needed_matches()[1:], strict=False))


def test_a_repeated_row_stays_once(spark):
    text = " ".join(f"word{k}" for k in range(60))
    rows = [(1, text), (1, text), (2, text + " more"), (3, "alone here"), (3, "alone here"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert _rows(near_duplicates(docs)) == {1: (1, 1, 1), 2: (1, 0, 1), 3: (3, 1, 0), 4: (4, 0, 0)}
    assert sorted(r.doc_id for r in keep_one_of_each(docs).collect()) == [1, 3, 4]
