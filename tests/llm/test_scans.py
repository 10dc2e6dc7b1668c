"""Licence scans and benchmark passages against plain regular expressions and loops."""

import hashlib
import os
import random
import re

import pytest

from agelens.llm import queries
from agelens.llm.decontaminate import WindowSet, cut_words, decontaminate, find_passages
from agelens.llm.license_scan import TokenAutomaton, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def test_optional_and_replaceable_words():
    rule = TokenAutomaton({"x": "Copyright <<beginOptional>>(c)<<endOptional>> <<var;1-2>> all rights"})
    match = lambda text: rule.matches([w.encode() for w in text.split()])
    assert match("copyright c me all rights") == [("x", 0, 5)]
    assert match("copyright me too all rights reserved") == [("x", 0, 5)]
    assert match("copyright all rights") == [] and match("copyright a b c d all rights") == []
    assert match("copyright copyright me all rights") == [("x", 0, 5), ("x", 1, 5)]
    with pytest.raises(ValueError):
        TokenAutomaton({"x": "<<var;0-3>> word"})
    with pytest.raises(ValueError):
        TokenAutomaton({"x": "<<beginOptional>>word<<endOptional>>"})


def test_license_rows(spark):
    rows = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "x Released under the MIT License. CC BY cc by-nc", "c")],
                                 "doc_id long, text string, matches string")
    got = {r.doc_id: (r.n_words, [(m.label, m.phrase, m.start, m.end) for m in r.matches]) for r in scan_licenses(rows).collect()}
    assert got[1] == got[2] == (0, [])
    assert got[3] == (11, [("mit", False, 1, 6), ("cc-by", True, 6, 8), ("cc-by", True, 8, 10)])


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_license_phrases_of_all_documents(spark, data_dir, size):
    folder = os.path.join(data_dir, size)
    docs = {r.doc_id: _words(r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    phrases = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}
    got = queries.license_scans(spark, folder).collect()
    assert len(got) == len(docs) and any(r.n_base for r in got)
    for row in got:
        words = docs[row.doc_id]
        places = [(k, label) for label, p in phrases.items() for k in range(len(words)) if words[k: k + len(p.split())] == p.split()]
        starts = [k for k, _ in places]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({x for _, x in places}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def _passages(words, items, n=10):
    hit, found = set(), set()
    for item, own in items:
        size = min(n, len(own))
        windows = {tuple(own[k: k + size]) for k in range(len(own) - size + 1)} if own else set()
        for k in range(len(words) - size + 1):
            if tuple(words[k: k + size]) in windows:
                hit |= set(range(k, k + size))
                found.add(str(item))
    return len(hit), sorted(found)


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_benchmark_passages_of_all_documents(spark, data_dir, size):
    folder = os.path.join(data_dir, size)
    docs = {r.doc_id: _words(r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    items = [(r.item_id, _words(r.text)) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    got = queries.benchmark_passages(spark, folder).collect()
    assert len(got) == len(docs) and any(r.contaminated for r in got)
    for row in got:
        hit, found = _passages(docs[row.doc_id], items)
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (len(docs[row.doc_id]), hit, len(found), hit > 0)
        assert row.items_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()


def test_windows_that_repeat_or_share_a_hash(monkeypatch):
    # Few different words, so that windows repeat within and between items. Factor 0 makes most hashes equal; the next one must be taken.
    monkeypatch.setattr("agelens.llm.decontaminate.count", lambda first, step: iter([0, first]))
    pick = random.Random(4)
    text = lambda most: " ".join(pick.choices("abc", k=pick.randrange(most)))
    items = [(str(k % 25), text(12)) for k in range(30)]
    docs = [text(60) for _ in range(40)]
    windows = WindowSet([(i, t.encode()) for i, t in items], 6)
    assert windows.sizes[-1].size == 6 and windows.sizes[-1].factor
    for doc, (n, hit, found) in zip(docs, windows.scan([d.encode() for d in docs]), strict=True):
        count, names = _passages(doc.split(), [(i, t.split()) for i, t in items], 6)
        assert (n, len(hit), found) == (len(doc.split()), count, sorted(set(names)))


def test_size_of_the_window_set():
    pick = random.Random(5)
    items = [(str(k), " ".join(str(pick.randrange(2000)) for _ in range(200)).encode()) for k in range(1000)]
    (windows,) = WindowSet(items, 10).sizes
    assert windows.hashes.nbytes + windows.places.nbytes + windows.owners.nbytes + windows.ends.nbytes <= 24 * 200 * 1000


def test_passages_are_removed(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "Well: one two, three! FOUR. done", 5), (2, "one two three", 5), (3, None, None), (4, "short it is", 5)],
                                 "doc_id long, text string, n_words long")
    items = spark.createDataFrame([("a", "one two three four"), ("b", "It is"), ("c", None), ("d", "...")], "item_id string, text string")
    assert sorted(r.doc_id for r in decontaminate(docs, items, 4).collect()) == [2, 3]
    cut = {r.doc_id: r.text for r in decontaminate(docs, items, 4, drop_documents=False).collect()}
    assert cut == {1: "Well: . done", 2: "one two three", 3: None, 4: "short "}
    assert cut_words("a b, c d", [0, 2]) == " b,  d"
    whole = sorted(find_passages(docs, items, window=3).collect())
    # A benchmark too large to send at once is scanned in parts.
    monkeypatch.setattr("agelens.llm.decontaminate.BROADCAST_BYTES", 16)
    assert sorted(find_passages(docs, items, window=3).collect()) == whole
    assert decontaminate(docs.limit(0), items).count() == 0 and decontaminate(docs, items.limit(0)).count() == 4


def test_equal_rows_stay_whatever_the_size_of_the_benchmark(spark, monkeypatch):
    item = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, "some text")] * 3 + [(2, f"so {item} it is")] * 2, "doc_id long, text string")
    benchmark = spark.createDataFrame([("a", item), ("b", "other words"), ("c", "more words")], "item_id string, text string")
    for size in (64 << 20, 40):
        monkeypatch.setattr("agelens.llm.decontaminate.BROADCAST_BYTES", size)
        assert [r.doc_id for r in decontaminate(docs, benchmark).collect()] == [1, 1, 1]
