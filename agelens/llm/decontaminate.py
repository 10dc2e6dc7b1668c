"""Finds passages of benchmark items in documents and removes the passages or the documents."""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agelens.llm.words import extended, slices, texts, words
from agelens.session import cut_lineage

WINDOW = 10
BROADCAST_BYTES = 32 << 20  # benchmark text sent to every executor at once (as windows up to 400 MB); more text is scanned in several parts

_HIT_SCHEMA = "n_words bigint, hit_words array<int>, item_ids array<string>"
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_BITS = 22
_ROW = "__row_number"


def _hash(columns, n: int, factor: int) -> np.ndarray:
    mixed = np.zeros(n, np.uint64)
    for column in columns:
        mixed = mixed * np.uint64(factor) + column
    return mixed


def _marks(hashes: np.ndarray) -> np.ndarray:
    return (hashes * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - _BITS)


class Windows:
    """All different windows of one size: sorted hashes, where each stands in the items' words, and which items hold it."""

    def __init__(self, row: np.ndarray, starts: np.ndarray, counts: np.ndarray, items: np.ndarray, size: int):
        self.size = size
        owner = np.repeat(items, counts)
        places = np.arange(len(owner)) + np.repeat(starts - np.cumsum(counts) + counts, counts)
        for factor in count(0x9E3779B97F4A7C15, 2):  # the next one if two different windows have the same hash
            hashes = _hash((row[places + k] for k in range(size)), len(places), factor)
            order = np.lexsort((owner, hashes))
            ordered, at = hashes[order], places[order]
            new = np.append(True, ordered[1:] != ordered[:-1])
            same = ~new[1:]
            if all((row[at[1:][same] + k] == row[at[:-1][same] + k]).all() for k in range(size)):
                break
        self.factor, self.hashes, self.places = factor, ordered[new], at[new].astype(np.uint32)
        owner = owner[order]
        own = new | np.append(True, owner[1:] != owner[:-1])  # an item counts once for each window
        self.owners = owner[own].astype(np.uint32)
        self.ends = np.append(np.flatnonzero(new[own])[1:], len(self.owners))
        self.marks = np.zeros(1 << _BITS, bool)
        self.marks[_marks(self.hashes)] = True

    def find(self, row: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows stand in `row`, and which; `known` are the words of the items."""
        n = max(len(row) - self.size + 1, 0)
        hashes = _hash((row[k: n + k] for k in range(self.size)), n, self.factor)
        at = np.flatnonzero(self.marks[_marks(hashes)])
        which = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        for k in range(self.size):
            equal = row[at + k] == known[self.places[which] + np.uint32(k)]
            at, which = at[equal], which[equal]
        return at, which

    def holders(self, which: int) -> np.ndarray:
        return self.owners[self.ends[which - 1] if which else 0: self.ends[which]]


class WindowSet:
    """The windows of benchmark items, found by hash and verified on the items' words.

    It takes about 30 bytes for each word of the items, and about 150 for each different word.
    """

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.numbers: dict[bytes, int] = {}
        self.ids: list[str] = []
        row, sizes = array("I"), []
        for item_id, text in items:
            own = words(text)
            if own:
                row.extend([self.numbers.setdefault(w, len(self.numbers) + 1) for w in own])
                sizes.append(len(own))
                self.ids.append(item_id)
        self.row, lengths = np.array(row, np.uint32), np.array(sizes, np.int64)
        starts, used = np.cumsum(lengths) - lengths, np.minimum(lengths, window)
        self.sizes = []
        for size in np.unique(used).tolist():
            own = np.flatnonzero(used == size)
            self.sizes.append(Windows(self.row, starts[own], lengths[own] - size + 1, own, size))

    def scan(self, docs: list[bytes]) -> list[tuple[int, list[int], list[str]]]:
        """Per document: its number of words, the places of words inside any window, and the items found."""
        known, row, starts, counts = self.numbers.get, [], [], []
        for text in docs:
            own = words(text)
            starts.append(len(row))
            counts.append(len(own))
            row += [known(w, 0) for w in own]
            row.append(0)  # no window holds word 0, so none reaches into the next document
        row = np.array(row, np.uint32)
        hit = np.zeros(len(row), bool)
        items = defaultdict(set)
        for windows in self.sizes:
            at, which = windows.find(row, self.row)
            for k in range(windows.size):
                hit[at + k] = True
            found = np.searchsorted(starts, at, side="right") - 1
            for doc, window in set(zip(found.tolist(), which.tolist(), strict=True)):
                items[doc].update(windows.holders(window).tolist())
        return [(n, np.flatnonzero(hit[start: start + n]).tolist() if k in items else [], sorted({self.ids[i] for i in items.get(k, ())}))
                for k, (start, n) in enumerate(zip(starts, counts, strict=True))]


def find_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", window: int = WINDOW) -> DataFrame:
    """One row per document: `key`, `n_words`, `hit_words` (places of words inside benchmark passages) and `item_ids`.

    A passage is `window` words in a row of an item; an item with fewer words is
    one passage. Words are lower-case runs of letters and digits. Null texts and
    items have no words; nothing is found in them. A benchmark larger than
    BROADCAST_BYTES is scanned in parts, whose findings are joined by row.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).dropna()
    size = items.agg(F.sum(F.length("text") + F.length("item_id") + 16)).first()[0] or 0
    parts = -(-size // BROADCAST_BYTES) or 1
    own, keys = docs.select(key, "text"), [key]
    if parts > 1:  # stored, so that each part sees the same numbers
        own, keys = cut_lineage(own.withColumn(_ROW, F.monotonically_increasing_id())), [key, _ROW]
    schema = extended(own.select(*keys), _HIT_SCHEMA)

    def scanned(part: int) -> DataFrame:
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        sent = spark.sparkContext.broadcast(WindowSet([(r[0], bytes(r[1])) for r in rows], window))

        def scan(batches):
            for batch in slices(batches):
                done = sent.value.scan(texts(batch))
                yield pa.RecordBatch.from_arrays(
                    [*map(batch.column, keys), pa.array([x[0] for x in done], pa.int64()),
                     pa.array([x[1] for x in done], pa.list_(pa.int32())),
                     pa.array([x[2] for x in done], pa.list_(pa.string()))],
                    names=[*keys, "n_words", "hit_words", "item_ids"])

        return own.mapInArrow(scan, schema)

    found = scanned(0)
    if parts == 1:
        return found
    for part in range(1, parts):
        found = found.union(scanned(part))
    joined = {c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("hit_words", "item_ids")}
    return found.groupBy(_ROW).agg(F.first(key).alias(key), F.first("n_words").alias("n_words"), *joined.values()).drop(_ROW)


def cut_words(text: str | None, places: list[int]) -> str | None:
    """The text without the words at `places` and what stands between two neighbouring ones."""
    if not places:
        return text
    data = text.encode()
    spans = [m.span() for m in _WORD.finditer(data)]
    kept, at = [], 0
    for k, place in enumerate(places):
        if k == 0 or places[k - 1] != place - 1:
            kept.append(data[at: spans[place][0]])
        at = spans[place][1]
    return b"".join([*kept, data[at:]]).decode()


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, drop_documents: bool = True) -> DataFrame:
    """The documents without those that hold a benchmark passage, or without the passages alone.

    All columns stay as they are, but for `text` if passages are cut out. A
    document without a passage is returned unchanged.
    """
    at = "__row"
    found = find_passages(docs.select(F.struct(*docs.columns).alias(at), "text"), benchmark, at, window)
    row = [F.col(f"{at}.`{c}`").alias(c) for c in docs.columns]
    if drop_documents:
        return found.filter(F.size("hit_words") == 0).select(*row)
    text = F.udf(lambda t, places: cut_words(t, places), "string")(f"{at}.text", "hit_words")
    return found.select(*[text.alias(c) if c == "text" else x for c, x in zip(docs.columns, row, strict=True)])
