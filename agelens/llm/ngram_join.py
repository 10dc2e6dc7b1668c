"""Near-duplicate texts: a similarity join on word n-grams with Bayesian pruning of candidates."""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agelens.llm.bpe import Remembered
from agelens.llm.words import extended, slices, texts, words
from agelens.session import cut_lineage

N = 5  # words of a shingle
SIMILARITY = 0.8  # Jaccard similarity of two texts' shingles from which they are linked
BANDS, ROWS = 20, 4  # a pair at the threshold shares no band with a chance of 3 in 100,000
TOLERANCE = 1e-6  # a pair is dropped when its chance of reaching the threshold falls below this
STEP = 20  # MinHash values compared between two looks at that chance
BLOCK = 256  # texts of one bucket that are compared at once

_MULTIPLIERS = np.random.default_rng(11).integers(1 << 62, 1 << 63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(docs: list[list[bytes]], number) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes. A text of 1 to 4 words is one shingle, an empty one has none."""
    row: list[int] = []
    sizes = []
    for doc in docs:
        own = [number(w) for w in doc]
        if own:
            own += [0] * (N - len(own))
        row += own
        sizes.append(len(own))
    values = np.array(row, np.uint64)
    mixed = np.zeros(max(len(values) - N + 1, 0), np.uint64)
    for k in range(N):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + values[k: k + len(mixed)]
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    ends = np.cumsum(sizes)
    return [np.unique(mixed[end - size: end - N + 1]) if size else mixed[:0] for end, size in zip(ends, sizes, strict=True)]


def signature(own: np.ndarray) -> np.ndarray:
    """The MinHash values of a set of shingles."""
    least = np.full(len(_MULTIPLIERS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(own), 1024):
        part = own[at: at + 1024]
        np.minimum(least, np.multiply.outer(_MULTIPLIERS, part).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def _number():
    return Remembered(lambda w: xxhash.xxh64_intdigest(w) | 1).__getitem__


def needed_matches(similarity: float = SIMILARITY, tolerance: float = TOLERANCE) -> list[tuple[int, int]]:
    """After how many MinHash values, how many must agree for a pair to stay.

    With m of n equal values and no prior knowledge, the similarity is beta
    distributed, and its chance to reach the threshold is a binomial sum.
    """
    def chance(m: int, n: int) -> float:
        return sum(comb(n + 1, k) * similarity**k * (1 - similarity) ** (n + 1 - k) for k in range(m + 1))

    return [(n, next(m for m in range(n + 1) if chance(m, n) >= tolerance)) for n in range(STEP, BANDS * ROWS + 1, STEP)]


def linked_pairs(signatures: np.ndarray, sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, band: int,
                 similarity: float = SIMILARITY) -> np.ndarray:
    """The pairs (left[i], right[i]) that reach the similarity and meet in no band before `band`."""
    sizes = np.array([len(s) for s in sets])
    small, large = np.minimum(sizes[left], sizes[right]), np.maximum(sizes[left], sizes[right])
    pairs = np.column_stack([left, right])[small >= similarity * large]
    agreed = np.zeros(len(pairs), np.int64)
    looks = dict(needed_matches(similarity))
    for first in range(0, BANDS * ROWS, ROWS):
        equal = signatures[pairs[:, 0], first: first + ROWS] == signatures[pairs[:, 1], first: first + ROWS]
        agreed += equal.sum(axis=1)
        stay = agreed >= looks.get(first + ROWS, 0)
        if first < band * ROWS:
            stay &= ~equal.all(axis=1)
        pairs, agreed = pairs[stay], agreed[stay]
    kept = []
    for a in np.unique(pairs[:, 0]):
        others = pairs[pairs[:, 0] == a, 1]
        ends = np.cumsum(sizes[others])
        flat = np.concatenate([sets[b] for b in others])
        at = np.minimum(np.searchsorted(sets[a], flat), sizes[a] - 1)
        shared = np.add.reduceat((sets[a][at] == flat).astype(np.int64), np.append(0, ends[:-1]))
        kept.append(np.column_stack([np.full(len(others), a), others])[shared >= similarity * (sizes[a] + sizes[others] - shared)])
    return np.concatenate(kept) if kept else pairs


def _groups(pairs: np.ndarray, n: int) -> list[int]:
    """For each of n texts, the first text of those it is linked with, directly or through others."""
    root = list(range(n))

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, b in pairs.tolist():
        a, b = top(a), top(b)
        root[max(a, b)] = min(a, b)
    return [top(x) for x in range(n)]


def components(links: DataFrame) -> DataFrame:
    """`id` and `class_id`, the smallest id that it reaches over `links` (`a`, `b`).

    Each round takes the smallest class among neighbours and then the class of
    that class, so that chains shorten fast; it ends when nothing changes.
    """
    both = cut_lineage(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    known = cut_lineage(both.groupBy(F.col("a").alias("id")).agg(F.min(F.least("a", "b")).alias("class_id")))
    while True:
        near = (both.join(known.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id"))
                .agg(F.min("class_id").alias("near")))
        met = known.join(near, "id").select("id", F.col("class_id").alias("old"), F.least("class_id", "near").alias("class_id"))
        above = known.select(F.col("id").alias("class_id"), F.col("class_id").alias("above"))
        new = cut_lineage(met.join(above, "class_id", "left").select("id", "old", F.coalesce("above", "class_id").alias("class_id")))
        known = new.select("id", "class_id")
        if new.filter("old <> class_id").isEmpty():
            return known


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: `doc_id`, `class_id`, `n_copies` and `n_links`.

    Two texts are linked if the Jaccard similarity of their 5-word shingles is
    at least `similarity`. `class_id` is the smallest id among all documents
    reached over links, `n_copies` the number of other documents with the same
    words, and `n_links` the number of other texts linked to this one. Documents
    without words, or with a null text, are alone in their class. `doc_id` must
    be unique; a repeated row counts as a copy.
    """
    own = docs.select("doc_id", "text")

    def sign(batches):
        number = _number()
        for batch in slices(batches):
            rows = [words(t) for t in texts(batch)]
            keys = [xxhash.xxh3_128_digest(b" ".join(r)) if r else None for r in rows]
            signed = [signature(s).tobytes() if len(s) else None for s in shingles(rows, number)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(keys, pa.binary()), pa.array(signed, pa.binary())],
                                             names=["doc_id", "words_key", "signature"])

    signed = cut_lineage(own.mapInArrow(sign, extended(own.select("doc_id"), "words_key binary, signature binary")))
    # One text stands for all documents with the same words.
    distinct = cut_lineage(signed.filter("words_key IS NOT NULL").groupBy("words_key").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.first("signature").alias("signature")))

    band_keys = F.array(*[F.xxhash64(F.lit(k), F.substring("signature", 1 + 4 * ROWS * k, 4 * ROWS)) for k in range(BANDS)])
    banded = distinct.select("id", F.posexplode(band_keys).alias("band", "bucket"))
    hashes = [F.bit_xor(F.xxhash64("id", F.lit(k))).alias(f"members{k}") for k in (1, 2)]
    buckets = banded.groupBy("band", "bucket").agg(F.count("*").alias("size"), *hashes).filter("size > 1")
    # Buckets with the same members give the same pairs; the one of the first band stays.
    buckets = buckets.groupBy("size", "members1", "members2").agg(F.min(F.struct("band", "bucket")).alias("b")).select("b.*", "size")
    members = cut_lineage(banded.join(buckets, ["band", "bucket"]))

    wanted = members.select(F.col("id").alias("doc_id")).distinct()
    candidates = own.join(wanted, "doc_id", "left_semi")

    def collect(batches):
        number = _number()
        for batch in slices(batches):
            sets = shingles([words(t) for t in texts(batch)], number)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([signature(s).tobytes() for s in sets], pa.binary()),
                 pa.array([s.tobytes() for s in sets], pa.binary())], names=["id", "signature", "shingles"])

    sets = candidates.mapInArrow(collect, extended(own.select(F.col("doc_id").alias("id")), "signature binary, shingles binary"))
    sets = sets.repartition("id").dropDuplicates(["id"])  # repeated rows; the join needs the same partitions
    # A large bucket is cut into blocks, and every two blocks meet in a group of their own.
    blocks = F.ceil(F.col("size") / BLOCK)
    spread = members.select("id", "band", "bucket", F.pmod(F.xxhash64("id"), blocks).alias("block"),
                            F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
    met = spread.join(sets, "id").groupBy("band", "bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    groups = met.agg(F.collect_list(F.struct("id", "block", "signature", "shingles")).alias("members")).filter(F.size("members") > 1)

    def compare(batches):
        for batch in batches:
            out: list[tuple[int, int, int]] = []
            bands, lows, highs = (batch.column(c).to_pylist() for c in ("band", "low", "high"))
            lists = batch.column("members")
            for k, (band, low, high) in enumerate(zip(bands, lows, highs, strict=True)):
                group = lists[k].values
                ids = group.field("id").to_numpy()
                block = group.field("block").to_numpy()
                signatures = np.array([np.frombuffer(s, np.uint32) for s in group.field("signature").to_pylist()])
                sets_ = [np.frombuffer(s, np.uint64) for s in group.field("shingles").to_pylist()]
                if low == high:
                    left, right = np.triu_indices(len(ids), 1)
                else:
                    left, right = (x.ravel() for x in np.meshgrid(np.flatnonzero(block == low), np.flatnonzero(block == high)))
                pairs = linked_pairs(signatures, sets_, left, right, band, similarity)
                links = np.bincount(pairs.ravel(), minlength=len(ids))
                roots = _groups(pairs, len(ids))
                out += [(int(ids[i]), int(ids[roots[i]]), int(links[i])) for i in np.flatnonzero(links)]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], pa.int64()) for i in range(3)], names=["a", "b", "links"])

    links = cut_lineage(groups.mapInArrow(compare, "a bigint, b bigint, links bigint"))
    degrees = links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("n_links"))
    known = distinct.select("words_key", "id", "copies").join(components(links), "id", "left").join(degrees, "id", "left")
    return signed.select("doc_id", "words_key").join(known, "words_key", "left").select(
        "doc_id", F.coalesce("class_id", "id", "doc_id").alias("class_id"), (F.coalesce("copies", F.lit(1)) - 1).alias("n_copies"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents without near duplicates: of each class, the document with the smallest id stays, and of a repeated row one."""
    found = cut_lineage(near_duplicates(docs, similarity).groupBy("doc_id").agg(F.min("class_id").alias("class_id"), F.count("*").alias("rows"))
                        .filter("doc_id IS NOT NULL AND (doc_id <> class_id OR rows > 1)"))
    # A null-safe comparison adds no filter of its own to `docs`, so both joins share one shuffle of the texts.
    same = docs["doc_id"].eqNullSafe(found["doc_id"])
    # Only repeated rows are compared with each other.
    once = docs.join(found.filter("doc_id = class_id"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(found, same, "left_anti").union(once)
