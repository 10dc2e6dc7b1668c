"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive, but not too high.

All rows are stored as Parquet in the order of a Hilbert curve, so that each block
(row group) holds vectors that lie close together. The smallest and largest value of
every dimension, which Parquet keeps per block, bound each inner product with the
block's rows from both sides. An anchor reads only blocks that can still hold one of
its best positives, or a score inside one of its windows.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agelens.llm.files import open_file
from agelens.llm.words import extended, slices
from agelens.session import cut_lineage, new_dir

BITS = 4  # steps of each dimension that the curve tells apart, as a power of two
FILE_ROWS = 1 << 20  # rows of one candidate file on average
BLOCK_ROWS = 1024  # rows of one block, about
ANCHORS = 256  # anchors that one group searches for
MOST_TASKS = 20_000
POSITIVES, NEGATIVES = 5, 3
LOW, HIGH = 50, 95  # percent of the positive's score that bound a negative's

_FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, found_id bigint, score bigint"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of every grid cell (one row of coordinates below 2**bits) on the Hilbert curve, as big-endian bytes.

    Works from the coarsest halving of the grid to the finest: each step turns and
    mirrors what lies inside a half so that the curve's ends meet.
    """
    x = cells.T.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):
        half, inside = 1 << level, (1 << level) - 1
        for axis in x:
            mirrored = (axis & half) != 0
            swap = np.where(mirrored, 0, (x[0] ^ axis) & inside)
            x[0] ^= np.where(mirrored, inside, swap)
            axis ^= swap
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    flips = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flips
    planes = (x[None] >> np.arange(bits - 1, -1, -1)[:, None, None]) & 1
    return np.packbits(planes.reshape(-1, x.shape[1]).astype(np.uint8), axis=0).T


def labelled_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """`vec_id`, `label` and `vector`: every component x of `embedding` as floor(scale * x).

    Leaves out rows with a null id, label or vector and vectors with a null, NaN or
    infinite component. Rows that share an id count once, with the smallest label and vector.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    whole = F.transform(x, lambda v: F.floor(v * scale))
    one = F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")))
    return (rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
            .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(one.alias("row")).select("vec_id", "row.*"))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of equal width, short ones filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def store_blocks(vectors: DataFrame) -> DataFrame:
    """Stores `vec_id`, `label` and `vector` in the order of the curve, one column per dimension; returns the stored rows.

    The curve takes the dimensions with the greatest spread first, as the first ones
    decide most about a row's place.
    """
    spark = vectors.sparkSession
    spread = (vectors.select(F.posexplode("vector").alias("k", "x")).groupBy("k")
              .agg(F.min("x").alias("low"), F.max("x").alias("high"), F.var_pop("x").alias("variance")).orderBy("k").collect())
    width = max(len(spread), 1)
    low, high = (np.array([min(r["low"], 0) if c == "low" else max(r["high"], 0) for r in spread] or [0]) for c in ("low", "high"))
    order = np.argsort([-r["variance"] for r in spread] or [0], kind="stable")

    def place(batches):
        for batch in slices(batches, 10_000):
            x = _matrix(batch.column("vector"), width)
            cells = np.minimum((x - low) / (high - low + 1) * (1 << BITS), (1 << BITS) - 1).astype(np.int64)
            keys = [row.tobytes() for row in hilbert_keys(cells[:, order], BITS)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary())], names=[*batch.schema.names, "place"])

    placed = cut_lineage(vectors.mapInArrow(place, extended(vectors, "place binary")))
    files = -(-placed.count() // FILE_ROWS) or 1
    where = new_dir(spark, "candidate-blocks")
    dimensions = [F.coalesce(F.get("vector", F.lit(k)), F.lit(0)).alias(f"v{k}") for k in range(width)]
    (placed.repartitionByRange(files, "place", "vec_id").sortWithinPartitions("place", "vec_id").select("vec_id", "label", "place", *dimensions)
     .write.option("parquet.block.size", BLOCK_ROWS * 8 * (width + 4)).option("parquet.enable.dictionary", "false").parquet(where))
    return spark.read.parquet(where)


class Blocks:
    """One candidate file: the bounds of its blocks, and their rows where they are asked for."""

    def __init__(self, path: str):
        self._file = pq.ParquetFile(open_file(path))
        self.count, self.reads = self._file.num_row_groups, 0
        names = self._file.schema_arrow.names
        self._columns = ["vec_id", "label", *(n for n in names if n.startswith("v") and n != "vec_id")]
        places = [names.index(n) for n in self._columns]
        groups = [self._file.metadata.row_group(k) for k in range(self.count)]
        bounds = [[(s.min, s.max) for s in (g.column(p).statistics for p in places)] for g in groups]
        bounds = np.array(bounds, np.int64).reshape(self.count, len(places), 2)
        self.labels, self.low, self.high = bounds[:, 1], bounds[:, 2:, 0], bounds[:, 2:, 1]

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest inner product that each anchor (row) can have in each block (column)."""
        plus, minus = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return plus @ self.low.T + minus @ self.high.T, plus @ self.high.T + minus @ self.low.T

    def read(self, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, labels and vectors of a block."""
        self.reads += 1
        ids, labels, *vector = (c.to_numpy() for c in self._file.read_row_group(k, self._columns).columns)
        return ids, labels, np.column_stack(vector)


@lru_cache(maxsize=4)
def _blocks(path: str) -> Blocks:
    return Blocks(path)


def search(blocks: Blocks, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, k: int, same_label: bool,
           least: np.ndarray | None = None, most: np.ndarray | None = None) -> list[tuple[int, int, int]]:
    """The k best rows of a file for every query, as (query, row id, score); a tie goes to the smaller id.

    A query is an anchor's id, label and vector, with the `least` and `most` that a
    score may be. Blocks are read from the highest bound down. A query passes over a
    block whose bounds lie outside its window or below its k-th best score so far.
    """
    n = len(ids)
    floor = np.full(n, np.iinfo(np.int64).min) if least is None else least.copy()
    most = np.full(n, np.iinfo(np.int64).max) if most is None else most
    lower, upper = blocks.bounds(vectors)
    lowest, highest = blocks.labels[:, 0], blocks.labels[:, 1]
    own = labels[:, None]
    useful = ((lowest <= own) & (own <= highest)) if same_label else ((lowest != own) | (highest != own))
    useful &= lower <= most[:, None]
    best = np.zeros((0, 3), np.int64)
    for b in np.argsort(-upper.max(axis=0, initial=np.iinfo(np.int64).min), kind="stable"):
        asks = np.flatnonzero(useful[:, b] & (upper[:, b] >= floor))
        if not len(asks):
            continue
        row_ids, row_labels, rows = blocks.read(b)
        # Sums of products below 2**53 are exact in doubles, which are multiplied far faster than whole numbers.
        exact = np.abs(vectors[asks]).sum(axis=1).max() * float(np.abs(rows).max(initial=0)) < 2**53
        scores = (vectors[asks].astype(float) @ rows.T.astype(float)).astype(np.int64) if exact else vectors[asks] @ rows.T
        fits = (row_labels == own[asks]) == same_label
        fits &= (scores >= floor[asks, None]) & (scores <= most[asks, None]) & (row_ids != ids[asks, None])
        if len(row_ids) > k:  # all but the k best of the block, and ties with the last of them, are out
            kept = np.where(fits, scores, np.iinfo(np.int64).min)
            fits &= kept >= np.partition(kept, -k, axis=1)[:, -k, None]
        q, c = np.nonzero(fits)
        best = np.concatenate([best, np.column_stack([asks[q], row_ids[c], scores[q, c]])])
        best = best[np.lexsort((best[:, 1], -best[:, 2], best[:, 0]))]
        rank = np.arange(len(best)) - np.searchsorted(best[:, 0], best[:, 0])
        best, rank = best[rank < k], rank[rank < k]
        full = best[rank == k - 1]
        floor[full[:, 0]] = full[:, 2]
    return [tuple(row) for row in best.tolist()]


def _searched(queries: DataFrame, stored: DataFrame, k: int, same_label: bool) -> DataFrame:
    """Searches every file for groups of queries; of each file at most k rows per query come back, and the best k remain."""
    groups = -(-queries.count() // ANCHORS) or 1
    width = sum(c.startswith("v") for c in stored.columns) - 1
    paths = sorted(stored.inputFiles())
    files = F.array(*map(F.lit, paths)).cast("array<string>")
    # Anchors that are close on the curve need the same blocks, so they are searched for together. Equal vectors are told apart by id.
    place = F.conv(F.concat(F.substring(F.hex("place"), 1, 8), F.substring(F.lpad(F.hex(F.xxhash64("anchor_id")), 16, "0"), 1, 7)), 16, 10).cast("long")
    placed = cut_lineage(queries.withColumn("at", place))
    shares = [i / groups for i in range(1, groups)]
    cuts = np.array(placed.agg(F.percentile_approx("at", shares, 10 * max(groups, 1000))).first()[0] or [] if shares else [], np.int64)

    def group(batches):
        for batch in batches:
            found = np.searchsorted(cuts, batch.column("at").to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int64())], names=[*batch.schema.names, "group"])

    def run(table: pa.Table) -> pa.Table:
        blocks, out = _blocks(table.column("file")[0].as_py()), []
        for part in table.combine_chunks().to_batches(ANCHORS):
            ids, labels, positives, scores = (part.column(c).to_numpy(zero_copy_only=False) for c in
                                              ("anchor_id", "label", "positive_id", "positive_score"))
            vectors = _matrix(part.column("vector"), width)
            if same_label:
                found = search(blocks, ids, labels, vectors, k, True)
            else:
                least, most = -(-LOW * scores // 100), HIGH * scores // 100
                found = search(blocks, ids, labels, vectors, k, False, least, most)
            out += [(ids[q], positives[q], scores[q], row_id, score) for q, row_id, score in found]
        names = [field.split()[0] for field in _FOUND.split(", ")]
        return pa.table({name: pa.array([row[i] for row in out], pa.int64()) for i, name in enumerate(names)})

    grouped = placed.mapInArrow(group, extended(placed, "group bigint")).withColumn("file", F.explode(files))
    # The rows are few but take long, so each search gets a task of its own, whatever the size of its rows.
    tasks = min(groups * len(paths), MOST_TASKS) or 1
    found = grouped.repartition(tasks, "group", "file").groupBy("group", "file").applyInArrow(run, _FOUND)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor) -> DataFrame:
    """Up to three hard negatives for each anchor and each of its five best positives.

    `vectors` has a unique `vec_id`, `label` and whole-number `vector`, short ones
    counting as filled up with zeros; `is_anchor` is a condition on `vec_id` and
    `label`. Positives are the other rows of the anchor's label with the highest
    inner products. Negatives are the highest rows of other labels whose score lies
    between 50 and 95 percent of the positive's, both included. Ties go to the
    smaller id. Fewer are returned if there are fewer.
    """
    stored = store_blocks(vectors)
    dimensions = [c for c in stored.columns if c.startswith("v") and c != "vec_id"]
    anchors = cut_lineage(stored.filter(is_anchor).select(
        F.col("vec_id").alias("anchor_id"), "label", "place", F.array(*dimensions).alias("vector"),
        F.lit(0).cast("long").alias("positive_id"), F.lit(0).cast("long").alias("positive_score")))
    positives = _searched(anchors, stored, POSITIVES, True).select(
        "anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    windows = cut_lineage(anchors.drop("positive_id", "positive_score").join(positives, "anchor_id"))
    return _searched(windows, stored, NEGATIVES, False).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
