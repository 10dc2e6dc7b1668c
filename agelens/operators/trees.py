"""Regression trees grown on Spark from binned feature values, returned as MLlib models.

Feature values are replaced once by the number of their bin, one byte each, and
kept as one block per partition. A node that holds many rows is split from
histograms summed over all blocks. As soon as a node holds at most
``ROWS_PER_TASK`` rows they are sent to one task, which grows all that is below.
So neither a histogram per partition for each of the many small nodes nor a job
per level of a deep tree is needed, and no task holds more than such a node or its own block.
"""

from __future__ import annotations

import gc
import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agelens.session import new_dir, ship_by_value

# A node with at most so many rows is grown further by a single task.
ROWS_PER_TASK = 100_000
# Rows of all trees that one task hands on at once; it decides how many trees grow together.
ROWS_IN_HAND = 4_000_000
# Work on many trees is dealt out to about so many tasks at least.
TASKS_FOR_TREES = 32
# Bin borders are quantiles of about so many rows. All else uses every row.
ROWS_FOR_BORDERS = 50_000
# Boosting works out what is left of the labels anew from all trees after so many rounds.
ROUNDS_PER_CHAIN = 20
# In between it is stored after so many rounds, and tasks take the trees since then off themselves.
ROUNDS_PER_STORE = 5
# Rows find their leaf node by node in trees of at most so many nodes, and level by level in larger ones.
SMALL_TREE = 64
# A node's histogram is kept to work out one of its children from the other where nodes have at least so many rows on average.
ROWS_PER_NODE = 128
# Where several sets of rows share their jobs, a task takes blocks of about so many rows, as starting it costs as much as their work.
ROWS_PER_SHARED_TASK = 50_000
# Histograms of more blocks than this are summed by tasks before they reach the driver.
BLOCKS_TO_DRIVER = 32

# `feature` is -1 in a leaf. Rows whose bin is at most `cut` go left.
NODE = np.dtype([("left", "i4"), ("right", "i4"), ("feature", "i4"), ("cut", "i4"),
                 ("count", "f8"), ("total", "f8"), ("gain", "f8")])
SPLIT = np.dtype([("feature", "i4"), ("cut", "i4"), ("count", "f8"), ("total", "f8"), ("gain", "f8"),
                  ("left_count", "f8"), ("left_total", "f8")])


# ---------------------------------------------------------------- inside tasks

def histograms(bins, node, nodes: int, amounts, sizes):
    """Per feature: the sums of each amount by node and bin."""
    for b, size in zip(bins, sizes, strict=True):
        at = node * size + b
        yield np.stack([np.bincount(at, a, nodes * size).reshape(nodes, size) for a in amounts])


def best_splits(sums, least: float, allowed=None):
    """The split of every node that leaves the least squared error, from histograms of counts and label totals."""
    found = None
    for feature, (count, total) in enumerate(sums):
        count, total = count.cumsum(axis=1), total.cumsum(axis=1)
        n, t = count[:, -1:], total[:, -1:]
        if found is None:
            found = np.zeros(len(n), SPLIT)
            found["feature"], found["count"], found["total"] = -1, n[:, 0], t[:, 0]
            whole = found["total"] ** 2 / np.maximum(found["count"], 1e-300)
            best = whole * (1 + 1e-10)  # rounding alone is no gain
        if count.shape[1] < 2:
            continue
        left, left_total = count[:, :-1], total[:, :-1]
        right = n - left
        fits = (left >= least) & (right >= least)
        if allowed is not None:
            fits &= allowed[:, feature, None]
        score = np.where(fits, left_total ** 2 / np.maximum(left, 1) + (t - left_total) ** 2 / np.maximum(right, 1), -1.0)
        cut = score.argmax(axis=1)
        at = np.arange(len(cut)), cut
        better = np.flatnonzero(score[at] > best)
        best[better] = score[at][better]
        found["feature"][better], found["cut"][better] = feature, cut[better]
        found["left_count"][better], found["left_total"][better] = left[at][better], left_total[at][better]
    found["gain"] = np.where(found["feature"] >= 0, (best - whole) / np.maximum(found["count"], 1), -1.0)
    return found


def leaf(count: float = 0.0, total: float = 0.0):
    """A tree of one node."""
    return np.array([(-1, -1, -1, 0, count, total, -1.0)], NODE)


def extend(tree, ids, found):
    """The tree with the nodes ``ids`` split as found, and the ids of their children (left, right, left ...)."""
    for name in ("feature", "cut", "count", "total", "gain"):
        tree[name][ids] = found[name]
    inner = found["feature"] >= 0
    found, above = found[inner], ids[inner]
    children = np.repeat(leaf(), 2 * len(found))
    for name in ("count", "total"):
        children[name][::2] = found[f"left_{name}"]
        children[name][1::2] = found[name] - found[f"left_{name}"]
    new = np.arange(len(tree), len(tree) + len(children))
    tree["left"][above], tree["right"][above] = new[::2], new[1::2]
    return np.concatenate([tree, children]), new


def places(tree, bins):
    """The leaf that each row reaches."""
    if len(tree) <= SMALL_TREE:
        at = np.zeros(bins.shape[1], np.uint8)
        for node in np.flatnonzero(tree["feature"] >= 0).tolist():  # children come after their parent
            left, right, feature, cut = tree[node].tolist()[:4]
            down = (bins[feature] > cut) * np.uint8(right - left)
            down += np.uint8(left - node)
            down *= at == node
            at += down
        return at
    rows = np.arange(bins.shape[1])
    at = np.zeros(len(rows), np.int64)
    while (inner := (feature := tree["feature"][at]) >= 0).any():
        down = np.where(bins[feature, rows] <= tree["cut"][at], tree["left"][at], tree["right"][at])
        at = np.where(inner, down, at)
    return at


def predictions(tree, bins):
    return (tree["total"] / np.maximum(tree["count"], 1e-300))[places(tree, bins)]


def grow(bins, label, weight, depth: int, least: float, sizes):
    """A whole tree from the rows of its root."""
    amounts = np.stack([weight, weight * label])
    tree, ids, node = leaf(*amounts.sum(axis=1)), np.zeros(1, np.int64), np.zeros(len(label), np.int64)
    above = None  # the histograms of the nodes that were split last, while these are few
    for _ in range(depth):
        if above is None:
            large = tree["count"][ids] >= 2 * least
            if not large.any():
                break
            kept = large[node]
            ids, node, bins, amounts = ids[large], (np.cumsum(large) - 1)[node[kept]], bins[:, kept], amounts[:, kept]
            sums = histograms(bins, node, len(ids), amounts, sizes)
        else:  # the smaller child of each node is counted, the other one has what is left
            small = tree["count"][ids[::2]] > tree["count"][ids[1::2]]
            rows = np.flatnonzero(node % 2 == small[node // 2])
            sums = siblings(above, histograms(bins[:, rows], node[rows] // 2, len(small), amounts[:, rows], sizes), small)
        few = len(ids) * ROWS_PER_NODE <= len(node)
        sums = list(sums) if few else sums
        found = best_splits(sums, least)
        tree, ids = extend(tree, ids, found)
        inner = found["feature"] >= 0
        above = [s[:, inner] for s in sums] if few and inner.any() else None
        if not inner.all():
            kept = inner[node]
            node, bins, amounts = node[kept], bins[:, kept], amounts[:, kept]
        right = bins[found["feature"][node], np.arange(len(node))] > found["cut"][node]
        node = 2 * (np.cumsum(inner) - 1)[node] + right
    return tree


def siblings(above, counted, right):
    """Histograms of both children of each node, from its own and those of one child: the right one where ``right`` is set."""
    for whole, one in zip(above, counted, strict=True):
        other = whole - one
        other[1, other[0] == 0] = 0  # a rest from rounding would tell equal splits apart
        both = np.stack([one, other], axis=2)
        both[:, right] = both[:, right, ::-1]
        yield both.reshape(2, 2 * len(right), -1)


def draws(seed: int, tree: int, part: int, rows: int):
    """How often each row of a block is in the tree's bootstrap sample."""
    return np.random.default_rng([seed, tree, part]).poisson(1.0, rows).astype(np.uint8)


def spare_collector() -> None:
    """Leave all that this Python worker has loaded out of its garbage collection.

    A worker collects its garbage after every task. With large packages loaded that
    takes longer than a short task, and the next task waits for it. This is done once
    a worker, as garbage that exists at that moment stays.
    """
    if not hasattr(gc, "spared"):  # counting what is left out would take as long as a collection
        gc.collect()
        gc.freeze()
        gc.spared = True


# ---------------------------------------------------------------- Spark jobs

class BinnedRows:
    """Training rows as cached blocks (number, bins by feature, labels), with the borders between bins."""

    def __init__(self, train: DataFrame, label: str, max_bins: int):
        ship_by_value(__name__)
        rows = train.select(vector_to_array("features").alias("x"), F.col(label).cast("double").alias("y"))
        self.spark, self.rows = train.sparkSession, rows.count()
        some = rows if self.rows <= ROWS_FOR_BORDERS else rows.sample(ROWS_FOR_BORDERS / self.rows, seed=0)
        self.borders = borders = [_borders(x, max_bins) for x in np.stack(some.select("x").toPandas()["x"]).T]
        self.sizes = [len(b) + 1 for b in borders]

        def pack(batches):
            bins, labels = [], []
            for batch in batches:
                x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, len(borders))
                bins.append(np.stack([np.searchsorted(b, v) for b, v in zip(borders, x.T, strict=True)]).astype(np.uint8))
                labels.append(batch.column(1).to_numpy(zero_copy_only=False))
            if bins:
                yield pa.RecordBatch.from_pydict({"bins": pa.array([np.concatenate(bins, axis=1).tobytes()], pa.binary()),
                                                  "labels": pa.array([np.concatenate(labels).tobytes()], pa.binary())})

        def unpack(part, found):
            for row in found:
                yield part, np.frombuffer(bytes(row[0]), np.uint8).reshape(len(borders), -1), np.frombuffer(bytes(row[1]))

        self.blocks = rows.mapInArrow(pack, "bins binary, labels binary").rdd.mapPartitionsWithIndex(unpack).persist(
            StorageLevel.MEMORY_AND_DISK)

    def close(self) -> None:
        self.blocks.unpersist()


def _borders(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Borders half-way between neighbouring values, at quantiles where there are more values than bins."""
    values, counts = np.unique(values, return_counts=True)
    before = np.arange(len(values) - 1)
    if len(values) > max_bins:
        wanted = np.arange(1, max_bins) * (counts.sum() / max_bins)
        before = np.unique(np.minimum(np.searchsorted(counts.cumsum(), wanted), len(values) - 2))
    return (values[before] + values[before + 1]) / 2


def bagged_trees(data: BinnedRows, num_trees: int, max_depth: int, least: int, seed: int) -> list[np.ndarray]:
    """Trees that each learn from a bootstrap sample of all rows and try every feature at each split."""
    per_block = math.ceil(data.rows / data.blocks.getNumPartitions())
    at_once = max(1, min(num_trees, ROWS_IN_HAND // max(1, per_block)))
    return [tree for first in range(0, num_trees, at_once)
            for tree in _bagged(data, range(first, min(first + at_once, num_trees)), max_depth, least, seed)]


def _bagged(data: BinnedRows, numbers: range, max_depth: int, least: int, seed: int) -> list[np.ndarray]:
    sizes, widest = data.sizes, [max(data.sizes)] * len(data.sizes)
    trees = {t: leaf(data.rows) for t in numbers}
    depths = {t: np.zeros(1, np.int64) for t in numbers}
    for depth in range(max_depth):
        large = {t: ids for t in numbers
                 if len(ids := np.flatnonzero((depths[t] == depth) & (trees[t]["count"] > ROWS_PER_TASK)))}
        if not large:
            break

        def count(block, some, trees=trees, large=large):
            part, bins, label = block
            for t in some:
                ids = large[t]
                index = np.full(len(trees[t]), -1)
                index[ids] = np.arange(len(ids))
                weight, node = draws(seed, t, part, len(label)), index[places(trees[t], bins)]
                kept = (weight > 0) & (node >= 0)
                amounts = weight[kept].astype(np.float64), weight[kept] * label[kept]
                yield t, np.stack(list(histograms(bins[:, kept], node[kept], len(ids), amounts, widest)))

        found = _by_trees(data, count, large).reduceByKey(np.add, len(large)).mapValues(lambda s: best_splits(s, least)).collect()
        for t, splits in found:
            trees[t], new = extend(trees[t], large[t], splits)
            depths[t] = np.concatenate([depths[t], np.full(len(new), depth + 1)])

    # What is left to grow: leaves of few rows, numbered over all trees.
    small = [(t, i) for t in numbers for i in np.flatnonzero(
        (trees[t]["feature"] < 0) & (depths[t] < max_depth) & (trees[t]["count"] <= ROWS_PER_TASK))]
    left = [int(max_depth - depths[t][i]) for t, i in small]
    group = {t: np.full(len(trees[t]), -1) for t in numbers}
    for g, (t, i) in enumerate(small):
        group[t][i] = g

    def deal(block, some):
        part, bins, label = block
        for t in some:
            weight, at = draws(seed, t, part, len(label)), group[t][places(trees[t], bins)]
            rows = np.flatnonzero((weight > 0) & (at >= 0))
            rows = rows[np.argsort(at[rows], kind="stable")]
            for own in np.split(rows, np.flatnonzero(np.diff(at[rows])) + 1):
                if len(own):
                    yield int(at[own[0]]), (part, bins[:, own], label[own], weight[own])

    def finish(pieces):
        groups = {}
        for g, piece in pieces:
            groups.setdefault(g, []).append(piece)
        for g, found in groups.items():
            _, bins, label, weight = zip(*sorted(found, key=lambda piece: piece[0]))
            yield g, grow(np.concatenate(bins, axis=1), np.concatenate(label), np.concatenate(weight).astype(np.float64),
                          left[g], least, sizes)

    if small:
        tasks = min(len(small), 400)
        for g, below in _by_trees(data, deal, trees).partitionBy(tasks).mapPartitions(finish).collect():
            t, i = small[g]
            trees[t] = _attach(trees[t], i, below)
    return [trees[t] for t in numbers]


def _by_trees(data: BinnedRows, work, numbers):
    """What ``work(block, some trees)`` yields for all blocks and trees, with several tasks a block where blocks are few."""
    numbers = list(numbers)
    shares = min(len(numbers), math.ceil(TASKS_FOR_TREES / data.blocks.getNumPartitions()))
    return data.spark.sparkContext.union([
        data.blocks.flatMap(lambda block, some=numbers[i::shares]: work(block, some)) for i in range(shares)])


def _attach(tree: np.ndarray, at: int, below: np.ndarray) -> np.ndarray:
    """The tree with its leaf ``at`` replaced by the tree ``below``."""
    below = below.copy()
    inner = below["feature"] >= 0
    for side in ("left", "right"):
        below[side][inner] += len(tree) - 1
    tree = np.concatenate([tree, below[1:]])
    tree[at] = below[0]
    return tree


def boosted_trees(data: BinnedRows, rounds: int, learning_rate: float, max_depth: int, sampling: float,
                  seed: int) -> list[np.ndarray]:
    """The mean label as a tree of one node, then one tree a round, fitted to what the trees before leave of the labels.

    ``sampling`` is the share of rows that a tree learns from, and of features that a node may use.
    """
    return boosted_side_by_side([data], rounds, learning_rate, max_depth, sampling, seed)[0]


def boosted_side_by_side(fits: list[BinnedRows], rounds: int, learning_rate: float, max_depth: int, sampling: float,
                         seed: int) -> list[list[np.ndarray]]:
    """The ``boosted_trees`` of each of several sets of rows.

    A level of a tree needs a Spark job, which waits longer than it works. Here one
    job serves the same level of all sets, so several take little longer than one.
    """
    numbers, parts = range(len(fits)), [data.blocks.getNumPartitions() for data in fits]
    owner = np.repeat(numbers, parts).tolist()  # the set of rows that a partition belongs to
    blocks = fits[0].blocks if len(fits) == 1 else fits[0].spark.sparkContext.union([data.blocks for data in fits])
    widths = [len(data.sizes) for data in fits]
    totals = [data.blocks.map(lambda block: block[2].sum()).sum() for data in fits]
    trees = [[leaf(data.rows, total)] for data, total in zip(fits, totals, strict=True)]
    means = [total / data.rows for data, total in zip(fits, totals, strict=True)]
    sizes = [data.sizes for data in fits]
    tasks = min(sum(parts), max(2, math.ceil(sum(data.rows for data in fits) / ROWS_PER_SHARED_TASK)))

    def left_by(new):
        """All blocks with their set's number and what its mean and its trees ``new`` leave of the labels."""
        def work(at, found):
            fit = owner[at]
            for part, bins, label in found:
                label = label - means[fit]
                yield fit, part, bins, label - learning_rate * sum(predictions(t, bins) for t in new[fit]) if new else label
        found = blocks.mapPartitionsWithIndex(work)
        return found if len(fits) == 1 else found.coalesce(tasks)

    def remaining(block, new):
        fit, part, bins, label = block
        for grown in new:
            label = label - learning_rate * predictions(grown[fit], bins)
        return fit, part, bins, label

    rest = left_by(None).persist(StorageLevel.MEMORY_AND_DISK)
    newest, before = [], None
    for number in range(rounds):
        growing = [(leaf(), np.zeros(1, np.int64)) for _ in numbers]
        chances = [np.random.default_rng([seed, number]) for _ in numbers]
        for _ in range(max_depth):
            def count(block, growing=tuple(growing), number=number, newest=tuple(newest)):
                spare_collector()
                tree, ids = growing[block[0]]
                if not len(ids):
                    return {}
                fit, part, bins, label = remaining(block, newest)
                index = np.full(len(tree), -1)
                index[ids] = np.arange(len(ids))
                node = index[places(tree, bins)]
                kept = node >= 0
                if sampling < 1:
                    kept &= np.random.default_rng([seed, number, part]).random(len(label)) < sampling
                if not kept.all():
                    node, bins, label = node[kept], bins[:, kept], label[kept]
                return {fit: np.concatenate(list(histograms(bins, node, len(ids), (None, label), sizes[fit])), axis=2)}

            found = rest.map(count)
            sums = found.treeReduce(_summed) if sum(parts) > BLOCKS_TO_DRIVER else reduce(_summed, found.collect())
            for fit, both in sums.items():
                tree, ids = growing[fit]
                allowed = chances[fit].random((len(ids), widths[fit])).argsort(axis=1) < math.ceil(sampling * widths[fit])
                splits = best_splits(np.split(both, np.cumsum(sizes[fit])[:-1], axis=2), 1, allowed)
                growing[fit] = extend(tree, ids, splits)
            if before is not None:
                before.unpersist()
                before = None
            if not any(len(ids) for _, ids in growing):
                break
        newest.append([tree for tree, _ in growing])
        for grown, tree in zip(trees, newest[-1], strict=True):
            grown.append(tree)
        if not (number + 1) % ROUNDS_PER_CHAIN:  # a long chain of small steps would slow every job down
            before, rest, newest = rest, left_by([grown[1:] for grown in trees]), []
        elif len(newest) == ROUNDS_PER_STORE:
            before, rest, newest = rest, rest.map(lambda block, new=newest: remaining(block, new)), []
        if not newest:
            rest.persist(StorageLevel.MEMORY_AND_DISK)
    for kept in (before, rest):
        if kept is not None:
            kept.unpersist()
    return trees


def _summed(some: dict, more: dict) -> dict:
    """The histograms of both, added up where they are of the same set of rows."""
    return some | {fit: some[fit] + sums if fit in some else sums for fit, sums in more.items()}


# ---------------------------------------------------------------- MLlib models

def as_forest(data: BinnedRows, trees: list[np.ndarray], settings: RandomForestRegressor, before=()) -> PipelineModel:
    """The steps ``before`` and the trees as an MLlib forest: a pipeline that can be explained like any other.

    A forest of as many single leaves is saved first, and its table of nodes then
    replaced. The size of that table depends on the settings only, not on the rows.
    The pipeline's ``saved_at`` names its folder, which is complete and can be copied.
    """
    spark = data.spark
    one = spark.createDataFrame([(0.0, [0.0] * len(data.borders))], "label double, x array<double>").select(
        F.col("label").alias(settings.getLabelCol()), array_to_vector("x").alias("features"))
    path = new_dir(spark, "forest")
    leaves = settings.setNumTrees(len(trees)).fit(one)
    PipelineModel(stages=[*before, leaves]).save(path)
    nodes = np.concatenate(trees)
    inner = nodes["feature"] >= 0
    edges = np.concatenate([np.append(b, 0.0) for b in data.borders])
    starts = np.cumsum([0, *data.sizes])[:-1]
    table = pa.table({name: np.ascontiguousarray(nodes[name]) for name in NODE.names} | {
        "tree": np.repeat(np.arange(len(trees), dtype=np.int32), [len(t) for t in trees]),
        "id": np.concatenate([np.arange(len(t), dtype=np.int32) for t in trees]),
        "border": np.where(inner, edges[starts[nodes["feature"]] + nodes["cut"]], 0.0)})
    value = F.coalesce(F.try_divide("total", "count"), F.lit(0.0))
    split = F.struct(F.col("feature").alias("featureIndex"),
                     F.when(F.col("feature") >= 0, F.array("border")).otherwise(F.array().cast("array<double>"))
                     .alias("leftCategoriesOrThreshold"), F.lit(-1).alias("numCategories"))
    spark.createDataFrame(table).select(F.col("tree").alias("treeID"), F.struct(
        "id", value.alias("prediction"), F.lit(-1.0).alias("impurity"),
        F.array(F.col("count"), F.col("total"), value * F.col("total")).alias("impurityStats"),
        F.col("count").cast("long").alias("rawCount"), "gain", F.col("left").alias("leftChild"),
        F.col("right").alias("rightChild"), split.alias("split")).alias("nodeData")).write.mode("overwrite").parquet(
            f"{path}/stages/{len(before)}_{leaves.uid}/data")
    model = PipelineModel.load(path)
    model.saved_at = path
    return model

