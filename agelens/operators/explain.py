"""Shapley attributions of age predictions, per row and per feature, in years.

Tree ensembles use path-dependent tree Shapley values (Lundberg, Erion and Lee,
"Consistent Individualized Feature Attribution for Tree Ensembles", 2018): each
node's cover is its share of the training rows the tree was grown on (the
weighted count Spark stores with every node).

For one leaf, let o[j] tell whether a row meets all conditions on feature j along
the path, and z[j] be the share of the cover that these conditions keep. The
Shapley value of feature i is then the leaf's value times

    (o[i] - z[i]) * integral over t in [0, 1] of the product, over all j but i,
                    of t * o[j] + (1 - t) * z[j]

The integrand is a polynomial in t, so a few Gauss points give the integral
exactly. All nodes of one depth are worked on at once: products run down the
tree, and sums over the leaves below each node run back up.

The tree table is read from the saved model (its size is checked) and broadcast;
rows never leave their partition: attributions run in ``mapInPandas`` over Arrow
batches.

Linear models use weight x (value - train mean of the feature).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressionModel, LinearRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agelens import functions as fn
from agelens.operators import models as model_ops
from agelens.operators.stats import running_totals
from agelens.session import ship_by_value

# Largest tree table we agree to broadcast (nodes over all trees).
MAX_BROADCAST_NODES = 4_000_000
# Nodes x rows worked on at once, few enough for a processor's cache: longer batches are taken in parts.
CELLS = 200_000


class Tree:
    """Arrays of one regression tree; node 0 is the root, leaves have left == -1."""

    __slots__ = ("left", "right", "feature", "threshold", "value", "cover", "_edges")

    def __init__(self, left, right, feature, threshold, value, cover):
        self.left, self.right, self.feature = left, right, feature
        self.threshold, self.value, self.cover = threshold, value, cover
        self._edges = None

    def edges(self) -> Edges:
        if self._edges is None:
            self._edges = Edges(self)
        return self._edges

    def expected_value(self) -> float:
        leaves = self.left < 0
        return float(np.sum(self.value[leaves] * self.cover[leaves]) / self.cover[0])

    def predict(self, x: np.ndarray) -> np.ndarray:
        node = np.zeros(x.shape[0], dtype=np.int64)
        while True:
            inner = self.left[node] >= 0
            if not inner.any():
                return self.value[node]
            f = np.where(inner, self.feature[node], 0)
            go_left = x[np.arange(x.shape[0]), f] <= self.threshold[node]
            node = np.where(inner, np.where(go_left, self.left[node], self.right[node]), node)


def load_trees(spark: SparkSession, model_path: str) -> list[Tree]:
    """Trees of a saved ensemble, read from its node table.

    The table's real size is checked before anything is collected. The model may
    lie in any file system that Spark reads.
    """
    nodes = spark.read.parquet(f"{model_path}/stages/1_*/data").select(
        "treeID", "nodeData.id", "nodeData.prediction",
        F.try_element_at(F.col("nodeData.impurityStats"), F.lit(1)).alias("cover"),
        "nodeData.leftChild", "nodeData.rightChild", "nodeData.split.featureIndex",
        F.try_element_at(F.col("nodeData.split.leftCategoriesOrThreshold"), F.lit(1)).alias("threshold"))
    size = nodes.count()
    if size > MAX_BROADCAST_NODES:
        raise ValueError(f"the trees have {size} nodes, above {MAX_BROADCAST_NODES}")
    nodes = nodes.toPandas()
    trees = []
    for _, t in nodes.groupby("treeID", sort=True):
        t = t.sort_values("id")
        n = int(t["id"].max()) + 1
        arr = lambda c, dtype, fill: _dense(t, c, n, dtype, fill)
        trees.append(Tree(arr("leftChild", np.int64, -1), arr("rightChild", np.int64, -1),
                          arr("featureIndex", np.int64, -1), arr("threshold", np.float64, 0.0),
                          arr("prediction", np.float64, 0.0), arr("cover", np.float64, 0.0)))
    return trees


def _dense(t: pd.DataFrame, c: str, n: int, dtype, fill):
    out = np.full(n, fill, dtype=dtype)
    vals = t[c].to_numpy()
    if dtype is np.int64:
        vals = np.where(pd.isna(vals), fill, vals)
    out[t["id"].to_numpy()] = vals.astype(dtype)
    return out


# ---------------------------------------------------------------- one tree

class Edges:
    """The inner nodes of a tree by depth, with all that does not depend on the rows explained.

    `up` is the nearest edge above on the same feature, or -1. A node's state for
    a row is 0 if the row already fails the conditions on the feature at `up`,
    else 1 if it goes left and 2 if it goes right. Tables have one row per Gauss
    point and one column per node (or edge) and state. `factor` and `slope` belong
    to edges; leaves are summed beforehand into `ends` and `own` of the node above them.
    """

    def __init__(self, tree: Tree):
        width = int(tree.feature.max(initial=0)) + 1
        kept = np.ones(len(tree.left) + 1)  # z of every edge; the last entry stands for "no edge above"
        nodes, last, most = np.zeros(1, np.int64), np.full((1, width), -1), 1
        found = []
        while (inner := tree.left[nodes] >= 0).any():
            above, last = np.tile(nodes[inner], 2), np.tile(last[inner], (2, 1))
            nodes = np.concatenate([tree.left[nodes[inner]], tree.right[nodes[inner]]])
            feature, at = tree.feature[above], np.arange(len(nodes))
            up = last[at, feature]
            last[at, feature] = nodes
            cover = tree.cover[above]
            share = np.where(cover > 0, tree.cover[nodes] / np.where(cover > 0, cover, 1.0), 0.5)
            kept[nodes] = kept[up] * share
            most = max(most, int((last >= 0).sum(axis=1).max()))
            found.append((nodes, above, feature, up, share))
        points, weights = np.polynomial.legendre.leggauss((most + 1) // 2)
        t, w = (points + 1) / 2, weights / 2
        self.points = len(t)
        self.levels = []
        table = lambda a: np.ascontiguousarray(a.reshape(-1, len(t)).T)
        for nodes, above, feature, up, share in found:
            half = len(nodes) // 2  # edges to the left, then those to the right
            z, before = kept[nodes][:, None], kept[up][:, None]
            fails, meets, met = (1 - t) * z, t + (1 - t) * z, t + (1 - t) * before
            earlier = (1 - before) / met
            factor = np.stack([np.broadcast_to(share[:, None], fails.shape), fails / met, meets / met], axis=1)
            slope = np.stack([np.zeros_like(fails), -1 / (1 - t) - earlier, (1 - z) / meets - earlier], axis=1) * w
            for a in (factor, slope):
                a[:half] = a[:half, [0, 2, 1]]
            ends = factor * np.where(tree.left[nodes] < 0, tree.value[nodes], 0.0)[:, None, None]
            own = ends * slope
            by_feature = (feature[:half] == np.arange(width)[:, None]).astype(np.float64)
            self.levels.append((nodes, feature[:half], tree.threshold[above[:half]][:, None], up[:half],
                                np.flatnonzero(tree.left[nodes] >= 0), table(factor), table(slope),
                                table(ends[:half] + ends[half:]), table(own[:half] + own[half:]), by_feature))


def tree_shap(tree: Tree, x: np.ndarray, phi: np.ndarray, scale: float) -> None:
    """Add ``scale`` x the tree's Shapley values of every row of ``x`` into ``phi``."""
    edges = tree.edges()
    size = len(tree.left)
    step = max(16, CELLS // size)
    columns = np.ascontiguousarray(x.T)
    for first in range(0, len(x), step):
        rows = columns[:, first: first + step]
        met = np.ones((size + 1, rows.shape[1]), bool)
        places = []
        for nodes, feature, threshold, up, inner, *_ in edges.levels:
            half = len(feature)
            left, before = rows[feature] <= threshold, met[up]
            met[nodes[:half]], met[nodes[half:]] = before & left, before & ~left
            state = before * (2 - left.astype(np.int64))
            above = inner % half
            places.append((state + np.arange(0, 3 * half, 3)[:, None], state[above] + 3 * inner[:, None],
                           above, np.searchsorted(inner, half), np.zeros(state.shape)))
        for q in range(edges.points):  # "clip" spares a check of places that are right by construction
            product = [np.ones((1, rows.shape[1]))]
            for (*_, factor, _, _, _, _), (_, edge, above, _, _) in zip(edges.levels, places, strict=True):
                product.append(product[-1].take(above, axis=0) * factor[q].take(edge, mode="clip"))
            below = product.pop()
            for (*_, slope, ends, own, _), (node, edge, above, lefts, total) in zip(
                    reversed(edges.levels), reversed(places), strict=True):
                here = product.pop()
                total += here * own[q].take(node, mode="clip")
                here *= ends[q].take(node, mode="clip")
                if len(edge):
                    inside = below * slope[q].take(edge, mode="clip")
                    for side in (slice(lefts), slice(lefts, None)):
                        total[above[side]] += inside[side]
                        here[above[side]] += below[side]
                below = here
        for (*_, by_feature), (*_, total) in zip(edges.levels, places, strict=True):
            phi[first: first + step, : len(by_feature)] += scale * (by_feature @ total).T


def ensemble_shap(trees: list[Tree], weights: list[float], x: np.ndarray) -> tuple[np.ndarray, float]:
    """(phi, base_value) of a weighted sum of trees."""
    phi = np.zeros_like(x, dtype=np.float64)
    base = 0.0
    for tree, wt in zip(trees, weights):
        tree_shap(tree, x, phi, wt)
        base += wt * tree.expected_value()
    return phi, base


# ---------------------------------------------------------------- Spark jobs

class Explainer:
    """Shapley attributions of one saved age model, which is loaded unless ``model`` is given."""

    def __init__(self, spark: SparkSession, model_path: str, train_rows: DataFrame | None = None,
                 model: PipelineModel | None = None):
        self.spark = spark
        self.model = model or PipelineModel.load(model_path)
        self.features = model_ops.feature_order(self.model)
        reg = model_ops.regressor(self.model)
        if isinstance(reg, LinearRegressionModel):
            if train_rows is None:
                raise ValueError("linear attributions need the train rows for feature means")
            row = train_rows.agg(*[F.avg(fn.col(c)).alias(f"m{i}") for i, c in enumerate(self.features)]).first()
            self.means = np.array([row[f"m{i}"] for i in range(len(self.features))], dtype=np.float64)
            self.weights = model_ops.linear_weights(self.model)
            self.kind = "linear"
            self.base = float(reg.intercept + np.dot(self.weights, self.means))
        elif isinstance(reg, (RandomForestRegressionModel, GBTRegressionModel)):
            n = reg.getNumTrees
            trees = load_trees(spark, model_path)
            if isinstance(reg, RandomForestRegressionModel):
                wts = [1.0 / n] * n
            else:
                wts = [float(v) for v in reg.treeWeights]
            self.kind = "trees"
            # Plain arrays: broadcast values are unpickled without this package.
            arrays = [(t.left, t.right, t.feature, t.threshold, t.value, t.cover) for t in trees]
            self.payload = spark.sparkContext.broadcast((arrays, wts))
            self.base = float(sum(wt * t.expected_value() for t, wt in zip(trees, wts)))
        else:
            raise TypeError(f"no attribution method for {type(reg).__name__}")

    def attributions(self, rows: DataFrame, keys=("SEQN",)) -> DataFrame:
        """Keys, base_value, shap ARRAY<DOUBLE> (model feature order), predicted_age and
        the feature values as fed to the model."""
        scored = model_ops.predict(self.model, rows.drop("predicted_age"))
        packed = scored.select(*keys, F.array(*[fn.col(c).cast("double") for c in self.features]).alias("__x"),
                               F.col("predicted_age"))
        key_fields = [packed.schema[k] for k in keys]
        out_schema = T.StructType([*key_fields, T.StructField("base_value", T.DoubleType()),
                                   T.StructField("shap", T.ArrayType(T.DoubleType())),
                                   T.StructField("predicted_age", T.DoubleType()),
                                   T.StructField("values", T.ArrayType(T.DoubleType()))])
        ship_by_value(__name__)
        kind, base = self.kind, self.base
        if kind == "linear":
            weights, means = self.weights, self.means
        else:
            payload = self.payload
            # Explaining a row takes far longer than moving it, and small tables have fewer partitions than there are cores.
            packed = packed.repartition(self.spark.sparkContext.defaultParallelism)
        keys = list(keys)

        def run(batches):
            if kind == "trees":
                arrays, wts = payload.value
                trees = [Tree(*a) for a in arrays]
            for pdf in batches:
                if pdf.empty:
                    continue
                x = np.vstack(pdf["__x"].to_numpy()).astype(np.float64)
                if kind == "linear":
                    phi = (x - means) * weights
                else:
                    phi, _ = ensemble_shap(trees, wts, x)
                out = pdf[keys].copy()
                out["base_value"] = base
                out["shap"] = list(phi)
                out["predicted_age"] = pdf["predicted_age"].astype(np.float64)
                out["values"] = list(x)
                yield out

        return packed.mapInPandas(run, out_schema)


def long_attributions(attr: DataFrame, features, key: str = "SEQN") -> DataFrame:
    """One row per (row, feature): row id, key, feature position and name, value and shap."""
    names = F.array(*[F.lit(f) for f in features])
    return (attr.withColumn("__row", F.monotonically_increasing_id())
            .select("__row", key, "base_value", "predicted_age",
                    F.arrays_zip("shap", "values").alias("__z"))
            .select("__row", key, "base_value", "predicted_age", F.posexplode("__z").alias("pos", "z"))
            .select("__row", key, "base_value", "predicted_age", F.col("pos").cast("int").alias("pos"),
                    F.element_at(names, F.col("pos") + 1).alias("feature"),
                    F.col("z.values").alias("value"), F.col("z.shap").alias("shap")))


def sign_thresholds(rows: DataFrame, group: str = "feature", value: str = "clinical", shap: str = "shap") -> DataFrame:
    """Per group, the value from which on attributions are mostly above 0 and below which they are not.

    A row agrees with a threshold if it lies below it with an attribution of at
    most 0, or from it on with a larger one. ``threshold`` is the observed value
    with the highest ``agreement``, the smallest on a tie. Running sums give the
    agreement of every observed value at once, so no group is sorted in one task.
    """
    raises = (F.col(shap) > 0).cast("long")
    sums = running_totals(rows, [group], value, {"n": F.lit(1), "raises": raises, "years": F.col(shap)})
    agree = F.col("n_below") - 2 * F.col("raises_below") + F.col("raises_total")
    best = sums.groupBy(group).agg(F.max(F.struct(
        agree.alias("agree"), (-F.col(value)).alias("least"), "n_below", "n_total", "years_below", "years_total")).alias("b"))
    return best.select(
        group, F.col("b.n_total").cast("long").alias("n"), (-F.col("b.least")).alias("threshold"),
        (F.col("b.agree") / F.col("b.n_total")).alias("agreement"),
        F.try_divide(F.col("b.years_below"), F.col("b.n_below")).alias("mean_below"),
        F.try_divide(F.col("b.years_total") - F.col("b.years_below"), F.col("b.n_total") - F.col("b.n_below")).alias("mean_from"))
