"""Linear age models against closed forms; metrics; tree attributions against brute force."""

import itertools
import math
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from agelens.operators import models, trees
from agelens.operators.explain import Explainer, Tree, ensemble_shap, tree_shap

FEATURES = ["a", "b", "c"]


def _data(spark, n=300, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    y = 40 + 3 * x[:, 0] - 2 * x[:, 1] + 0.5 * x[:, 2] + rng.normal(size=n)
    rows = [(i, *map(float, x[i]), float(y[i])) for i in range(n)]
    return spark.createDataFrame(rows, "SEQN long, a double, b double, c double, RIDAGEYR double"), x, y


def test_ols_matches_least_squares(spark):
    df, x, y = _data(spark)
    model = models.fit_model("ols", df, features=FEATURES)
    got = [v for _, v in models.coefficients(model)]
    design = np.column_stack([np.ones(len(y)), x])
    want = np.linalg.lstsq(design, y, rcond=None)[0]
    assert np.allclose(got, want, atol=1e-8)


def test_ridge_minimises_penalised_squares(spark):
    df, x, y = _data(spark)
    model = models.fit_model("ridge", df, features=FEATURES, alpha=10.0)
    got = np.array([v for _, v in models.coefficients(model)])
    xc, yc = x - x.mean(axis=0), y - y.mean()
    w = np.linalg.solve(xc.T @ xc + 10.0 * np.eye(3), xc.T @ yc)
    b = y.mean() - x.mean(axis=0) @ w
    assert np.allclose(got, np.concatenate([[b], w]), atol=1e-6)


def test_metrics_definitions(spark):
    df = spark.createDataFrame([(10.0, 12.0), (20.0, 18.0), (30.0, 33.0)], "RIDAGEYR double, predicted_age double")
    m = models.metrics(df).first()
    e = np.array([2.0, -2.0, 3.0])
    y = np.array([10.0, 20.0, 30.0])
    assert m["mae"] == pytest.approx(np.abs(e).mean())
    assert m["rmse"] == pytest.approx(math.sqrt((e ** 2).mean()))
    assert m["r2"] == pytest.approx(1 - (e ** 2).sum() / ((y - y.mean()) ** 2).sum())


def _random_tree(rng, depth, nf):
    left, right, feat, thr, val, cov = [], [], [], [], [], []

    def build(d, cover):
        i = len(left)
        left.append(-1); right.append(-1); feat.append(-1); thr.append(0.0); val.append(rng.normal()); cov.append(cover)
        if d < depth and rng.random() < 0.85:
            feat[i] = int(rng.integers(nf)); thr[i] = float(rng.normal())
            lc = cover * rng.uniform(0.1, 0.9)
            left[i] = build(d + 1, lc)
            right[i] = build(d + 1, cover - lc)
        return i

    build(0, 100.0)
    return Tree(*[np.array(a) for a in (left, right, feat, thr, val, cov)])


def _conditional(tree, x, subset):
    def rec(n):
        if tree.left[n] < 0:
            return tree.value[n]
        f = tree.feature[n]
        if f in subset:
            return rec(tree.left[n] if x[f] <= tree.threshold[n] else tree.right[n])
        l, r = tree.left[n], tree.right[n]
        return (tree.cover[l] * rec(l) + tree.cover[r] * rec(r)) / tree.cover[n]
    return rec(0)


def test_tree_shapley_equals_brute_force():
    rng = np.random.default_rng(0)
    nf = 4
    for _ in range(12):
        tree = _random_tree(rng, int(rng.integers(1, 6)), nf)
        x = rng.normal(size=(5, nf))
        phi = np.zeros_like(x)
        tree_shap(tree, x, phi, 1.0)
        for r in range(x.shape[0]):
            want = np.zeros(nf)
            for i in range(nf):
                others = [j for j in range(nf) if j != i]
                for k in range(nf):
                    for s in itertools.combinations(others, k):
                        w = math.factorial(k) * math.factorial(nf - k - 1) / math.factorial(nf)
                        want[i] += w * (_conditional(tree, x[r], set(s) | {i}) - _conditional(tree, x[r], set(s)))
            assert np.allclose(phi[r], want, atol=1e-9)


def test_ensemble_attributions_add_up(spark, tmp_path):
    df, _, _ = _data(spark, n=200)
    model = models.fit_model("boosted_trees", df, features=FEATURES, rounds=5, max_depth=3)
    path = models.save(model, (tmp_path / "gbt").as_uri())  # any file system that Spark reads
    explainer = Explainer(spark, path)
    spread = explainer.attributions(df.coalesce(1))
    assert spread.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    rows = spread.collect()
    for r in rows[:50]:
        assert r["base_value"] + sum(r["shap"]) == pytest.approx(r["predicted_age"], rel=1e-6)


def test_linear_attributions_centre_on_train_means(spark, tmp_path):
    df, x, _ = _data(spark, n=100)
    model = models.fit_model("ols", df, features=FEATURES)
    path = models.save(model, str(tmp_path / "ols"))
    explainer = Explainer(spark, path, train_rows=df)
    r = explainer.attributions(df.filter(F.col("SEQN") == 0)).first()
    w = np.array([v for _, v in models.coefficients(model)][1:])
    assert np.allclose(r["shap"], w * (x[0] - x.mean(axis=0)), atol=1e-9)
    assert r["base_value"] + sum(r["shap"]) == pytest.approx(r["predicted_age"], rel=1e-9)


def test_forest_does_not_depend_on_how_rows_arrive(spark):
    df, _, _ = _data(spark, n=400)
    found = []
    for parts in (1, 7):
        train = models.training_input(df.repartition(parts), features=FEATURES)
        model = models.fit_model("random_forest", train, features=FEATURES, num_trees=5, max_depth=4)
        found.append([r["predicted_age"] for r in models.predict(model, df).orderBy("SEQN").collect()])
        train.unpersist()
    assert found[0] == pytest.approx(found[1], rel=1e-12)


def test_ridge_with_a_constant_feature_is_the_exact_minimiser(spark):
    df, x, y = _data(spark)
    model = models.fit_model("ridge", df.withColumn("d", F.lit(1.0)), features=[*FEATURES, "d"])
    got = [v for _, v in models.coefficients(model)][1:4]
    centred = x - x.mean(axis=0)
    want = np.linalg.solve(centred.T @ centred + models.RIDGE_ALPHA * np.eye(3), centred.T @ (y - y.mean()))
    assert np.allclose(got, want, rtol=1e-8)
    assert models.coefficients(model)[4] == ("d", 0.0)


def test_boosting_starts_from_the_mean(spark):
    df, _, y = _data(spark)
    model = models.fit_model("boosted_trees", df, features=FEATURES, rounds=1, sampling=1.0)
    tree = models.regressor(model).trees[1]
    rows = tree.transform(model.stages[0].transform(df)).select("SEQN", "prediction").orderBy("SEQN").collect()
    got = [r["predicted_age"] for r in models.predict(model, df).orderBy("SEQN").collect()]
    assert np.allclose(got, y.mean() + 0.03 * np.array([r["prediction"] for r in rows]))
    assert abs(np.mean([r["prediction"] for r in rows])) < 1e-6  # fitted to what the mean leaves


def test_forest_splits_large_nodes_over_all_blocks(spark, monkeypatch):
    """Trees are the same whether their top is split from summed histograms or grown in one task."""
    rng = np.random.default_rng(5)
    rows = [(i, *map(float, rng.normal(size=3)), float(rng.integers(18, 80))) for i in range(600)]
    df = spark.createDataFrame(rows, "SEQN long, a double, b double, c double, RIDAGEYR double")
    train = models.training_input(df, features=FEATURES, partitions=3)
    found = []
    for limit in (10_000, 100):
        monkeypatch.setattr(trees, "ROWS_PER_TASK", limit)
        model = models.fit_model("random_forest", train, features=FEATURES, num_trees=4, max_depth=6)
        found.append([r["predicted_age"] for r in models.predict(model, df).orderBy("SEQN").collect()])
    train.unpersist()
    assert found[0] == pytest.approx(found[1], rel=1e-12)


def test_a_split_leaves_the_least_squared_error():
    rng = np.random.default_rng(1)
    bins, label = rng.integers(0, 6, (2, 80)).astype(np.uint8), rng.integers(20, 70, 80).astype(float)
    tree = trees.grow(bins, label, np.ones(80), 1, 3, [6, 6])

    def error(feature, cut):
        sides = [label[bins[feature] <= cut], label[bins[feature] > cut]]
        return sum(((s - s.mean()) ** 2).sum() for s in sides) if min(map(len, sides)) >= 3 else math.inf

    assert error(tree["feature"][0], tree["cut"][0]) == pytest.approx(min(error(f, c) for f in (0, 1) for c in range(5)))


def test_boosting_keeps_what_earlier_trees_leave(spark, monkeypatch):
    """Working the rest of the labels out anew from all trees changes nothing."""
    df, _, _ = _data(spark)
    train = models.training_input(df, features=FEATURES)
    found = []
    for rounds in (2, 100):
        monkeypatch.setattr(trees, "ROUNDS_PER_CHAIN", rounds)
        model = models.fit_model("boosted_trees", train, features=FEATURES, rounds=6, max_depth=3, learning_rate=0.3)
        rows = models.predict(model, df)
        found.append([r["predicted_age"] for r in rows.orderBy("SEQN").collect()])
    train.unpersist()
    assert found[0] == pytest.approx(found[1], rel=1e-9)
    assert models.metrics(rows).first()["r2"] > 0.7


def test_rows_find_the_same_leaf_in_small_and_large_trees(monkeypatch):
    rng = np.random.default_rng(2)
    bins, label = rng.integers(0, 9, (3, 500)).astype(np.uint8), rng.normal(size=500)
    tree = trees.grow(bins, label, np.ones(500), 4, 3, [9, 9, 9])
    assert 15 < len(tree) <= trees.SMALL_TREE
    node_by_node = trees.places(tree, bins)
    monkeypatch.setattr(trees, "SMALL_TREE", 0)
    assert np.array_equal(node_by_node, trees.places(tree, bins))


def test_a_child_counted_from_its_parent_gives_the_same_tree(monkeypatch):
    """Only the smaller child of a node is counted, on whichever side it is."""
    rng = np.random.default_rng(4)
    bins, label = (rng.random((3, 3000)) ** 2 * 20).astype(np.uint8), rng.integers(18, 80, 3000).astype(float)
    weight, counted, found = rng.integers(1, 4, 3000).astype(float), [], []
    histograms = trees.histograms

    def watched(bins, node, *rest):
        counted.append(len(node))
        return histograms(bins, node, *rest)

    monkeypatch.setattr(trees, "histograms", watched)
    for least in (1, 10 ** 9):
        monkeypatch.setattr(trees, "ROWS_PER_NODE", least)
        counted.clear()
        found.append((trees.grow(bins, label + bins[0], weight, 6, 3, [20] * 3), sum(counted)))
    (tree, rows), (plain, all_rows) = found
    assert np.array_equal(tree, plain)
    assert rows < 0.65 * all_rows


def test_boosting_spares_its_workers_the_collection_of_loaded_packages(spark):
    """Spark collects a worker's garbage after every task, which took longer than the task."""
    df, _, _ = _data(spark)
    train = models.training_input(df, features=FEATURES)
    data = trees.BinnedRows(models.assembler(FEATURES).transform(train), "RIDAGEYR", 128)
    trees.boosted_trees(data, 3, 0.1, 2, 1.0, 42)

    def kept_out(_):
        import gc
        return gc.get_freeze_count()

    assert max(data.blocks.map(kept_out).collect()) > 0
    data.close()
    train.unpersist()


def test_a_grown_forest_is_copied_when_saved(spark, tmp_path):
    """Its table of nodes is written once, and the copy predicts the same."""
    df, _, _ = _data(spark)
    model = models.fit_model("random_forest", df, features=FEATURES, num_trees=3, max_depth=4)
    copy = models.save(model, str(tmp_path / "forest"))
    nodes = [sorted(f.name for f in Path(folder).glob("stages/1_*/data/*.parquet")) for folder in (model.saved_at, copy)]
    assert nodes[0] and nodes[0] == nodes[1]
    found = [[r["predicted_age"] for r in models.predict(m, df).orderBy("SEQN").collect()] for m in (model, models.load(copy))]
    assert found[0] == found[1]


def test_boosting_side_by_side_shares_jobs_and_gives_the_same_trees(spark):
    tables = [_data(spark, n=n, seed=n)[0] for n in (300, 200, 100)]
    trains = [models.training_input(df, features=FEATURES) for df in tables]
    fits = [trees.BinnedRows(models.assembler(FEATURES).transform(train), "RIDAGEYR", 128) for train in trains]
    alone = [trees.boosted_trees(data, 12, 0.1, 3, 0.8, 42) for data in fits]
    spark.sparkContext.setJobGroup("side by side", "boosting of three tables")
    together = trees.boosted_side_by_side(fits, 12, 0.1, 3, 0.8, 42)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("side by side"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert all(np.array_equal(a, b) for one, other in zip(alone, together, strict=True) for a, b in zip(one, other, strict=True))
    assert 12 * 3 <= jobs <= 12 * 3 + len(fits)  # one for each level of a tree, whatever the number of tables
    for data, train in zip(fits, trains, strict=True):
        data.close()
        train.unpersist()
