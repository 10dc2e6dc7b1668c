"""Age regressors on Spark MLlib: fit, evaluate, rank, save and reload.

Each model is saved as a ``PipelineModel`` of a ``VectorAssembler`` (which fixes
the feature order) and the fitted regressor, so scoring new rows needs only the
saved folder. All four models are evaluated in one grouped aggregate.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler, VectorSlicer
from pyspark.ml.regression import (GBTRegressionModel, LinearRegression, LinearRegressionModel,
                                   RandomForestRegressionModel, RandomForestRegressor)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agelens import store, survey
from agelens.operators import trees

RIDGE_ALPHA = 10.0
# The tree learners draw their samples per partition, so the partitions decide
# which trees grow. Their number follows from the rows alone, never from the cores.
# Beyond MANY_PARTITIONS they grow tenfold, as boosting runs hundreds of short jobs over all of them.
ROWS_PER_PARTITION = 50_000
LEAST_PARTITIONS, MANY_PARTITIONS = 2, 24


def training_input(rows: DataFrame, features=survey.MODEL_FEATURES, label: str = survey.AGE,
                   partitions: int | None = None) -> DataFrame:
    """Only the model columns, laid out the same way on every cluster, cached for the fit.

    Rows are dealt by a hash of their values and sorted within each partition, so
    a seed gives the same model whatever the number of cores. ``partitions``
    defaults to one per ``ROWS_PER_PARTITION`` rows, ``LEAST_PARTITIONS`` at least,
    and to one per ten times as many rows where that makes more than ``MANY_PARTITIONS``.
    Callers unpersist the result after fitting.
    """
    slim = rows.select(*[f"`{c}`" for c in features], label)
    if not partitions:
        wanted = slim.count() / ROWS_PER_PARTITION
        partitions = max(LEAST_PARTITIONS, math.ceil(min(wanted, max(MANY_PARTITIONS, wanted / 10))))
    columns = [F.col(f"`{c}`") for c in slim.columns]
    return slim.repartition(partitions, *columns).sortWithinPartitions(*columns).cache()


def assembler(features=survey.MODEL_FEATURES) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")


def ols(label: str = survey.AGE) -> LinearRegression:
    """Least squares with an unpenalised intercept (normal equations)."""
    return LinearRegression(featuresCol="features", labelCol=label, predictionCol="prediction",
                            solver="normal", regParam=0.0, elasticNetParam=0.0,
                            standardization=False, fitIntercept=True)


def ridge(train: DataFrame, alpha: float = RIDGE_ALPHA, label: str = survey.AGE) -> LinearRegression:
    """Minimises SSE + alpha * |w|^2 with an unpenalised intercept.

    MLlib's normal-equation solver minimises SSE / (2n) + regParam / 2 * |w|^2 on
    labels divided by their population deviation, so regParam = alpha * sd(y) / n
    gives the same minimiser. Features are used as given (no standardising).
    """
    row = train.agg(F.count(F.col(label)).alias("n"), F.stddev_pop(F.col(label)).alias("sd")).first()
    n, sd = row["n"], row["sd"] or 0.0
    reg = alpha * sd / n if n else 0.0
    return LinearRegression(featuresCol="features", labelCol=label, predictionCol="prediction",
                            solver="normal", regParam=reg, elasticNetParam=0.0, tol=1e-12, maxIter=1000,
                            standardization=False, fitIntercept=True)


def random_forest(label: str = survey.AGE, num_trees: int = 200, max_depth: int = 12,
                  min_split: int = 5, seed: int = 42, max_bins: int = 128) -> RandomForestRegressor:
    """Settings of bagged regression trees that try every feature at each split.

    They bound child size rather than parent size; children of at least
    ceil(min_split / 2) rows guarantee that nodes under ``min_split`` rows are
    never split.
    """
    return RandomForestRegressor(featuresCol="features", labelCol=label, predictionCol="prediction",
                                 numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="all",
                                 minInstancesPerNode=(min_split + 1) // 2, seed=seed, maxBins=max_bins,
                                 subsamplingRate=1.0, bootstrap=True)


def fit_random_forest(train: DataFrame, vec: VectorAssembler, label: str = survey.AGE, **settings) -> PipelineModel:
    """The assembler ``vec`` and a forest with the settings of ``random_forest``, grown by ``operators.trees``.

    MLlib's own fit keeps a histogram of every node in every partition, which for
    deep trees is many times the size of the rows.
    """
    forest = random_forest(label, **settings)
    data = trees.BinnedRows(vec.transform(train), label, forest.getMaxBins())
    try:
        grown = trees.bagged_trees(data, forest.getNumTrees(), forest.getMaxDepth(), forest.getMinInstancesPerNode(),
                                   forest.getSeed())
        return trees.as_forest(data, grown, forest, before=[vec])
    finally:
        data.close()


def _weighted_trees(members: list, weights: list[float]) -> GBTRegressionModel:
    """An ensemble that predicts the weighted sum of the given trees."""
    from pyspark import SparkContext

    sc = SparkContext._active_spark_context
    package = sc._jvm.org.apache.spark.ml.regression
    models = sc._gateway.new_array(package.DecisionTreeRegressionModel, len(members))
    shares = sc._gateway.new_array(sc._jvm.double, len(members))
    for i, (tree, weight) in enumerate(zip(members, weights, strict=True)):
        models[i], shares[i] = tree._java_obj, float(weight)
    model = GBTRegressionModel(package.GBTRegressionModel(f"boosted_{len(members)}", models, shares))
    return model.setFeaturesCol("features").setPredictionCol("prediction")


def fit_boosted_trees(trains: list[DataFrame], label: str = survey.AGE, rounds: int = 200, learning_rate: float = 0.03,
                      max_depth: int = 4, sampling: float = 0.8, seed: int = 42,
                      max_bins: int = 128) -> list[GBTRegressionModel]:
    """Squared-error gradient boosting that starts from the mean label: one model for each table, all fitted side by side.

    MLlib's own boosting starts from a full tree of weight one. Here each round
    fits one tree to what is left of the labels and adds it times
    ``learning_rate``. The mean is a tree of depth 0, which makes the result an
    ordinary MLlib ensemble that can be saved and explained.
    """
    settings = random_forest(label, max_depth=max_depth, seed=seed, max_bins=max_bins)

    def ensemble(data, grown):
        forest = trees.as_forest(data, grown, settings.copy())
        return _weighted_trees(regressor(forest).trees, [1.0] + [learning_rate] * rounds)

    with ThreadPoolExecutor(len(trains)) as pool:
        fits = list(pool.map(lambda train: trees.BinnedRows(train, label, max_bins), trains))
        try:
            return list(pool.map(ensemble, fits, trees.boosted_side_by_side(
                fits, rounds, learning_rate, max_depth, sampling, seed)))
        finally:
            for data in fits:
                data.close()


def _varying(train: DataFrame, features) -> list[int]:
    """Positions of the features that take more than one value; the first one if none does."""
    row = train.agg(*[(F.min(f"`{c}`") < F.max(f"`{c}`")).alias(str(i)) for i, c in enumerate(features)]).first()
    return [i for i in range(len(features)) if row[i]] or [0]


def fit_model(name: str, train: DataFrame, features=survey.MODEL_FEATURES,
              label: str = survey.AGE, **settings) -> PipelineModel:
    """Fit one named model on ``train`` (rows already restricted to the train split).

    Linear models leave constant features out of the fit, whose weight is then 0:
    with them the normal equations have no unique solution, and MLlib would turn
    to an iterative solver that is not exact.
    """
    vec = assembler(features)
    rows = train.select(*[f"`{c}`" for c in features], label)
    if name in ("ols", "ridge"):
        vec = vec.setOutputCol("all_features")
        used = VectorSlicer(inputCol="all_features", outputCol="features", indices=_varying(rows, features))
        est = ols(label) if name == "ols" else ridge(train, settings.get("alpha", RIDGE_ALPHA), label)
        return PipelineModel(stages=[vec, used, est.fit(used.transform(vec.transform(rows)))])
    if name == "random_forest":
        return fit_random_forest(rows, vec, label, **settings)
    if name == "boosted_trees":
        return fit_each(name, [train], features, label, **settings)[0]
    raise ValueError(f"unknown model {name!r}")


def fit_each(name: str, trains: list[DataFrame], features=survey.MODEL_FEATURES, label: str = survey.AGE,
             **settings) -> list[PipelineModel]:
    """``fit_model`` for each of several tables. Boosted trees grow side by side and share their Spark jobs."""
    if name != "boosted_trees":
        return [fit_model(name, train, features, label, **settings) for train in trains]
    vec = assembler(features)
    rows = [vec.transform(train.select(*[f"`{c}`" for c in features], label)) for train in trains]
    return [PipelineModel(stages=[vec, model]) for model in fit_boosted_trees(rows, label, **settings)]


def regressor(model: PipelineModel):
    return model.stages[-1]


def feature_order(model: PipelineModel) -> list[str]:
    return list(model.stages[0].getInputCols())


def predict(model: PipelineModel, df: DataFrame, out: str = "predicted_age") -> DataFrame:
    """Rows of ``df`` with the model's prediction as ``out`` (no vector column left)."""
    scored = model.transform(df)
    return scored.withColumnRenamed("prediction", out).drop("features", "all_features")


def metrics(pred: DataFrame, group_cols=(), label: str = survey.AGE,
            prediction: str = "predicted_age") -> DataFrame:
    """MAE, RMSE and R^2 = 1 - SSE/SST (about the group's own mean) per group, one pass."""
    e = F.col(prediction) - F.col(label)
    g = pred.groupBy(*group_cols) if group_cols else pred.groupBy()
    return g.agg(
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.sum(e * e), F.var_pop(F.col(label)) * F.count(F.col(label)))).alias("r2"),
    )


def linear_weights(model: PipelineModel) -> np.ndarray:
    """One weight per feature of a linear model, in feature order; 0 for features left out of the fit."""
    weights = np.zeros(len(feature_order(model)))
    weights[model.stages[1].getIndices()] = regressor(model).coefficients.toArray()
    return weights


def coefficients(model: PipelineModel) -> list[tuple[str, float]]:
    if not is_linear(model):
        raise TypeError("coefficients exist only for linear models")
    return [("intercept", float(regressor(model).intercept)),
            *zip(feature_order(model), map(float, linear_weights(model)), strict=True)]


def is_linear(model: PipelineModel) -> bool:
    return isinstance(regressor(model), LinearRegressionModel)


def is_tree_ensemble(model: PipelineModel) -> bool:
    return isinstance(regressor(model), (RandomForestRegressionModel, GBTRegressionModel))


def leaderboard(test_predictions: dict[str, DataFrame], label: str = survey.AGE) -> DataFrame:
    """One row per model with unrounded test metrics and a rank (ties to model order)."""
    order = {m: i for i, m in enumerate(survey.MODEL_ORDER)}
    parts = [p.select(F.lit(name).alias("model"), F.lit(order.get(name, len(order))).alias("position0"),
                      F.col(label), F.col("predicted_age"))
             for name, p in test_predictions.items()]
    stacked = reduce(DataFrame.unionByName, parts)
    m = metrics(stacked, ["model", "position0"], label)
    from pyspark.sql import Window
    w = Window.orderBy(F.col("mae").asc_nulls_last(), F.col("position0").asc())
    # At most four rows: one per model.
    return (m.withColumn("rank", F.row_number().over(w).cast("int"))
            .withColumn("selected", F.col("rank") == 1)
            .select("model", "mae", "rmse", "r2", "rank", "selected"))


def save(model: PipelineModel, path: str) -> str:
    """Save a model. One that was loaded or grown from a complete folder is copied from there.

    MLlib would write a large forest node by node again, which takes longer than growing it.
    """
    source = getattr(model, "saved_at", None)
    if source:
        store.copy(SparkSession.active(), source, path)
    else:
        model.write().overwrite().save(path)
    return path


def load(path: str) -> PipelineModel:
    model = PipelineModel.load(path)
    model.saved_at = path
    return model
