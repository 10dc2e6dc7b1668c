"""Stratified split and folds: exact sizes, disjoint, reproducible."""

import math

from pyspark.sql import functions as F

from agelens import functions as fn
from agelens.operators import split


def _rows(spark, n=997):
    # Made-up participants: ages spread over the brackets, a few without age.
    data = [(i, float(18 + (i * 7) % 62) if i % 50 else None) for i in range(n)]
    return spark.createDataFrame(data, "SEQN long, RIDAGEYR double")


def test_split_sizes_are_exact_per_stratum(spark):
    df = _rows(spark)
    bracket = fn.age_bracket(F.col("RIDAGEYR"))
    out = split.stratified_split(df, bracket, "SEQN", test_size=0.2, seed=42).cache()
    assert out.count() == df.count()
    assert out.filter("split = 'test'").count() == math.ceil(0.2 * df.count())
    per = out.groupBy(bracket.alias("b")).agg(F.count("*").alias("n"), F.count_if(F.col("split") == "test").alias("t"))
    for r in per.collect():
        assert abs(r["t"] - 0.2 * r["n"]) < 1
    again = split.stratified_split(df, bracket, "SEQN", test_size=0.2, seed=42)
    assert out.exceptAll(again).count() == 0


def test_quotas_largest_remainder():
    q = split.split_quotas([("a", 3), ("b", 3), ("c", 4)], 0.2)
    assert sum(q.values()) == 2 and all(v <= 1 for v in q.values())


def test_folds_cover_each_row_once(spark):
    df = _rows(spark, 503)
    bracket = fn.age_bracket(F.col("RIDAGEYR"))
    out = split.stratified_folds(df, bracket, "SEQN", k=5, seed=42)
    assert out.count() == 503 and out.select("SEQN").distinct().count() == 503
    sizes = out.groupBy(bracket.alias("b"), "fold").count().groupBy("b").agg(
        (F.max("count") - F.min("count")).alias("spread")).collect()
    assert all(r["spread"] <= 1 for r in sizes)
