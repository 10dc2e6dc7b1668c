"""Column profiles, distributions and correlations against NumPy/pandas brute force."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from agelens import queries, survey
from agelens.operators import reference, stats


def test_summary_matches_worked_example(spark):
    df = spark.createDataFrame([(float(v),) if v is not None else (None,) for v in [1, 2, 3, 4, 10, 50, None]], "x double")
    row = stats.summary_table(df, ["x"]).first()
    assert row["n"] == 6
    assert row["missing_pct"] == pytest.approx(100 / 7)
    assert row["mean"] == pytest.approx(11.6667, abs=1e-4)
    assert row["median"] == 3.5
    assert row["std"] == pytest.approx(19.0438, abs=1e-4)
    assert row["skew"] == pytest.approx(2.306746, abs=1e-6)


def test_skew_of_constant_and_tiny_columns(spark):
    df = spark.createDataFrame([(5.0, 1.0), (5.0, 2.0), (5.0, None)], "c double, t double")
    rows = {r["column"]: r for r in stats.summary_table(df, ["c", "t"]).collect()}
    assert rows["c"]["skew"] == 0.0
    assert rows["t"]["skew"] is None


def test_box_stats_worked_example(spark):
    df = spark.createDataFrame([("a", float(v)) for v in [1, 2, 3, 4, 10, 50]], "g string, v double")
    row = stats.box_stats(df, [("g", F.col("g"), ["a"], ["v"])]).first()
    assert (row["q1"], row["median"], row["q3"]) == (2.25, 3.5, 8.5)
    assert (row["whisker_low"], row["whisker_high"], row["outliers"]) == (1.0, 10.0, 1)


def test_correlations_match_pandas_pairwise(spark, data_dir):
    cohort = queries._cohort(spark, f"{data_dir}/sf0.001")
    cols = [survey.AGE, *survey.MEASUREMENTS]
    got = {(r["col_a"], r["col_b"]): r for r in stats.correlation_matrix(cohort, cols).collect()}
    pdf = cohort.select(*cols).toPandas()
    want = pdf.corr(method="pearson", min_periods=2)
    assert len(got) == len(cols) ** 2
    for a in cols:
        for b in cols:
            r = got[(a, b)]["r"]
            w = want.loc[a, b]
            if r is None:
                assert math.isnan(w)
            else:
                assert r == pytest.approx(w, abs=1e-9)
            assert got[(a, b)]["n"] == int(pdf[[a, b]].dropna().shape[0])


def test_collinear_pairs_are_the_strong_upper_pairs(spark, data_dir):
    cohort = queries._cohort(spark, f"{data_dir}/sf0.001")
    pairs = stats.collinear_pairs(cohort, survey.MEASUREMENTS).orderBy("rank").collect()
    pdf = cohort.select(*survey.MEASUREMENTS).toPandas().corr(min_periods=2)
    want = {(a, b) for i, a in enumerate(survey.MEASUREMENTS) for b in survey.MEASUREMENTS[i + 1:]
            if abs(pdf.loc[a, b]) >= 0.70}
    assert {(r["col_a"], r["col_b"]) for r in pairs} == want
    assert [r["rank"] for r in pairs] == list(range(1, len(pairs) + 1))
    assert all(round(abs(x["r"]), 3) >= round(abs(y["r"]), 3) for x, y in zip(pairs, pairs[1:]))


def test_density_matches_direct_sum(spark):
    ages = [20.0, 25.0, 25.0, 40.0, 61.0, 80.0]
    df = spark.createDataFrame([(1.0, a) for a in ages] + [(2.0, 30.0)], "g double, x double")
    rows = stats.density_curve(df, "x", "g", [1.0, 2.0], points=200, bins=40).filter("g = 1").orderBy("point").collect()
    assert len(rows) == 200  # the one-row group gives no curve
    x = np.array(ages)
    n, s = len(x), x.std(ddof=1)
    h = s * n ** -0.2
    for r in rows[::37]:
        d = np.exp(-((r["x"] - x) / h) ** 2 / 2).sum() / (n * h * math.sqrt(2 * math.pi))
        assert r["density"] == pytest.approx(d, rel=1e-12)
        assert r["scaled"] == pytest.approx(d * n * (80 - 20) / 40, rel=1e-12)
    assert rows[0]["x"] == 20.0 and rows[-1]["x"] == pytest.approx(80.0)


def test_histogram_edges_and_counts(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, 80.0), (2.0, 40.0), (2.0, None), (3.0, 10.0)],
                               "g double, x double")
    rows = stats.histogram(df, "x", "g", [1.0, 2.0], bins=40).collect()
    assert len(rows) == 80
    counts = {(r["g"], r["bin"]): r["count"] for r in rows}
    assert counts[(1.0, 0)] == 1 and counts[(1.0, 39)] == 1 and counts[(2.0, 20)] == 1
    assert sum(counts.values()) == 3


def test_histogram_constant_and_empty_inputs(spark):
    same = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (2.0, 5.0)], "g double, x double")
    rows = stats.histogram(same, "x", "g", [1.0, 2.0], bins=4).collect()
    counts = {(r["g"], r["bin"]): r["count"] for r in rows}
    assert counts == {(1.0, 0): 1, (1.0, 1): 0, (1.0, 2): 0, (1.0, 3): 0,
                      (2.0, 0): 2, (2.0, 1): 0, (2.0, 2): 0, (2.0, 3): 0}
    assert {(r["lower"], r["upper"]) for r in rows} == {(5.0, 5.0)}
    empty = spark.createDataFrame([(3.0, 1.0), (1.0, None)], "g double, x double")
    rows = stats.histogram(empty, "x", "g", [1.0, 2.0], bins=4).collect()
    assert len(rows) == 8 and {r["count"] for r in rows} == {0}
    assert {r["lower"] for r in rows} == {None}


def test_approx_quantiles_within_rank_error(spark, data_dir):
    cohort = queries._cohort(spark, f"{data_dir}/sf0.01")
    rows = stats.approx_quantiles(cohort, ["LBXSGL", "PAD680"], accuracy=10000).collect()
    pdf = cohort.select("LBXSGL", "PAD680").toPandas()
    for r in rows:
        vals = np.sort(pdf[r["column"]].dropna().to_numpy())
        n = len(vals)
        assert r["n"] == n
        lo = np.searchsorted(vals, r["value"], side="left")
        hi = np.searchsorted(vals, r["value"], side="right")
        target = r["q"] * n
        assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1


def test_subgroup_summary_matches_pandas(spark, data_dir):
    base = f"{data_dir}/odd"
    got = {(r["dimension"], r["level"]): r for r in queries.subgroup_summary(spark, base).collect()}
    pdf = queries._cohort(spark, base).select("RIAGENDR", "RIDAGEYR").toPandas()
    for code, label in [(1.0, "Male"), (2.0, "Female")]:
        ages = pdf.loc[pdf["RIAGENDR"] == code, "RIDAGEYR"].dropna()
        r = got[("sex_label", label)]
        assert r["n"] == len(ages)
        assert r["median_age"] == pytest.approx(float(np.median(ages)))
        assert r["std_age"] == pytest.approx(float(ages.std(ddof=1)))


def test_distributed_ranks_and_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    # Made-up values: one group with heavy ties, one continuous, one single row.
    a = np.round(rng.normal(50, 10, 3000), 0)
    b = rng.exponential(5, 2000)
    rows = [("a", float(v)) for v in a] + [("b", float(v)) for v in b] + [("c", 1.0), ("b", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    ranks = stats.value_ranks(df, ["g"], "v", buckets=50).collect()
    data = {"a": np.sort(a), "b": np.sort(b), "c": np.array([1.0])}
    for r in ranks:
        vals = data[r["g"]]
        assert r["below"] == int(np.searchsorted(vals, r["v"], side="left"))
        assert r["count"] == int(np.sum(vals == r["v"])) and r["n"] == len(vals)
    qs = stats.exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75]).collect()
    assert len(qs) == 9
    for r in qs:
        assert r["value"] == pytest.approx(float(np.percentile(data[r["g"]], r["q"] * 100)), rel=1e-12)


def test_continuous_box_stats_match_numpy(spark):
    rng = np.random.default_rng(11)
    # Made-up continuous values: a large group with heavy tails, a small group and a single-row group.
    big = rng.standard_t(3, 5000) * 7.0
    small = np.array([-4.2, 0.0, 0.0, 1.5, 2.25, 30.0])
    rows = [("a", float(x)) for x in big] + [("b", float(x)) for x in small] + [("c", 3.0), ("c", None)]
    df = spark.createDataFrame(rows, "g string, gap double")
    got = {r["g"]: r for r in stats.continuous_box_stats(df, ["g"], "gap").collect()}
    for g, values in [("a", big), ("b", small), ("c", np.array([3.0]))]:
        q1, med, q3 = np.percentile(values, [25, 50, 75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        inside = values[(values >= lo) & (values <= hi)]
        r = got[g]
        assert r["n"] == len(values)
        assert (r["q1"], r["median"], r["q3"]) == pytest.approx((q1, med, q3), rel=1e-12, abs=1e-12)
        assert (r["whisker_low"], r["whisker_high"]) == (inside.min(), inside.max())
        assert r["outliers"] == len(values) - len(inside)


def test_share_below_with_frequent_and_rare_values(spark):
    rng = np.random.default_rng(5)
    # Made-up values: half of all rows share one value, the others are nearly all distinct.
    v = np.where(rng.random(4000) < 0.5, 1.0, rng.normal(1, 1, 4000))
    df = spark.createDataFrame([("a", i, float(x)) for i, x in enumerate(v)] + [("b", 0, 2.0), ("b", 1, None)], "g string, i int, v double")
    rows = stats.with_share_below(df, ["g"], "v", "share").collect()
    assert len(rows) == 4001
    for r in rows:
        assert r["share"] == ((v < r["v"]).mean() if r["g"] == "a" else 0)


def test_distribution_shift_reads_its_rows_once(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(value):
        read.add(1)
        return value

    rng = np.random.default_rng(2)
    own = [(int(g), "x", float(v)) for g, v in zip(rng.integers(0, 3, 300), rng.integers(0, 20, 300), strict=True)]
    rows = spark.createDataFrame(own, "clinic long, field string, value double").withColumn(
        "value", F.udf(seen, "double").asNondeterministic()("value"))
    others = rng.integers(5, 30, 200).astype(float)
    peers = spark.createDataFrame([("x", float(v)) for v in others], "field string, value double")
    got = {r["clinic"]: r for r in reference.distribution_shift(rows, peers, "clinic", ["field"]).collect()}
    assert read.value == len(own)
    for clinic, row in got.items():
        values = np.array([v for g, _, v in own if g == clinic])
        want = max(abs((values <= x).mean() - (others <= x).mean()) for x in range(31))
        assert row["n"] == len(values) and row["shift"] == pytest.approx(want)
