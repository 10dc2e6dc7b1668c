"""Cleaning estimators: exact medians, interpolated caps, population scaling."""

import numpy as np
import pytest

from agelens.operators import cleaning


def test_median_of_even_count_is_midpoint(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (10.0,), (None,), (4.0,)], "x double")
    model = cleaning.MedianImputer(inputCols=["x"]).fit(df)
    assert model.statistics()["x"] == 3.0
    assert sorted(r["x"] for r in model.transform(df).collect()) == [1.0, 2.0, 3.0, 4.0, 10.0]


def test_all_null_column_fails_naming_it(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None)], "a double, empty_col double")
    with pytest.raises(cleaning.EmptyColumnError, match="empty_col"):
        cleaning.MedianImputer(inputCols=["a", "empty_col"]).fit(df)


def test_cap_is_linear_95th_percentile(spark):
    vals = [float(v) for v in [0, 60, 120, 240, 480, 600, 7777, 9999, 300, 30]]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "PAD680 double")
    model = cleaning.PercentileCapper(inputCols=["PAD680"]).fit(df)
    cap = model.statistics()["PAD680"]
    assert cap == pytest.approx(np.percentile(vals, 95))
    out = [r["PAD680"] for r in model.transform(df).collect()]
    assert max(v for v in out if v is not None) == pytest.approx(cap) and None in out


def test_scaler_uses_population_std_and_unit_divisor(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0), (None, 5.0)], "a double, c double")
    model = cleaning.PopulationScaler(inputCols=["a", "c"]).fit(df)
    rows = model.transform(df).collect()
    assert [r["a"] for r in rows] == [-1.0, 1.0, None]
    assert [r["c"] for r in rows] == [0.0, 0.0, 0.0]


def test_scaler_round_trips_through_ml_persistence(spark, tmp_path):
    df = spark.createDataFrame([(1.0,), (4.0,)], "a double")
    model = cleaning.PopulationScaler(inputCols=["a"]).fit(df)
    path = str(tmp_path / "scaler")
    model.write().overwrite().save(path)
    loaded = cleaning.PopulationScalerModel.load(path)
    assert loaded.statistics() == model.statistics()
