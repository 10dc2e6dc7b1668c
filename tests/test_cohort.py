"""Join checks from per-key counts agree with the joined rows themselves."""

import tempfile

from agelens.operators import cohort


def tables(spark):
    # Made-up tables: a repeated key in the second table, a NULL key, keys missing from the first.
    a = spark.createDataFrame([(1, 10.0), (2, None), (3, 30.0), (None, 40.0)], "SEQN long, x double")
    b = spark.createDataFrame([(1, 1.0), (1, 2.0), (2, 3.0), (5, None), (None, 1.0)], "SEQN long, y double")
    c = spark.createDataFrame([(1, "u", 7.0), (2, None, 8.0), (3, "w", 9.0)], "SEQN long, z string, x double")
    return {"a": a, "b": b, "c": c}


def test_reports_match_the_join(spark):
    t = tables(spark)
    joined = cohort.merge_tables(t)
    assert joined.columns == ["SEQN", "x", "y", "z"]
    assert sorted(r["SEQN"] for r in joined.collect()) == [1, 1, 2]
    funnel = {r["step"]: r["surviving_rows"] for r in cohort.merge_funnel(t).collect()}
    assert funnel == {1: 4, 2: 3, 3: 3}
    keys = {r["table_name"]: r for r in cohort.key_uniqueness(t).collect()}
    assert keys["b"]["repeated_keys"] == 1 and keys["b"]["null_keys"] == 1 and keys["cohort"]["rows"] == 3
    ret = cohort.row_retention(t).first()
    assert (ret["initial_rows"], ret["final_rows"], ret["ratio"]) == (4, 3, 0.75)


def test_written_checks_equal_the_single_reports(spark):
    t = tables(spark)
    joined = cohort.merge_tables(t).cache()
    out = tempfile.mkdtemp(prefix="checks-")
    names = cohort.write_join_checks(t, joined, out)
    singles = {
        "key_uniqueness": cohort.key_uniqueness(t),
        "row_retention": cohort.row_retention(t),
        "high_missing_columns": cohort.high_missing_columns(joined),
        "overall_missingness": cohort.overall_missingness(joined),
    }
    assert sorted(names) == sorted(singles)
    for name, want in singles.items():
        got = spark.read.parquet(f"{out}/{name}")
        assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))
    miss = spark.read.parquet(f"{out}/overall_missingness").first()
    assert (miss["rows"], miss["columns"], miss["missing_cells"]) == (3, 4, 2)
