"""Each query with reference SQL returns the same rows as DuckDB over the same tables."""

import duckdb
import pytest

from agelens import queries
from agelens.sql import reference_sql
from tests.compare import assert_same_rows, rows_of

TABLES = ["demographics", "body_measures", "biochemistry", "glycohemoglobin", "cholesterol", "smoking",
          "blood_count", "physical_activity", "profile_submissions"]
SQL = reference_sql()


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    base = f"{data_dir}/{folder}" if folder != "odd" else f"{data_dir.rstrip('/').rsplit('/', 1)[0]}/odd" \
        if not __import__("os").path.isdir(f"{data_dir}/odd") else f"{data_dir}/odd"
    got_df = getattr(queries, name)(spark, base)
    con = duck(base)
    want = con.execute(SQL[name])
    names = [d[0] for d in want.description]
    assert [c.lower() for c in got_df.columns] == [c.lower() for c in names]
    got = rows_of(got_df.collect())
    expected = rows_of(want.fetchall())
    assert_same_rows(got, expected)
