"""Cohort assembly and join validation.

The cohort is an N-way inner equi-join on the participant key in catalog order.
The validation reports never fail a job; they return rows with a ``warn`` flag.

Join checks (funnel, key repetition, retention) are computed from per-key row
counts of each table rather than from the joined rows: the join of tables
1..s has sum over keys of the product of the tables' counts for that key. This
costs one shuffle of (table, key) pairs and never multiplies rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agelens import survey

RETENTION_WARN = 0.40
MISSING_WARN = 0.50


def merge_tables(tables: dict[str, DataFrame], key: str = survey.KEY) -> DataFrame:
    """Inner-join tables on ``key`` in dict order.

    A column name already present keeps the earlier table's value (the later copy
    is dropped before the join). Repeated keys multiply rows; NULL keys never match.
    """
    if not tables:
        raise ValueError("no tables to merge")
    frames = list(tables.items())
    for name, df in frames:
        if key not in df.columns:
            raise KeyError(f"table '{name}' has no join key {key}")
    merged = frames[0][1]
    seen = set(merged.columns)
    for _, df in frames[1:]:
        keep = [c for c in df.columns if c == key or c not in seen]
        seen.update(keep)
        merged = merged.join(df.select(*keep), on=key, how="inner")
    return merged


def attach_partial(tables: dict[str, DataFrame], key: str = survey.KEY) -> DataFrame:
    """Rows of the first table whose key at least one other table lacks, with all that the others hold.

    ``missing_tables`` lists the tables without the key, in dict order; their columns
    are NULL. Repeated keys multiply rows and repeated column names keep the earlier
    table's value, as in ``merge_tables``, which has exactly the keys that are left
    out here. Who lacks what follows from one shuffle of keys, so the tables
    themselves are joined for these keys only.
    """
    (first, base), *others = tables.items()
    absent = F.array_compact(F.array(*[F.when(F.col(f"c{i}") == 0, F.lit(name)) for i, (name, _) in enumerate(others, start=2)]))
    partial = (key_counts(tables, key).filter(F.col("key").isNotNull() & (F.col("c1") > 0))
               .select(F.col("key").alias(key), absent.alias("missing_tables")).filter(F.size("missing_tables") > 0))
    merged = base.join(partial, key)
    seen = set(base.columns)
    for _, df in others:
        keep = [c for c in df.columns if c == key or c not in seen]
        seen.update(keep)
        merged = merged.join(df.select(*keep), on=key, how="left")
    return merged


def key_counts(tables: dict[str, DataFrame], key: str = survey.KEY) -> DataFrame:
    """Rows per key in each table: columns ``key, c1 .. cN`` (NULL key is one group)."""
    tagged = [df.select(F.col(key).alias("key"), F.lit(i).alias("t"))
              for i, df in enumerate(tables.values(), start=1)]
    n = len(tagged)
    return (reduce(DataFrame.unionByName, tagged)
            .groupBy("key")
            .agg(*[F.count_if(F.col("t") == i).cast("long").alias(f"c{i}") for i in range(1, n + 1)]))


def _prefix_product(s: int) -> F.Column:
    return reduce(lambda a, b: a * b, [F.col(f"c{i}") for i in range(1, s + 1)])


def merge_funnel(tables: dict[str, DataFrame], key: str = survey.KEY) -> DataFrame:
    """Per join step: table rows, rows surviving the join so far, cumulative columns."""
    names = list(tables)
    counts = key_counts(tables, key)
    aggs = [F.sum(F.col(f"c{i}")).alias(f"rows{i}") for i in range(1, len(names) + 1)]
    aggs += [F.sum(F.when(F.col("key").isNotNull(), _prefix_product(s)).otherwise(0)).alias(f"surv{s}")
             for s in range(2, len(names) + 1)]
    totals = counts.agg(*aggs)
    seen: list[str] = []
    rows = []
    for step, name in enumerate(names, start=1):
        seen.extend(c for c in tables[name].columns if c not in seen)
        surviving = F.col("rows1") if step == 1 else F.col(f"surv{step}")
        rows.append(F.struct(F.lit(step).alias("step"), F.lit(name).alias("table_name"),
                             F.coalesce(F.col(f"rows{step}"), F.lit(0)).cast("long").alias("table_rows"),
                             F.coalesce(surviving, F.lit(0)).cast("long").alias("surviving_rows"),
                             F.lit(len(seen)).alias("cumulative_columns")))
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def key_uniqueness(tables: dict[str, DataFrame], key: str = survey.KEY,
                   counts: DataFrame | None = None) -> DataFrame:
    """Key repetition per table and in the merged cohort, with a warning flag.

    ``counts`` may pass in ``key_counts(tables, key)`` when it is already built.
    """
    names = list(tables)
    counts = key_counts(tables, key) if counts is None else counts
    cohort_rows = F.when(F.col("key").isNotNull(), _prefix_product(len(names))).otherwise(0)
    counts = counts.withColumn("cohort", cohort_rows)
    labels = [*names, "cohort"]
    cols = [*[f"c{i}" for i in range(1, len(names) + 1)], "cohort"]
    aggs = []
    for c in cols:
        aggs += [
            F.sum(c).alias(f"{c}_rows"),
            F.count_if(F.col("key").isNotNull() & (F.col(c) > 0)).alias(f"{c}_distinct"),
            F.count_if(F.col("key").isNotNull() & (F.col(c) > 1)).alias(f"{c}_repeated"),
            F.sum(F.when(F.col("key").isNull(), F.col(c)).otherwise(0)).alias(f"{c}_null"),
        ]
    totals = counts.agg(*aggs)
    rows = [F.struct(F.lit(label).alias("table_name"),
                     F.coalesce(F.col(f"{c}_rows"), F.lit(0)).cast("long").alias("rows"),
                     F.col(f"{c}_distinct").cast("long").alias("distinct_keys"),
                     F.col(f"{c}_repeated").cast("long").alias("repeated_keys"),
                     F.coalesce(F.col(f"{c}_null"), F.lit(0)).cast("long").alias("null_keys"))
            for label, c in zip(labels, cols)]
    return (totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
            .withColumn("warn", (F.col("repeated_keys") > 0) | (F.col("null_keys") > 0)))


def row_retention(tables: dict[str, DataFrame], key: str = survey.KEY,
                  threshold: float = RETENTION_WARN, counts: DataFrame | None = None) -> DataFrame:
    """Share of the first table's rows that survive the join; warns below ``threshold``."""
    n = len(tables)
    counts = key_counts(tables, key) if counts is None else counts
    out = counts.agg(
        F.coalesce(F.sum("c1"), F.lit(0)).cast("long").alias("initial_rows"),
        F.coalesce(F.sum(F.when(F.col("key").isNotNull(), _prefix_product(n)).otherwise(0)),
                   F.lit(0)).cast("long").alias("final_rows"))
    ratio = F.coalesce(F.try_divide(F.col("final_rows").cast("double"), F.col("initial_rows").cast("double")),
                       F.lit(0.0))
    return out.withColumn("ratio", ratio).withColumn("warn", F.col("ratio") < F.lit(threshold))


def null_counts(df: DataFrame) -> DataFrame:
    """One row: ``rows`` and the NULL count of every column (one pass)."""
    return df.agg(F.count(F.lit(1)).alias("__rows"),
                  *[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])


def overall_missingness(df: DataFrame, nulls: DataFrame | None = None) -> DataFrame:
    """Missing cells over rows x columns (key included); 0 for an empty table.

    ``nulls`` may pass in ``null_counts(df)`` when it is already built.
    """
    ncols = len(df.columns)
    counts = null_counts(df) if nulls is None else nulls
    missing = reduce(lambda a, b: a + b, [F.col(f"`{c}`") for c in df.columns])
    return counts.select(
        F.col("__rows").cast("long").alias("rows"),
        F.lit(ncols).alias("columns"),
        missing.cast("long").alias("missing_cells"),
    ).withColumn("missing_share", F.coalesce(
        F.try_divide(F.col("missing_cells").cast("double"), F.col("rows") * F.lit(ncols)), F.lit(0.0)))


def column_missing_shares(df: DataFrame, nulls: DataFrame | None = None) -> DataFrame:
    """Long form ``(column, missing_share)``; shares are 0 for an empty table."""
    counts = null_counts(df) if nulls is None else nulls
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").alias("nulls"))
                                for c in df.columns]))
    return (counts.select(F.col("__rows").alias("rows"), stack.alias("s"))
            .select("s.column", F.coalesce(F.try_divide(F.col("s.nulls").cast("double"), F.col("rows")),
                                           F.lit(0.0)).alias("missing_share")))


def high_missing_columns(df: DataFrame, threshold: float = MISSING_WARN, top: int = 10,
                         nulls: DataFrame | None = None) -> DataFrame:
    """Columns more than ``threshold`` missing: the ``top`` worst, plus how many there are."""
    shares = column_missing_shares(df, nulls).filter(F.col("missing_share") > threshold)
    w = Window.orderBy(F.col("missing_share").desc(), F.col("column").asc())
    return (shares
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .withColumn("n_high", F.count(F.lit(1)).over(Window.partitionBy()).cast("int"))
            .filter(F.col("rank") <= top)
            .select("column", "missing_share", "rank", "n_high"))


def write_join_checks(tables: dict[str, DataFrame], cohort: DataFrame, out_dir: str,
                      key: str = survey.KEY) -> list[str]:
    """Write every warning report of a cohort build under ``out_dir``; returns the report names.

    ``cohort`` is the stored join, so no report joins the tables again. The
    per-key counts (one row per key) are built once for both key reports and
    kept in memory or on local disk until written; the NULL counts of the
    cohort are one row, built once for both missingness reports.
    """
    counts = key_counts(tables, key).persist(StorageLevel.MEMORY_AND_DISK)
    nulls = null_counts(cohort).cache()
    reports = {
        "key_uniqueness": key_uniqueness(tables, key, counts=counts),
        "row_retention": row_retention(tables, key, counts=counts),
        "high_missing_columns": high_missing_columns(cohort, nulls=nulls),
        "overall_missingness": overall_missingness(cohort, nulls=nulls),
    }
    try:
        for name, report in reports.items():
            report.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{name}")
    finally:
        counts.unpersist()
        nulls.unpersist()
    return list(reports)
