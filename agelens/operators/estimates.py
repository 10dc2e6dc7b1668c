"""Estimates for whole populations: survey-weighted means with design errors, and means at a common age mix."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agelens import functions as fn
from agelens.operators.stats import long_form
from agelens.session import cut_lineage

# A standard error below this share of its mean is rounding error.
NO_ERROR = 1e-9


def weighted_means(df: DataFrame, cells: dict[str, Column], columns, weight: str, stratum: str, unit: str) -> DataFrame:
    """Weighted mean of each column per cell, with the standard error of a stratified sample of units.

    A row counts where its cell is known, its value is present and its weight is
    above 0. The error comes from how a cell's totals vary between the sampling
    units of a stratum. Every unit of the table takes part: one without a counted
    row adds nothing to the cell but is still one of its stratum's units. A stratum
    with a single unit shows no variation and adds 0.

    Rows are summed per cell, column and unit first; everything after that works on
    this table, whose size depends on the survey's design and not on its rows.
    """
    names = list(cells)
    rows = df.select(*[c.alias(n) for n, c in cells.items()], F.col(weight).cast("double").alias("__w"),
                     F.col(stratum).alias("__stratum"), F.col(unit).alias("__unit"), *[fn.col(c) for c in columns])
    known = reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in names]) & (F.col("__w") > 0)
    long = long_form(rows.filter(known), columns, ids=[*names, "__w", "__stratum", "__unit"]).filter(F.col("value").isNotNull())
    keys = [*names, "column"]
    per_unit = cut_lineage(long.groupBy(*keys, "__stratum", "__unit").agg(
        F.count(F.lit(1)).alias("n"), F.sum("__w").alias("w"), F.sum(F.col("__w") * F.col("value")).alias("wy")))
    means = per_unit.groupBy(*keys).agg(F.sum("n").cast("long").alias("n"), F.sum("w").alias("population"),
                                        (F.sum("wy") / F.sum("w")).alias("mean"))
    units = df.groupBy(F.col(stratum).alias("__stratum")).agg(F.count_distinct(unit).alias("__units"))
    z = (F.col("wy") - F.col("mean") * F.col("w")) / F.col("population")
    spread = (per_unit.drop("n").join(means, keys).groupBy(*keys, "__stratum")
              .agg(F.sum(z).alias("s"), F.sum(z * z).alias("ss"))
              .join(units, "__stratum"))
    k = F.col("__units")
    part = F.when(k > 1, k / (k - 1) * (F.col("ss") - F.col("s") * F.col("s") / k)).otherwise(0.0)
    errors = spread.groupBy(*keys).agg(F.sqrt(F.greatest(F.sum(part), F.lit(0.0))).alias("se"))
    se = F.when(F.col("se") < NO_ERROR * F.abs("mean"), 0.0).otherwise(F.col("se"))
    return means.join(errors, keys).select(*keys, "n", "population", "mean", se.alias("se"))


def standardized_means(df: DataFrame, dims: dict[str, Column], columns, strata: Column) -> DataFrame:
    """Each group's crude mean, and its mean if the group had the whole table's mix of strata.

    Groups are the non-NULL levels of ``dims``. Rows without a stratum are left out.
    The adjusted mean weighs the group's mean of each stratum with that stratum's
    share of all rows; it is NULL where the group has no value in one of them.

    Values are summed per group and stratum for all columns at once, so a row is
    repeated once per dimension only.
    """
    levels = df.select(strata.alias("__stratum"), *[c.cast("string").alias(f"__{d}") for d, c in dims.items()],
                       *[fn.col(c).cast("double").alias(c) for c in columns]).filter(F.col("__stratum").isNotNull())
    sizes = {r["__stratum"]: r["count"] for r in levels.groupBy("__stratum").count().collect()}  # one row per stratum
    entries = [F.struct(F.lit(d).alias("dimension"), F.col(f"__{d}").alias("level")) for d in dims]
    groups = levels.select("__stratum", *columns, F.explode(F.array(*entries)).alias("__g")).filter(F.col("__g.level").isNotNull())
    sums = [a for i, c in enumerate(columns) for a in (F.count(c).alias(f"n{i}"), F.sum(c).alias(f"s{i}"))]
    wide = groups.groupBy(F.col("__g.dimension").alias("dimension"), F.col("__g.level").alias("level"), "__stratum").agg(*sums)
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("n"), F.col(f"s{i}").alias("s"))
                      for i, c in enumerate(columns)])
    long = wide.select("dimension", "level", "__stratum", F.explode(cells).alias("c")).select(
        "dimension", "level", "__stratum", "c.*").filter(F.col("n") > 0)
    total = sum(sizes.values())
    share = F.lit(0.0)
    for stratum, size in sizes.items():
        share = F.when(F.col("__stratum") == stratum, size / total).otherwise(share)
    adjusted = F.when(F.count(F.lit(1)) == len(sizes), F.sum(share * F.col("s") / F.col("n")))
    return long.groupBy("dimension", "level", "column").agg(
        F.sum("n").cast("long").alias("n"), (F.sum("s") / F.sum("n")).alias("crude_mean"), adjusted.alias("adjusted_mean"))
