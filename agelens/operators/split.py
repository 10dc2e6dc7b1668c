"""Exact, seeded, stratified assignment of rows to segments (splits or folds).

Rows are ordered inside their stratum by a seeded hash of the key (ties broken by
a hash of the whole row). A split or a set of folds is a list of cut ranks per
stratum over that order, so segment sizes are exact.

Nothing is ranked globally. Rows are counted per (stratum, hash bucket), where
the bucket is the top bits of the hash; a running sum over that small table
(strata x buckets rows, bounded by construction) gives each bucket's first rank.
Buckets that no cut falls into are assigned whole; only the few buckets holding
a cut are ranked internally, each one a small window partition.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agelens.session import cut_lineage

BUCKET_BITS = 12


def _order_columns(df: DataFrame, key: str, seed: int) -> DataFrame:
    h = F.xxhash64(F.col(key), F.lit(seed))
    whole = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns], F.lit(seed))
    return (df.withColumn("__h", h)
              .withColumn("__h2", whole)
              .withColumn("__b", F.shiftrightunsigned(F.col("__h"), 64 - BUCKET_BITS).cast("int")))


def split_quotas(sizes: list[tuple], test_size: float) -> dict:
    """Test rows per stratum: ceil(test_size * n) in total, shared by largest remainder.

    Each stratum gets floor(test_size * size); the rows left over go to the
    strata with the largest fractional parts (ties to stratum order).
    """
    frac = Fraction(str(test_size))
    n = sum(size for _, size in sizes)
    total = math.ceil(frac * n)
    shares = [(s, frac * size) for s, size in sizes]
    quotas = {s: math.floor(x) for s, x in shares}
    left = total - sum(quotas.values())
    order = sorted(range(len(shares)), key=lambda i: (-(shares[i][1] - math.floor(shares[i][1])), i))
    for i in order[:left]:
        quotas[shares[i][0]] += 1
    return quotas


def fold_cuts(size: int, k: int) -> list[int]:
    """Cut ranks that split ``size`` ordered rows into k runs differing by at most one."""
    return [(j * size) // k for j in range(1, k)]


def assign_segments(df: DataFrame, stratum: Column, key: str, seed: int,
                    cuts_of: Callable[[list[tuple]], dict], out_col: str) -> DataFrame:
    """Add ``out_col``: number of cut ranks at or below each row's rank in its stratum.

    ``cuts_of`` is given (stratum, rows) pairs and maps each stratum to its sorted
    cut ranks (0-based positions where a new segment starts). The bucket counts
    are stored, so ``df`` is read three times: for them, for buckets that stay
    whole, and for buckets that hold a cut.
    """
    spark = df.sparkSession
    base = _order_columns(df.withColumn("__s", stratum.cast("string")), key, seed)
    counts = cut_lineage(base.groupBy("__s", "__b").agg(F.count(F.lit(1)).alias("__n")))
    sizes = [(r["__s"], r["n"]) for r in counts.groupBy("__s").agg(F.sum("__n").alias("n")).collect()]
    cuts = cuts_of(sorted(sizes, key=lambda t: (t[0] is None, t[0])))
    cut_df = spark.createDataFrame([(s, [int(c) for c in cs]) for s, cs in cuts.items()], "s string, cuts array<bigint>")
    w = Window.partitionBy("__s").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    starts = (counts.withColumn("__start", F.coalesce(F.sum("__n").over(w), F.lit(0)))
              .join(F.broadcast(cut_df), F.col("__s").eqNullSafe(F.col("s")), "left")
              .withColumn("__cuts", F.coalesce(F.col("cuts"), F.array().cast("array<bigint>")))
              .withColumn("__seg_lo", F.size(F.filter("__cuts", lambda c: c <= F.col("__start"))))
              .withColumn("__seg_hi", F.size(F.filter(
                  "__cuts", lambda c: c <= F.col("__start") + F.col("__n") - 1)))
              .select("__s", "__b", "__start", "__cuts", "__seg_lo", "__seg_hi"))
    # At most (strata x 2^BUCKET_BITS) rows: a fixed bound, safe to broadcast.
    starts = starts.withColumnRenamed("__s", "__s2").withColumnRenamed("__b", "__b2")
    cond = F.col("__s").eqNullSafe(F.col("__s2")) & (F.col("__b") == F.col("__b2"))
    joined = base.join(F.broadcast(starts), on=cond, how="inner").drop("__s2", "__b2")
    whole = joined.filter(F.col("__seg_lo") == F.col("__seg_hi")).withColumn(out_col, F.col("__seg_lo"))
    rank_w = Window.partitionBy("__s", "__b").orderBy("__h", "__h2")
    cut = (joined.filter(F.col("__seg_lo") != F.col("__seg_hi"))
           .withColumn("__pos", F.col("__start") + F.row_number().over(rank_w) - 1)
           .withColumn(out_col, F.size(F.filter("__cuts", lambda c: c <= F.col("__pos")))))
    cols = [*df.columns, out_col]
    return (whole.select(*[F.col(f"`{c}`") for c in cols])
            .unionByName(cut.select(*[F.col(f"`{c}`") for c in cols])))


def stratified_split(df: DataFrame, stratum: Column, key: str, test_size: float = 0.20,
                     seed: int = 42, out_col: str = "split") -> DataFrame:
    """Label every row 'train' or 'test' with exact per-stratum test counts.

    A NULL stratum is a stratum of its own. The test count is ceil(test_size * n).
    """
    cuts = lambda sizes: {s: [q] for s, q in split_quotas(sizes, test_size).items()}
    seg = assign_segments(df, stratum, key, seed, cuts, "__seg")
    return (seg.withColumn(out_col, F.when(F.col("__seg") == 0, F.lit("test")).otherwise(F.lit("train")))
            .drop("__seg"))


def stratified_folds(df: DataFrame, stratum: Column, key: str, k: int = 5, seed: int = 42,
                     out_col: str = "fold") -> DataFrame:
    """Assign folds 0..k-1; per stratum, fold sizes differ by at most one."""
    cuts = lambda sizes: {s: fold_cuts(n, k) for s, n in sizes}
    return assign_segments(df, stratum, key, seed, cuts, out_col).withColumn(out_col, F.col(out_col).cast("int"))
