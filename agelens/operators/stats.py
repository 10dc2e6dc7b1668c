"""Column profiles, distributions, correlations and subgroup statistics.

All statistics work on a long form ``(column, value)`` (or ``(group, value)``)
built with ``unpivot``/``explode`` and are computed by one grouped aggregate with
map-side partial aggregation; nothing loops over columns with one job each.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agelens import functions as fn
from agelens import survey
from agelens.session import cut_lineage

SKEW_LIMIT = 3.0


# ---------------------------------------------------------------- helpers

def long_form(df: DataFrame, columns, ids=(), column_name: str = "column",
              value_name: str = "value") -> DataFrame:
    """Unpivot the listed columns into (ids..., column, value) rows, values as DOUBLE."""
    entries = [F.struct(F.lit(c).alias(column_name), fn.col(c).cast("double").alias(value_name))
               for c in columns]
    return df.select(*ids, F.explode(F.array(*entries)).alias("__e")).select(*ids, "__e.*")


def corrected_skew(n: Column, pop_skew: Column, pop_std: Column) -> Column:
    """Bias-corrected sample skewness: 0 for a constant column, NULL when n < 3."""
    factor = F.sqrt(n * (n - 1)) / (n - 2)
    return (F.when(n < 3, F.lit(None).cast("double"))
            .when(pop_std == 0, F.lit(0.0))
            .otherwise(pop_skew * factor))


def _describe(long: DataFrame, keys, value: str = "value") -> DataFrame:
    v = F.col(value)
    return (long.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.percentile(v, F.lit(0.5)).alias("median"),
        F.stddev_samp(v).alias("std"),
        F.stddev_pop(v).alias("__pop_std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.skewness(v).alias("__pop_skew"),
    ).withColumn("skew", corrected_skew(F.col("n"), F.col("__pop_skew"), F.col("__pop_std")))
     .withColumn("missing_pct", F.lit(100.0) * F.try_divide((F.col("rows") - F.col("n")).cast("double"),
                                                             F.col("rows").cast("double"))))


def skew_flag(skew: Column, limit: float = SKEW_LIMIT) -> Column:
    """'Log-transform' when |skew| > limit, else the empty string (NULL skew too)."""
    return F.when(F.abs(skew) > limit, F.lit("Log-transform")).otherwise(F.lit(""))


# ---------------------------------------------------------------- summaries

def summary_table(df: DataFrame, columns) -> DataFrame:
    """Per column: n, missing %, mean, median, sample std, min, max, corrected skew."""
    d = _describe(long_form(df, columns), ["column"])
    return d.select("column", F.col("n").cast("long"), "missing_pct", "mean", "median", "std",
                    "min", "max", "skew")


def biomarker_report(df: DataFrame, columns) -> DataFrame:
    """Summary plus the log-transform flag."""
    return summary_table(df, columns).withColumn("flag", skew_flag(F.col("skew")))


def skew_screen(tables: dict[str, DataFrame], columns_by_table: dict[str, list[str]]) -> DataFrame:
    """Corrected skew and flag per column, each column read from its own table."""
    parts = [long_form(tables[t], cols) for t, cols in columns_by_table.items()]
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    d = _describe(long, ["column"])
    return d.select("column", "skew", skew_flag(F.col("skew")).alias("flag"))


# ---------------------------------------------------------------- distributions

def histogram(df: DataFrame, value: str, group: str, groups, bins: int = 40) -> DataFrame:
    """Counts in ``bins`` equal-width bins on edges shared by all groups.

    Rows with a NULL value or a group outside ``groups`` are left out. Bin b covers
    [lo + b*w, lo + (b+1)*w), the last bin also holding the maximum; when all values
    are equal every value is in bin 0. Every (group, bin) pair is returned.
    """
    rows = df.filter(F.col(value).isNotNull() & F.col(group).isin(*groups)).select(
        F.col(group).alias("g"), F.col(value).cast("double").alias("x"))
    # The shared edges are two scalars from one partial aggregate; as literals the
    # binning runs inside the scan stage and only (group, bin) counts are shuffled.
    lo, hi = rows.agg(F.min("x"), F.max("x")).first()
    lo_c, hi_c = F.lit(lo).cast("double"), F.lit(hi).cast("double")
    width = (hi_c - lo_c) / F.lit(float(bins))
    bin_of = (F.lit(0) if lo == hi
              else F.least(F.floor((F.col("x") - lo_c) / width), F.lit(bins - 1))).cast("int")
    binned = rows.groupBy("g", bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = (df.sparkSession.createDataFrame([(float(g),) for g in groups], "g double")
            .withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))))
    # At most len(groups) x bins rows on either side.
    out = F.broadcast(grid).join(binned, ["g", "bin"], "left")
    return out.select(
        F.col("g").alias(group), F.col("bin"),
        (lo_c + F.col("bin") * width).alias("lower"),
        (lo_c + (F.col("bin") + 1) * width).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def density_curve(df: DataFrame, value: str, group: str, groups, points: int = 200,
                  bins: int = 40) -> DataFrame:
    """Gaussian kernel density per group on ``points`` evenly spaced points.

    Bandwidth s * n^(-1/5) with s the sample deviation; ``scaled`` multiplies by
    n * (max - min) / bins to sit on a histogram of counts. Values are counted per
    distinct value first, so the kernel sum runs over distinct values, not rows.
    """
    rows = df.filter(F.col(value).isNotNull() & F.col(group).isin(*groups)).select(
        F.col(group).alias("g"), F.col(value).cast("double").alias("x"))
    stats = (rows.groupBy("g").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("x").alias("s"),
                                   F.min("x").alias("lo"), F.max("x").alias("hi"))
             .filter((F.col("n") >= 2) & (F.col("s") > 0))
             .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))))
    grid = (stats.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
            .withColumn("gx", F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / F.lit(points - 1.0)))
    counts = rows.groupBy("g", "x").agg(F.count(F.lit(1)).alias("c"))
    z = (F.col("gx") - F.col("x")) / F.col("h")
    # The grid holds at most len(groups) x points rows, so it is broadcast: the
    # distinct-value counts are never shuffled by group, and a dominant group is
    # summed by every task that holds its values, then combined per point.
    dens = (counts.join(F.broadcast(grid), "g")
            .groupBy("g", "point", "gx", "n", "h", "lo", "hi")
            .agg(F.sum(F.col("c") * F.exp(-z * z / 2.0)).alias("k")))
    density = F.col("k") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2.0 * math.pi)))
    return dens.select(F.col("g").alias(group), F.col("point").cast("int"), F.col("gx").alias("x"),
                       density.alias("density"),
                       (density * F.col("n") * (F.col("hi") - F.col("lo")) / F.lit(float(bins))).alias("scaled"))


# ---------------------------------------------------------------- correlations

def _pair_stats(df: DataFrame, columns) -> DataFrame:
    """(i, j, n, r) for every i <= j, pairwise complete rows, in one aggregate."""
    arr = F.array(*[fn.col(c).cast("double") for c in columns])
    exploded = (df.select(F.posexplode(arr).alias("i", "xi"), arr.alias("__arr"))
                .select("i", "xi", F.posexplode(F.slice("__arr", F.col("i") + 1, F.lit(len(columns)))).alias("k", "xj"))
                .withColumn("j", F.col("i") + F.col("k")))
    agg = exploded.groupBy("i", "j").agg(
        F.regr_count("xj", "xi").alias("n"),
        F.regr_sxy("xj", "xi").alias("sxy"),
        F.regr_sxx("xj", "xi").alias("sxx"),
        F.regr_syy("xj", "xi").alias("syy"))
    r = F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy")))
    return agg.select("i", "j", F.col("n").cast("long"),
                      F.when(F.col("n") >= 2, r).alias("r"))


def correlation_matrix(df: DataFrame, columns) -> DataFrame:
    """Pearson r of every ordered pair (diagonal included), each over rows where both exist."""
    names = df.sparkSession.createDataFrame(list(enumerate(columns)), "idx int, name string")
    upper = _pair_stats(df, columns)
    both = upper.unionByName(upper.filter(F.col("i") != F.col("j"))
                             .select(F.col("j").alias("i"), F.col("i").alias("j"), "n", "r"))
    a = F.broadcast(names.withColumnRenamed("idx", "i").withColumnRenamed("name", "col_a"))
    b = F.broadcast(names.withColumnRenamed("idx", "j").withColumnRenamed("name", "col_b"))
    return both.join(a, "i").join(b, "j").select("col_a", "col_b", "n", "r")


def collinear_pairs(df: DataFrame, columns, threshold: float = 0.70) -> DataFrame:
    """Pairs (a before b in list order) with |r| >= threshold, strongest first."""
    names = df.sparkSession.createDataFrame(list(enumerate(columns)), "idx int, name string")
    pairs = _pair_stats(df, columns).filter((F.col("i") < F.col("j")) & (F.abs(F.col("r")) >= threshold))
    w = Window.orderBy(F.round(F.abs(F.col("r")), 3).desc(), F.col("i"), F.col("j"))
    a = F.broadcast(names.withColumnRenamed("idx", "i").withColumnRenamed("name", "col_a"))
    b = F.broadcast(names.withColumnRenamed("idx", "j").withColumnRenamed("name", "col_b"))
    # At most len(columns)^2 / 2 rows reach the single ranking partition.
    return (pairs.join(a, "i").join(b, "j")
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .select("col_a", "col_b", "r", "rank"))


def target_correlations(df: DataFrame, target: str, columns) -> DataFrame:
    """r of each column with the target, ranked by signed r descending (NULL last)."""
    long = long_form(df.withColumn("__y", fn.col(target).cast("double")), columns, ids=["__y"],
                     column_name="feature")
    agg = long.groupBy("feature").agg(
        F.regr_count("__y", "value").alias("n"),
        F.regr_sxy("__y", "value").alias("sxy"),
        F.regr_sxx("__y", "value").alias("sxx"),
        F.regr_syy("__y", "value").alias("syy"))
    r = F.when(F.col("n") >= 2, F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy"))))
    w = Window.orderBy(F.col("r").desc_nulls_last(), F.col("feature"))
    return (agg.select("feature", F.col("n").cast("long"), r.alias("r"))
            .withColumn("rank", F.row_number().over(w).cast("int")))


def residual(df: DataFrame, x: str, y: str) -> Column:
    """``y`` less its least-squares line on ``x``, fitted over all rows of ``df`` in one aggregate.

    Without any spread in ``x`` the line is flat.
    """
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    fit = df.filter(both).agg(F.avg(x).alias("mx"), F.avg(y).alias("my"), F.regr_slope(y, x).alias("b")).first()
    slope = fit["b"] or 0.0
    return F.col(y) - (F.lit(fit["my"]) + F.lit(slope) * (F.col(x) - F.lit(fit["mx"])))


# ---------------------------------------------------------------- subgroups

def _dimension_rows(df: DataFrame, dims: dict[str, Column], value: Column) -> DataFrame:
    entries = [F.struct(F.lit(d).alias("dimension"), c.cast("string").alias("level")) for d, c in dims.items()]
    return df.select(value.alias("value"), F.explode(F.array(*entries)).alias("__d")).select(
        "__d.dimension", "__d.level", "value").filter(F.col("level").isNotNull())


def subgroup_summary(df: DataFrame, dims: dict[str, Column], value: str = survey.AGE) -> DataFrame:
    """Count, mean, median and sample std of ``value`` per dimension and non-NULL level."""
    rows = _dimension_rows(df, dims, F.col(value).cast("double"))
    v = F.col("value")
    return rows.groupBy("dimension", "level").agg(
        F.count(v).cast("long").alias("n"), F.avg(v).alias("mean_age"),
        F.percentile(v, F.lit(0.5)).alias("median_age"), F.stddev_samp(v).alias("std_age"))


def box_stats(df: DataFrame, groupings: list[tuple[str, Column, list[str], list[str]]]) -> DataFrame:
    """Quartiles, whiskers at the furthest observed values within 1.5 IQR, and outliers.

    ``groupings`` holds (name, level expression, ordered levels, columns). Only
    listed levels are kept; groups with no value give no row. The rows are read
    twice, once for the quartiles and once for the whiskers.
    """
    # Each level becomes a column first: repeated for every entry, its expression would outgrow generated code.
    leveled = df.withColumns({f"__{name}": F.when(level.isin(*levels), level.cast("string")) for name, level, levels, _ in groupings})
    entries = [F.struct(F.lit(name).alias("grouping"), F.col(f"__{name}").alias("level"), F.lit(c).alias("column"),
                        F.when(F.col(f"__{name}").isNotNull(), fn.col(c).cast("double")).alias("value"))
               for name, _, _, columns in groupings for c in columns]
    long = leveled.select(F.explode(F.array(*entries)).alias("__e")).select("__e.*").filter(F.col("value").isNotNull())
    keys = ["grouping", "level", "column"]
    q = (long.groupBy(*keys)
         .agg(F.count(F.lit(1)).alias("n"),
              F.percentile(F.col("value"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("qs"))
         .select(*keys, "n", F.col("qs")[0].alias("q1"), F.col("qs")[1].alias("median"),
                 F.col("qs")[2].alias("q3"))
         .withColumn("iqr", F.col("q3") - F.col("q1"))
         .withColumn("lo_fence", F.col("q1") - 1.5 * F.col("iqr"))
         .withColumn("hi_fence", F.col("q3") + 1.5 * F.col("iqr")))
    # One row per (grouping, level, column): a bounded table, stored and broadcast back to the rows.
    q = cut_lineage(q)
    inside = (F.col("value") >= F.col("lo_fence")) & (F.col("value") <= F.col("hi_fence"))
    fences = long.join(F.broadcast(q.select(*keys, "lo_fence", "hi_fence")), keys)
    whiskers = fences.groupBy(*keys).agg(
        F.min(F.when(inside, F.col("value"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("value"))).alias("whisker_high"),
        F.count_if(~inside).cast("long").alias("outliers"))
    return (q.join(whiskers, keys)
            .select(*keys, F.col("n").cast("long"), "q1", "median", "q3", "whisker_low", "whisker_high",
                    "outliers"))


def category_counts(df: DataFrame, dims: dict[str, Column]) -> DataFrame:
    """Rows per dimension and non-NULL value, most frequent first (ties by value)."""
    entries = [F.struct(F.lit(d).alias("dimension"), c.cast("string").alias("value")) for d, c in dims.items()]
    counts = (df.select(F.explode(F.array(*entries)).alias("__d")).select("__d.*")
              .filter(F.col("value").isNotNull())
              .groupBy("dimension", "value").agg(F.count(F.lit(1)).cast("long").alias("n")))
    w = Window.partitionBy("dimension").orderBy(F.col("n").desc(), F.col("value").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def approx_quantiles(df: DataFrame, columns, qs=(0.05, 0.25, 0.5, 0.75, 0.95),
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of every column in one pass (rank error <= n / accuracy)."""
    long = long_form(df, columns).filter(F.col("value").isNotNull())
    agg = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [float(q) for q in qs], accuracy).alias("vals"))
    base = df.sparkSession.createDataFrame([(c, float(q), i) for c in columns for i, q in enumerate(qs)],
                                           "column string, q double, qi int")
    return (F.broadcast(base).join(agg, "column", "left")
            .select("column", "q", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
                    F.col("vals")[F.col("qi")].alias("value")))


# ---------------------------------------------------------------- distributed exact ranks

BROADCAST_BYTES = 64 * 1024 * 1024


def join_per_group(rows: DataFrame, per_group: DataFrame, keys, row_bytes: int) -> DataFrame:
    """Attach a table holding one row per group to the rows of each group.

    The per-group table is written to the checkpoint folder first, so it is
    computed once, counted cheaply and survives lost executors. When its size
    (rows x ``row_bytes``) is within ``BROADCAST_BYTES`` it is broadcast, so no
    row is shuffled by group and a group holding a large share of the rows
    never lands in one task. Larger tables are joined by shuffle, where adaptive
    skew handling splits a hot group.
    """
    per_group = cut_lineage(per_group)
    if per_group.count() * row_bytes <= BROADCAST_BYTES:
        return rows.join(F.broadcast(per_group), keys)
    return rows.join(per_group, keys)


RANK_BUCKETS = 1000
CUT_STRIDE = 32


def running_totals(df: DataFrame, keys, value: str, amounts: dict[str, Column], buckets: int = RANK_BUCKETS) -> DataFrame:
    """Sums of ``amounts`` along the ascending values of each group, one row per distinct non-NULL value.

    For every amount ``a`` there are ``a`` (over the rows with this value),
    ``a_below`` (over the group's rows with a smaller one) and ``a_total`` (over the group).

    The rows are read once and summed per distinct value, so ties collapse before
    anything else. No group is ever sorted in one task: approximate quantiles cut
    its distinct values into ``buckets`` ranges, a running sum over the (small)
    per-bucket totals gives what lies before each bucket, and exact sums are taken
    only inside a bucket.
    """
    keys, names = list(keys), list(amounts)
    rows = df.select(*keys, F.col(value).cast("double").alias("__v"), *[a.alias(n) for n, a in amounts.items()]).filter(
        F.col("__v").isNotNull())
    # Stored, as the cuts, the sums before each bucket and those inside it are all taken from the distinct values.
    dist = cut_lineage(rows.groupBy(*keys, "__v").agg(*[F.sum(n).alias(n) for n in names]))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = (dist.groupBy(*keys).agg(F.percentile_approx("__v", probs, buckets * 10).alias("__cuts"))
            .withColumn("__coarse", F.filter("__cuts", lambda c, i: i % CUT_STRIDE == CUT_STRIDE - 1)))
    # The cuts ascend, so a value's bucket (cuts below it) is found in two steps:
    # every CUT_STRIDE-th cut first, then one slice of CUT_STRIDE cuts.
    v = F.col("__v")
    coarse = F.size(F.filter("__coarse", lambda c: c < v))
    fine = F.slice("__cuts", coarse * CUT_STRIDE + 1, CUT_STRIDE)
    dist = (join_per_group(dist, cuts, keys, row_bytes=8 * (buckets + buckets // CUT_STRIDE + 1))
            .withColumn("__b", coarse * CUT_STRIDE + F.size(F.filter(fine, lambda c: c < v)))
            .drop("__cuts", "__coarse"))
    before = Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    group = Window.partitionBy(*keys)
    starts = dist.groupBy(*keys, "__b").agg(*[F.sum(n).alias(n) for n in names]).select(
        *keys, "__b", *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"__start_{n}") for n in names],
        *[F.sum(n).over(group).alias(f"{n}_total") for n in names])
    inside = Window.partitionBy(*keys, "__b").orderBy("__v").rowsBetween(Window.unboundedPreceding, -1)
    below = [(F.col(f"__start_{n}") + F.coalesce(F.sum(n).over(inside), F.lit(0))).alias(f"{n}_below") for n in names]
    return dist.join(starts, [*keys, "__b"]).select(
        *keys, F.col("__v").alias(value), *names, *below, *[f"{n}_total" for n in names])


def value_ranks(df: DataFrame, keys, value: str, buckets: int = RANK_BUCKETS) -> DataFrame:
    """Per group and distinct non-NULL value: ``count``, ``below`` (rows with a smaller
    value in the group) and the group's row count ``n``. See ``running_totals``."""
    totals = running_totals(df, keys, value, {"count": F.lit(1)}, buckets)
    return totals.select(*keys, value, F.col("count").cast("long"), F.col("count_below").cast("long").alias("below"),
                         F.col("count_total").cast("long").alias("n"))


def with_share_below(df: DataFrame, keys, value: str, out_col: str) -> DataFrame:
    """Add the share of a group's rows whose value is strictly lower; rows without a value are left out.

    Values that hold a thousandth of their group or more (at most 1,000 per
    group) are broadcast, so a value shared by most rows never lands in one task;
    the others are joined by value.
    """
    on = [*keys, value]
    ranks = cut_lineage(value_ranks(df, keys, value).select(
        *on, (F.col("below") / F.col("n")).alias(out_col), (F.col("count") * 1000 >= F.col("n")).alias("__often")))
    often, others = (ranks.filter(c).drop("__often") for c in (F.col("__often"), ~F.col("__often")))
    marked = df.join(F.broadcast(often), on, "left")
    rest = marked.filter(F.col(out_col).isNull()).drop(out_col).join(others, on)
    return marked.filter(F.col(out_col).isNotNull()).unionByName(rest)


def exact_quantiles(df: DataFrame, keys, value: str, qs) -> DataFrame:
    """Interpolated quantiles per group (position q x (n - 1) between order statistics).

    Built on ``value_ranks``, so a group of any size is never held by one task.
    Returns one row per group and q: keys, ``q``, ``n`` and ``value``.
    """
    keys = list(keys)
    ranks = value_ranks(df, keys, value)
    groups = (df.filter(F.col(value).isNotNull()).groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("n")))
    pos = F.col("q") * (F.col("n") - 1)
    targets = (groups.select(*keys, "n", F.explode(F.array(*[F.lit(float(q)) for q in qs])).alias("q"))
               .withColumn("__lo", F.floor(pos).cast("long")).withColumn("__hi", F.ceil(pos).cast("long"))
               .withColumn("__frac", pos - F.floor(pos)))
    hit = lambda k: (F.col("below") <= F.col(k)) & (F.col(k) < F.col("below") + F.col("count"))
    joined = join_per_group(ranks.select(*keys, F.col(value).alias("__x"), "below", "count"), targets, keys,
                            row_bytes=64)
    picks = joined.filter(hit("__lo") | hit("__hi")).groupBy(*keys, "q", "n", "__frac").agg(
        F.max(F.when(hit("__lo"), F.col("__x"))).alias("__a"), F.max(F.when(hit("__hi"), F.col("__x"))).alias("__b"))
    return picks.select(*keys, "q", F.col("n").cast("long"),
                        (F.col("__a") + (F.col("__b") - F.col("__a")) * F.col("__frac")).alias("value"))


def continuous_box_stats(df: DataFrame, keys, value: str) -> DataFrame:
    """Box statistics of a continuous value per group, from distributed exact quartiles.

    Quartiles interpolate between order statistics (``exact_quantiles``); whiskers
    are the furthest observed values within 1.5 IQR of the quartiles, and
    ``outliers`` counts the values beyond them. The per-group fences are joined
    back with ``join_per_group``, so no group's rows are gathered in one task.
    """
    keys = list(keys)
    rows = df.select(*keys, F.col(value).cast("double").alias(value)).filter(F.col(value).isNotNull())
    qs = exact_quantiles(rows, keys, value, [0.25, 0.5, 0.75])
    box = (qs.groupBy(*keys).agg(
        F.first("n").alias("n"),
        F.max(F.when(F.col("q") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("q") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("q") == 0.75, F.col("value"))).alias("q3"))
        .withColumn("lo_fence", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")))
        .withColumn("hi_fence", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))))
    v = F.col(value)
    inside = (v >= F.col("lo_fence")) & (v <= F.col("hi_fence"))
    fenced = join_per_group(rows, box.select(*keys, "lo_fence", "hi_fence"), keys, row_bytes=64)
    whiskers = fenced.groupBy(*keys).agg(
        F.min(F.when(inside, v)).alias("whisker_low"),
        F.max(F.when(inside, v)).alias("whisker_high"),
        F.count_if(~inside).cast("long").alias("outliers"))
    return box.join(whiskers, keys).select(*keys, F.col("n").cast("long"), "q1", "median", "q3",
                                           "whisker_low", "whisker_high", "outliers")
