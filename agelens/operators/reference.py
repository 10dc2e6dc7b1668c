"""Outside values placed among a reference population, and the distance between two populations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agelens.operators.stats import join_per_group, running_totals, value_ranks

# Groups compared with a reference may be many, so each gets fewer value ranges than a whole population does.
GROUP_BUCKETS = 100


def among(reference: DataFrame, asked: DataFrame, keys, value: str = "value") -> DataFrame:
    """Where each asked value lies among the reference values of its group.

    Per group and distinct asked (or reference) value: ``peers`` equal to it,
    ``peers_below`` it and ``peers_total`` in the group. Asked values take part as
    rows that count nothing, so one pass of running sums places them all: no pair
    of an asked and a reference row is ever made, and no group is sorted in one task.
    """
    keys = list(keys)
    columns = [*keys, F.col(value).cast("double").alias(value)]
    both = reference.select(*columns, F.lit(1).alias("__peer")).unionByName(
        asked.select(*columns).distinct().withColumn("__peer", F.lit(0)))
    return running_totals(both, keys, value, {"peers": F.col("__peer")})


def percentiles_among(rows: DataFrame, reference: DataFrame, keys, value: str = "value") -> DataFrame:
    """Add ``peers`` and ``percentile`` to rows: the share of the reference below the value, ties counting half.

    The percentile is NULL where the group has no reference value.
    """
    keys = list(keys)
    share = F.try_divide(100.0 * (F.col("peers_below") + F.col("peers") / 2.0), F.col("peers_total").cast("double"))
    places = among(reference, rows, keys, value).select(
        *keys, value, share.alias("percentile"), F.col("peers_total").cast("long").alias("peers"))
    return join_per_group(rows, places, [*keys, value], row_bytes=120)


def distribution_shift(rows: DataFrame, reference: DataFrame, group: str, keys, value: str = "value") -> DataFrame:
    """Largest gap between the distribution of each group's values and the reference, per group and keys.

    Between two neighbouring values of a group its own share stands still while the
    reference's only grows, so the gap is widest at one of the group's values or
    just below it. Only those places are compared. Returns ``n`` values and
    ``shift``, NULL without reference values.
    """
    keys = list(keys)
    own = value_ranks(rows, [group, *keys], value, buckets=GROUP_BUCKETS)
    places = among(reference, own, keys, value)
    both = join_per_group(own, places, [*keys, value], row_bytes=120)
    peers = F.col("peers_total").cast("double")
    gap = lambda a, b: F.abs(a / F.col("n") - F.try_divide(b.cast("double"), peers))
    widest = F.greatest(gap(F.col("below"), F.col("peers_below")),
                        gap(F.col("below") + F.col("count"), F.col("peers_below") + F.col("peers")))
    return both.groupBy(group, *keys).agg(F.max("n").cast("long").alias("n"), F.max(widest).alias("shift"))
