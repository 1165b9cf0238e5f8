"""Exact global ranks without a single-task sort.

A window with an ORDER BY and no PARTITION BY moves every row to one task. Here
distinct values are dealt to range partitions and sorted there. A value's rank is
its place in its range plus the number of values in all earlier ranges. There are
as many ranges as shuffle partitions, so they grow in number with the cluster's
settings, and a table of their sizes is all that is broadcast.

Spark draws new range borders each time it runs a plan, so the placed values are
stored before anything is counted on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.session import stored

# Spark's increasing row ids hold the partition above these bits, and the row's place in it below.
PLACE_BITS = 33


def in_ranges(values: DataFrame, order: list[str]) -> DataFrame:
    """``values``, stored in ``order``, with the number of their range and their place in it.

    ``_range`` ascends with ``order``; ``_place`` counts from 0. Values should be
    distinct, as equal ones share a range. NULL comes first.
    """
    placed = (values.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_at", F.monotonically_increasing_id()))
    return stored(placed, "ranks").select(
        *values.columns, F.shiftright("_at", PLACE_BITS).alias("_range"),
        F.col("_at").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).alias("_place"))


def _earlier(n: str, within: list[str]) -> Column:
    """Sum of ``n`` over the earlier ranges of a table with one row per range."""
    before = Window.partitionBy(*within).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(n).over(before), F.lit(0))


def dense_codes(values: DataFrame, within: list[str], order: str, name: str = "code") -> DataFrame:
    """The distinct rows of ``values`` and their zero-based rank by ``order`` among those equal in ``within``.

    Repeats are removed first, with partial aggregation, so a hot value costs no
    more than any other. All groups are ranked together, whatever their sizes.
    No column of ``within`` may be NULL.
    """
    placed = in_ranges(values.select(*within, order).distinct(), [*within, order])
    ranges = placed.groupBy(*within, "_range").agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first"))
    starts = ranges.select(*within, "_range", (_earlier("_n", within) - F.col("_first")).alias("_start"))
    return placed.join(F.broadcast(starts), [*within, "_range"]).select(
        *within, order, (F.col("_place") + F.col("_start")).cast("long").alias(name))


def rank_by_distinct_keys(df: DataFrame, order: list[str], name: str = "rank") -> DataFrame:
    """``name`` = 1 + number of rows ordered strictly before the row; equal rows share a rank.

    Rows are first reduced to their distinct ``order`` tuples with a row count
    (partial aggregation collapses copies, however many). The tuples are ranked
    by the counts of earlier ones, and the ranks are joined back. A heavily
    repeated tuple is only a skewed join key, which adaptive execution splits.
    """
    placed = in_ranges(df.groupBy(*order).agg(F.count(F.lit(1)).alias("_n")), order)
    starts = placed.groupBy("_range").agg(F.sum("_n").alias("_n")).select(
        "_range", _earlier("_n", []).alias("_start"))
    before = Window.partitionBy("_range").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (placed.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
              .join(F.broadcast(starts), "_range")
              .select(*[F.col(c).alias(f"_k_{c}") for c in order],
                      (F.col("_before") + F.col("_start") + F.lit(1)).cast("long").alias(name)))
    same = F.lit(True)
    for c in order:
        same = same & df[c].eqNullSafe(ranked[f"_k_{c}"])
    return df.join(ranked, same).drop(*[f"_k_{c}" for c in order])
