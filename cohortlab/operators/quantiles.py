"""Exact order statistics per group without a group's values meeting in one task.

Spark's ``percentile`` and ``median`` are exact, but their final merge holds every distinct value of a group,
with its count, in one task. For a continuous measure such as an amount, a group of hundreds of millions of
rows then lives in one task's memory. Here values are found by their rank instead:

1. rows are reduced to counts per (group, value), partitioned by both;
2. a group with very many distinct values is cut into value ranges at approximate quantiles; range totals give
   each range its first rank, and a running total inside each range gives every value its own;
3. a wanted rank is looked up twice as an as-of join: first the range it falls into, then the value.

Any number of groups will do; nothing about them passes through the driver but the largest one's size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.operators.asof import latest_state
from cohortlab.session import written

# Value ranges per large group; each range is ordered on its own.
RANGES = 256
# Distinct values of a group that one task may hold or order: a proven bound on its memory.
DIRECT_DISTINCT = 100_000


def _count_less(v: Column, bounds: Column, lo: int, hi: int) -> Column:
    """How many elements of the sorted array ``bounds`` (1-based positions lo+1..hi) lie below ``v``."""
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(v > F.element_at(bounds, mid + 1), _count_less(v, bounds, mid + 1, hi)).otherwise(
        _count_less(v, bounds, lo, mid)
    )


def _group(keys: Sequence[str]) -> Column:
    """The keys as one value that is never null."""
    return F.struct(*keys) if keys else F.lit(0)


def _ungrouped(keys: Sequence[str]) -> list[Column]:
    return [F.col(f"_group.{k}").alias(k) for k in keys]


def value_counts(df: DataFrame, keys: Sequence[str], value: str | Column) -> DataFrame:
    """Rows per group and distinct non-null value: ``_group``, ``_x`` (double) and ``_rows``."""
    v = F.col(value) if isinstance(value, str) else value
    clean = df.select(_group(keys).alias("_group"), v.cast("double").alias("_x")).where("_x is not null")
    return clean.groupBy("_group", "_x").agg(F.count("*").alias("_rows"))


def most_distinct(counts: DataFrame) -> int:
    """The number of distinct values of the group that has most of them."""
    return counts.groupBy("_group").agg(F.count("*").alias("_d")).agg(F.max("_d")).first()[0] or 0


@dataclass(frozen=True)
class RankedValues:
    """Distinct values with the rank of their first row, and the ranges of the groups that are cut up."""

    values: DataFrame
    ranges: DataFrame | None

    @classmethod
    def of(cls, counts: DataFrame, ranges: int = RANGES, direct_distinct: int = DIRECT_DISTINCT) -> "RankedValues":
        if ranges < 2:
            raise ValueError("ranges must be at least 2")
        inside = Window.partitionBy("_group", "_range").orderBy("_x").rowsBetween(Window.unboundedPreceding, -1)
        below = F.coalesce(F.sum("_rows").over(inside), F.lit(0))
        if most_distinct(counts) <= direct_distinct:
            return cls(counts.withColumn("_range", F.lit(0)).withColumn("_first", below + 1), None)

        splits = [i / ranges for i in range(1, ranges)]
        large = counts.groupBy("_group").agg(F.count("*").alias("_d"), F.percentile_approx("_x", splits, 4 * ranges).alias("_bounds"))
        # Written, because a sketch can differ when it is computed again, and each value needs one range.
        large = written(large.where(F.col("_d") > direct_distinct).select(F.col("_group").alias("_large"), "_bounds"))
        place = F.coalesce(_count_less(F.col("_x"), F.col("_bounds"), 0, len(splits)), F.lit(0))
        ranged = counts.join(large, F.col("_group") == F.col("_large"), "left")
        ranged = ranged.select("_group", F.when(F.col("_large").isNull(), 0).otherwise(place).alias("_range"), "_x", "_rows")
        earlier = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        totals = ranged.groupBy("_group", "_range").agg(F.sum("_rows").alias("_total"))
        starts = totals.select("_group", "_range", (F.coalesce(F.sum("_total").over(earlier), F.lit(0)) + 1).alias("_start"))
        placed = ranged.join(starts, ["_group", "_range"])
        return cls(placed.select("_group", "_range", "_x", (F.col("_start") + below).alias("_first")), starts)

    def at(self, wanted: DataFrame) -> DataFrame:
        """``wanted`` (_group, _rank from 1, and other columns) with ``_x``, the value at that rank of the group."""
        if self.ranges is None:
            wanted = wanted.withColumn("_range", F.lit(0))
        else:
            wanted = latest_state(wanted, self.ranges, ["_group"], "_rank", "_start", ["_range"])
        return latest_state(wanted, self.values, ["_group", "_range"], "_rank", "_first", ["_x"])


def group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str | Column,
    probs: Mapping[str, float],
    ranges: int = RANGES,
    direct_distinct: int = DIRECT_DISTINCT,
) -> DataFrame:
    """Per group of ``keys``: ``n`` (non-null values) and one column per entry of ``probs``.

    Each column equals ``percentile(value, p)``: linear interpolation between the order statistics
    at ``p * (n - 1)``. Null values are ignored; a group with no value is absent. When no group
    has more than ``direct_distinct`` distinct values, ``percentile`` weighted by the counts gives
    the answer in one aggregation.
    """
    counts = value_counts(df, keys, value)
    if most_distinct(counts) <= direct_distinct:
        direct = counts.groupBy("_group").agg(F.sum("_rows").alias("n"), F.percentile("_x", list(probs.values()), F.col("_rows")).alias("_q"))
        return direct.select(*_ungrouped(keys), "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(probs)])

    # The two ranks around p * (n - 1), counted from 1, and the share of the way between them.
    at = F.col("_p") * (F.col("n") - 1)
    wanted = counts.groupBy("_group").agg(F.sum("_rows").alias("n"))
    wanted = wanted.select("_group", "n", F.posexplode(F.array(*[F.lit(float(p)) for p in probs.values()])).alias("_i", "_p"))
    wanted = wanted.select("_group", "n", "_i", (at - F.floor(at)).alias("_part"), F.explode(F.array(F.floor(at) + 1, F.least(F.floor(at) + 2, "n"))).alias("_rank"))
    found = RankedValues.of(counts, ranges, direct_distinct).at(wanted.withColumn("_rank", F.col("_rank").cast("bigint")))
    pairs = found.groupBy("_group", "n", "_i").agg((F.min("_x") + F.first("_part") * (F.max("_x") - F.min("_x"))).alias("_q"))
    columns = [F.max(F.when(F.col("_i") == i, F.col("_q"))).alias(name) for i, name in enumerate(probs)]
    return pairs.groupBy("_group", "n").agg(*columns).select(*_ungrouped(keys), "n", *probs)
