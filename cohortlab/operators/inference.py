"""Rank, contingency and resampling statistics as Spark aggregations.

Rows are reduced on the executors to tables whose size depends on the number of distinct values
or cells, never on the number of rows; only final statistics reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.distributions import chi2_one_dof_sf, chi2_sf, mann_whitney_exact_sf, normal_two_sided
from cohortlab.operators.quantiles import DIRECT_DISTINCT, RankedValues, value_counts
from cohortlab.session import persist


@dataclass(frozen=True)
class RankTest:
    n1: int
    n2: int
    u: float | None
    p: float | None


# Value ranges into which a table of distinct values is split for running totals.
RANGE_BUCKETS = 256


def _count_less(v: Column, bounds: list[float], lo: int, hi: int) -> Column:
    """How many of the sorted ``bounds`` lie below ``v``, as a binary search of nested ``when``."""
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(v > F.lit(bounds[mid]), _count_less(v, bounds, mid + 1, hi)).otherwise(_count_less(v, bounds, lo, mid))


def total_below(df: DataFrame, order: str, col: str, out: str, buckets: int = RANGE_BUCKETS) -> DataFrame:
    """Adds ``out``: the sum of ``col`` over the rows of ``df`` whose ``order`` value is smaller.

    ``df`` holds one row per distinct ``order`` value. A window ordered over the whole table would
    move it into one task, so the values are split into ranges at approximate quantiles (at most
    ``buckets`` bounds, fixed as literals so every recomputation assigns the same range). Range
    totals, a table of at most ``buckets`` rows, give each range its offset; a window inside each
    range adds the running total there. The result is exact whatever the bounds are.
    """
    probs = [i / buckets for i in range(1, buckets)]
    found = df.approxQuantile(order, probs, 1.0 / (4 * buckets)) if probs else []
    bounds = sorted({float(b) for b in found if b is not None})
    ranged = df.withColumn("_range", _count_less(F.col(order).cast("double"), bounds, 0, len(bounds)))
    totals = ranged.groupBy("_range").agg(F.sum(col).alias("_range_total"))
    # At most ``buckets`` rows: a proven bound, so the ordered window and the broadcast are cheap.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", F.coalesce(F.sum("_range_total").over(before), F.lit(0.0)).alias("_offset"))
    inside = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .withColumn(out, F.col("_offset") + F.coalesce(F.sum(col).over(inside), F.lit(0.0)))
        .drop("_range", "_offset")
    )


def mann_whitney(df: DataFrame, value: str, in_first: Column) -> RankTest:
    """Two-sided Mann-Whitney U of the first sample (rows where ``in_first``) against the rest.

    U counts the pairs in which the first sample's value is larger, ties counting one half. Rows
    are first reduced to counts per distinct value and sample; the count of smaller second-sample
    values is a running total over that reduced table (``total_below``). The p-value is exact
    when a sample has at most 8 values and nothing ties, otherwise normal with tie-corrected
    variance and continuity correction 0.5, capped at 1. An empty sample gives null U and p.
    """
    # Read three times (range bounds, range totals, running totals), so it is kept while in use.
    counts = persist(
        df.filter(F.col(value).isNotNull())
        .groupBy(value)
        .agg(
            F.sum(F.when(in_first, 1).otherwise(0)).cast("double").alias("a"),
            F.sum(F.when(in_first, 0).otherwise(1)).cast("double").alias("b"),
        )
    )
    ranked = total_below(counts, value, "b", "b_below")
    t = F.col("a") + F.col("b")
    row = ranked.agg(
        F.sum("a").alias("n1"),
        F.sum("b").alias("n2"),
        F.sum(F.col("a") * (F.col("b_below") + F.col("b") / 2)).alias("u"),
        F.sum(t * t * t - t).alias("ties"),
        F.max(t).alias("max_tie"),
    ).first()
    counts.unpersist()
    n1, n2 = int(row["n1"] or 0), int(row["n2"] or 0)
    if n1 == 0 or n2 == 0:
        return RankTest(n1, n2, None, None)
    u = float(row["u"])
    if min(n1, n2) <= 8 and float(row["max_tie"]) <= 1.0:
        u_big = max(u, n1 * n2 - u)
        p = min(1.0, 2.0 * mann_whitney_exact_sf(u_big, n1, n2))
        return RankTest(n1, n2, u, p)
    n = n1 + n2
    var = n1 * n2 / 12.0 * ((n + 1) - float(row["ties"]) / (n * (n - 1)))
    if var <= 0:
        return RankTest(n1, n2, u, 1.0)
    z = (abs(u - n1 * n2 / 2.0) - 0.5) / math.sqrt(var)
    p = 1.0 if z <= 0 else min(1.0, normal_two_sided(z))
    return RankTest(n1, n2, u, p)


@dataclass(frozen=True)
class ChiSquare:
    statistic: float
    dof: int
    p: float
    rate_gap: float | None


def chi_square_2x2(df: DataFrame, row: str, col: str) -> ChiSquare:
    """Chi-square test of independence of two 0/1 columns, with Yates' correction at one dof.

    Absent cells count 0. When a row or column level is missing the table has no degree of
    freedom: statistic 0 and p 1. ``rate_gap`` is the rate of ``col`` = 1 at ``row`` = 1 minus
    that at ``row`` = 0.
    """
    cells = {(int(r[0]), int(r[1])): int(r[2]) for r in df.groupBy(row, col).count().collect()}
    o = np.array([[cells.get((i, j), 0) for j in (0, 1)] for i in (0, 1)], dtype=float)
    rows, cols, n = o.sum(axis=1), o.sum(axis=0), o.sum()
    gap = None
    if rows[0] > 0 and rows[1] > 0:
        gap = o[1, 1] / rows[1] - o[0, 1] / rows[0]
    if (rows == 0).any() or (cols == 0).any():
        return ChiSquare(0.0, 0, 1.0, gap)
    e = np.outer(rows, cols) / n
    d = np.maximum(0.0, np.abs(o - e) - 0.5)
    stat = float((d * d / e).sum())
    return ChiSquare(stat, 1, chi2_one_dof_sf(stat), gap)


def independence_tests(df: DataFrame, factors: Sequence[str], outcome: str, outcomes: Sequence[int] = (0, 1)) -> DataFrame:
    """Chi-square test of each factor against ``outcome``, with observed and expected counts per cell.

    One row per factor, level present and entry of ``outcomes``, absent cells included: factor, level (as
    text), ``outcome``, observed, expected, and the factor's statistic, dof and p_value. A test leaves out rows
    whose factor or outcome is null. At one degree of freedom the gaps between observed and expected shrink by
    one half (Yates' correction); without any, the statistic is 0 and p is 1. All factors are counted in one
    pass; a factor may have any number of levels.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).cast("string").alias("level")) for f in factors]))
    rows = df.where(F.col(outcome).isin(*outcomes)).select(F.col(outcome).alias("_o"), cells.alias("_c"))
    rows = rows.select("_o", "_c.*").where("level is not null")
    count = F.array(*[F.count_if(F.col("_o") == o) for o in outcomes])
    levels = rows.groupBy("factor", "level").agg(count.alias("_seen"), F.count("*").alias("_level"))
    # One row per factor: a bounded side.
    totals = rows.groupBy("factor").agg(count.alias("_outcomes"), F.count("*").alias("_all"), F.count_distinct("level").alias("_levels"))
    table = levels.join(F.broadcast(totals), "factor").select(
        "factor",
        "level",
        ((F.col("_levels") - 1) * (F.size(F.filter("_outcomes", lambda n: n > 0)) - 1)).cast("int").alias("dof"),
        F.explode(F.arrays_zip(F.array(*map(F.lit, outcomes)).alias("o"), F.col("_seen").alias("n"), F.col("_outcomes").alias("t"))).alias("_c"),
        "_level",
        "_all",
    )
    table = table.select(
        "factor", "level", F.col("_c.o").alias(outcome), F.col("_c.n").alias("observed"), (F.col("_level") * F.col("_c.t") / F.col("_all")).alias("expected"), "dof"
    )
    gap = F.abs(F.col("observed") - F.col("expected"))
    gap = F.when(F.col("dof") == 1, F.greatest(gap - 0.5, F.lit(0.0))).otherwise(gap)
    tested = table.groupBy("factor", "dof").agg(F.sum(F.when(F.col("dof") > 0, gap * gap / F.col("expected")).otherwise(0.0)).alias("statistic")).collect()
    results = [(t.factor, float(t.statistic), chi2_sf(t.statistic, t.dof) if t.dof else 1.0) for t in tested]
    results = df.sparkSession.createDataFrame(results, "factor string, statistic double, p_value double")
    return table.join(F.broadcast(results), "factor").select(
        "factor", "level", outcome, "observed", "expected", "statistic", "dof", "p_value"
    )


def box_stats(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """n, mean, quartiles (linear interpolation) and the whiskers at the furthest values within 1.5 IQR."""
    v = F.col(value)
    q = (
        df.filter(v.isNotNull())
        .groupBy(*keys)
        .agg(
            F.count(v).alias("n"),
            F.avg(v).alias("mean"),
            F.percentile(v, [0.25, 0.5, 0.75]).alias("_q"),
        )
        .select(*keys, "n", "mean", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    )
    lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    # One row per group: a bounded side, broadcast back to the values.
    whiskers = (
        df.filter(v.isNotNull())
        .join(F.broadcast(q.select(*keys, lo.alias("_lo"), hi.alias("_hi"))), keys)
        .groupBy(*keys)
        .agg(
            F.min(F.when(v >= F.col("_lo"), v)).cast("double").alias("lower_whisker"),
            F.max(F.when(v <= F.col("_hi"), v)).cast("double").alias("upper_whisker"),
        )
    )
    return q.join(whiskers, keys).select(*keys, "n", "mean", "q1", "median", "q3", "lower_whisker", "upper_whisker")


def _middle_ranks(n_boot: int, seed: int):
    """Per cell of ``_n`` values, the ranks of the two middle values of ``n_boot`` resamples, and of the cell itself.

    A resample of size n drawn with replacement takes index ceil(n * U) for uniform U, so its m-th smallest
    index is ceil(n * U_(m)) with U_(m) ~ Beta(m, n - m + 1). For even n the next order statistic is
    U_(m) + (1 - U_(m)) * Beta(1, n - m). That costs ``n_boot`` draws a cell, whatever n is. Replicate 0 is the cell.
    """

    def run(cells: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in cells:
            for cell, n in zip(batch["_cell"], batch["_n"], strict=True):
                rng, m = np.random.default_rng([seed, cell & 0xFFFFFFFFFFFFFFFF]), (n + 1) // 2
                low = rng.beta(m, n - m + 1, size=n_boot)
                high = low if n % 2 else low + (1.0 - low) * rng.beta(1, n - m, size=n_boot)
                ranks = np.clip(np.ceil(n * np.stack([low, high])), 1, n).astype(np.int64)
                ranks = np.column_stack([[m, n // 2 + 1], ranks]).ravel()
                yield pd.DataFrame({"_cell": cell, "_replicate": np.tile(np.arange(n_boot + 1), 2), "_rank": ranks})

    return run


def bootstrap_median_ci(
    df: DataFrame,
    keys: list[str],
    value: str,
    n_boot: int = 2000,
    ci: float = 95.0,
    seed: int = 42,
    direct_distinct: int = DIRECT_DISTINCT,
) -> DataFrame:
    """Per cell: n, exact median, and the percentile interval of bootstrap resample medians.

    A resample is not drawn value by value: the ranks of its middle values are (see ``_middle_ranks``) and are
    then looked up among the cell's values. One task orders at most ``direct_distinct`` distinct ones; a larger
    cell is spread over tasks. Missing values are dropped first; a cell with one value gets a point interval.
    """
    counts = value_counts(df, keys, value)
    cells = counts.groupBy("_group").agg(F.sum("_rows").alias("n")).withColumn("_cell", F.xxhash64("_group"))
    draws = cells.select("_cell", F.col("n").alias("_n")).mapInPandas(
        _middle_ranks(n_boot, seed), "_cell bigint, _replicate bigint, _rank bigint"
    )
    found = RankedValues.of(counts, direct_distinct=direct_distinct).at(draws.join(cells, "_cell").select("_group", "n", "_replicate", "_rank"))
    medians = found.groupBy("_group", "n", "_replicate").agg(F.avg("_x").alias("_m"))
    drawn, tail = F.when(F.col("_replicate") > 0, F.col("_m")), (100.0 - ci) / 200.0
    return (
        medians.groupBy("_group", "n")
        .agg(F.max(F.when(F.col("_replicate") == 0, F.col("_m"))).alias("median"), F.percentile(drawn, [tail, 1.0 - tail]).alias("_b"))
        .select(*[F.col(f"_group.{k}").alias(k) for k in keys], "n", "median", F.col("_b")[0].alias("lo"), F.col("_b")[1].alias("hi"))
    )
