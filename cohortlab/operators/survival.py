"""Time to an event when some subjects are no longer observed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def product_limit(subjects: DataFrame, keys: Sequence[str], time: str, happened: Column) -> DataFrame:
    """Product-limit estimate per group of ``keys`` and time at which an event happens.

    Each row of ``subjects`` is one subject: ``time`` is when its event happened or, where ``happened`` is
    false, up to when it was observed without one. Returns keys, ``time``, ``at_risk`` (subjects whose time is
    not earlier), ``events`` and ``share`` (estimated share with an event up to then). Rows without time are
    left out. Subjects are first counted per group and time, so what is put in order is one row per distinct
    time: use whole days, not instants, for many subjects.
    """
    counts = (
        subjects.where(F.col(time).isNotNull())
        .groupBy(*keys, time)
        .agg(F.count("*").alias("_all"), F.count_if(happened).alias("events"))
    )
    group = Window.partitionBy(*keys)
    later = group.orderBy(F.desc(time)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = group.orderBy(time).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = counts.withColumn("at_risk", F.sum("_all").over(later)).where("events > 0")
    staying = 1 - F.col("events") / F.col("at_risk")
    return known.select(*keys, time, "at_risk", "events", (1 - F.product(staying).over(earlier)).alias("share"))
