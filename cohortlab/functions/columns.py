"""Small column expressions shared by the study's jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def valid_movement(is_successful: Column, aggregation_type: Column) -> Column:
    """A successful movement whose type is known and is not a duplicate marker in any letter case.

    A null type is not valid, and neither is a null success flag.
    """
    return (is_successful == F.lit(True)) & aggregation_type.isNotNull() & ~aggregation_type.ilike("%duplicate%")


def flag(cond: Column) -> Column:
    """1 when the condition holds, 0 when it fails or is unknown."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def score_band(score: Column, high_min: int = 6) -> Column:
    """'>5' for scores at or above ``high_min``; '<=5' otherwise, a missing score included."""
    return F.when(score >= F.lit(high_min), F.lit(">5")).otherwise(F.lit("<=5"))


def days_between_dates(start: Column, end: Column) -> Column:
    """Whole days from one date to another, as a double."""
    return F.datediff(end, start).cast("double")


def days_between_ts(start: Column, end: Column) -> Column:
    """Elapsed days between two timestamps at microsecond precision."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(float(MICROS_PER_DAY))


def round_half_even(c: Column, digits: int) -> Column:
    """Scale, round half to even, and scale back, as NumPy rounds result tables.

    Scaling first rounds the double that is stored, so 1.015 (stored just below) gives 1.01 and
    0.125 (stored exactly) gives 0.12.
    """
    scale = float(10**digits)
    return F.bround(c.cast("double") * F.lit(scale), 0) / F.lit(scale)
