"""Join helpers that keep the broadcast decision behind a size check."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The rows of one key meet their partner in so many tasks.
SLICES = 16


def bounded_broadcast(df: DataFrame, known_rows: int | None, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count, or a proven upper bound of it, is within ``max_rows``.

    Without a known count the plan is left to the optimizer, which shuffles both sides and, with
    adaptive execution, splits skewed partitions at run time.
    """
    if known_rows is not None and known_rows <= max_rows:
        return F.broadcast(df)
    return df


def sliced_join(rows: DataFrame, single: DataFrame, key: str, by: str, slices: int = SLICES) -> DataFrame:
    """``rows`` joined with ``single``, a table of one row per ``key``, where one key may hold a large share of ``rows``.

    The rows of a key are dealt to ``slices`` tasks by a hash of ``by``, and ``single`` is repeated for each slice.
    It is never broadcast: Spark takes its size for that before it was repeated.
    """
    dealt = rows.withColumn("_slice", F.pmod(F.xxhash64(by), F.lit(slices)).cast("int"))
    repeated = single.withColumn("_slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    return dealt.join(repeated.hint("merge"), [key, "_slice"]).drop("_slice")


def attach_first_known(
    df: DataFrame, source: DataFrame, keys: Sequence[str], order: Sequence[str], defaults: Mapping[str, object]
) -> DataFrame:
    """``df`` with the columns of ``defaults``, each the first value ``source`` knows for the row's keys.

    A key may have many rows in ``source``. Per column its first non-null value by ``order`` (ascending, nulls
    last) counts, so values can come from different rows; a key without any gets the default. Rows of ``df``
    are kept as they are; a null key gets the defaults.
    """
    place = F.struct(*[part for c in order for part in (F.col(c).isNull(), F.col(c))])
    firsts = [F.min_by(c, F.when(F.col(c).isNotNull(), place)).alias(f"_first_{c}") for c in defaults]
    known = source.groupBy(*keys).agg(*firsts)
    values = [F.coalesce(f"_first_{c}", F.lit(default)).alias(c) for c, default in defaults.items()]
    return df.join(known, list(keys), "left").select(*df.columns, *values)
