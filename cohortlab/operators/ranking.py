"""Per-key and global ranking without funnelling a key or the whole table through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _order_struct(order: Sequence[Column | str]) -> list[Column]:
    parts: list[Column] = []
    for c in order:
        col = F.col(c) if isinstance(c, str) else c
        # Ascending with nulls last: the flag is false for values, true for nulls.
        parts += [col.isNull(), col]
    return parts


def time_order(time: str, number: str) -> Column:
    """One decimal that orders rows by a timestamp without zone, then by a whole number; nulls last in both.

    Spark keeps a minimum of fixed width in a hash table, where a minimum of structs makes it sort all rows.
    """
    return F.expr(
        f"cast(coalesce(cast(timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01 00:00:00', {time}) as decimal(18,0)), 999999999999999999BD)"
        f" * 20000000000000000000BD + coalesce(cast({number} as decimal(20,0)), 9223372036854775808BD) as decimal(38,0))"
    )


def _fixed_width(df: DataFrame, columns: Sequence[str]) -> bool:
    kinds = (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)
    return all(isinstance(df.schema[c].dataType, kinds) for c in columns)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row that comes first by ``order`` (ascending, nulls last).

    Written as an aggregation, so each map task keeps only its own first row per key before the shuffle. A key
    holding a third of all rows costs one row per task in the exchange, not a third of the table in one task.
    Where ``order`` is a time and a whole number and all ``values`` have a fixed width, tasks combine rows in a
    hash table; otherwise they sort them first. ``order`` must break all ties between rows that differ in
    ``values``.
    """
    types = [df.schema[c].dataType for c in order]
    if len(types) == 2 and isinstance(types[0], T.TimestampNTZType) and isinstance(types[1], T.IntegralType) and _fixed_width(df, values):
        ordered = df.select(*keys, *[F.col(v).alias(f"_v{i}") for i, v in enumerate(values)], time_order(*order).alias("_order"))
        return ordered.groupBy(*keys).agg(*[F.min_by(f"_v{i}", "_order").alias(v) for i, v in enumerate(values)])
    parts = _order_struct(order)
    names = [f"_o{i}" for i in range(len(parts))]
    packed = F.struct(*[p.alias(n) for p, n in zip(parts, names)], *[F.col(v).alias(v) for v in values])
    return df.groupBy(*keys).agg(F.min(packed).alias("_first")).select(
        *keys, *[F.col(f"_first.{v}").alias(v) for v in values]
    )


def md5_order_key(seed: int | Column, key: Column) -> Column:
    """Lower-case hex MD5 of '<seed>:<key>', the reproducible draw order of a pool."""
    return F.md5(F.concat(seed.cast("string") if isinstance(seed, Column) else F.lit(str(seed)), F.lit(":"), key.cast("string")))


def smallest_by_hash(pool: DataFrame, hash_col: str, tie_col: str, n: int, groups: Sequence[str] = ()) -> DataFrame:
    """The ``n`` rows of ``pool`` (per group) with the smallest ``(hash_col, tie_col)``; all if fewer.

    ``hash_col`` holds hex digests, which are uniform, so their first four characters split each
    group into 65,536 near-equal buckets. Bucket sizes are totalled (at most 65,536 rows per
    group), running offsets are taken over that small table, and only the one bucket per group
    that straddles ``n`` is ranked row by row. No step places a group, or a large part of it, in
    one task.
    """
    if n <= 0:
        return pool.limit(0)
    keys = list(groups)
    bucketed = pool.withColumn("_bucket", F.conv(F.substring(F.col(hash_col), 1, 4), 16, 10).cast("int"))
    sizes = bucketed.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    running = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = sizes.withColumn("_end", F.sum("_size").over(running)).withColumn("_start", F.col("_end") - F.col("_size"))
    offsets = offsets.filter(F.col("_start") < F.lit(n)).select(*keys, "_bucket", "_start", "_end")
    # At most 65,536 rows of three integers: a proven bound, so it is broadcast. With groups it has none, and left
    # to itself Spark would broadcast a pool that is repeated per group, by its size before that.
    offsets = offsets.hint("merge") if keys else F.broadcast(offsets)
    placed = bucketed.join(offsets, [*keys, "_bucket"])
    whole = placed.filter(F.col("_end") <= F.lit(n))
    edge = placed.filter(F.col("_end") > F.lit(n))
    w = Window.partitionBy(*keys, "_bucket").orderBy(F.col(hash_col), F.col(tie_col))
    edge = edge.withColumn("_rank", F.row_number().over(w)).filter(F.col("_start") + F.col("_rank") <= F.lit(n))
    cols = pool.columns
    return whole.select(*cols).unionByName(edge.select(*cols))
