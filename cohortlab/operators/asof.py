"""As-of join: every event meets the latest state of its key at or before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_state(
    events: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    event_at: str,
    state_at: str,
    values: Sequence[str],
    span: Column | None = None,
) -> DataFrame:
    """``events`` with ``values`` of the last row of ``states`` that has the same keys and is not later.

    Both sides may hold any number of rows per key. They are merged by time and the last state is carried
    forward, so no pair of an event and an earlier state is ever formed. ``span`` maps the time column ``_at``
    to a coarser one that never falls as time grows (a day, say): rows are put in order within a key and span
    only, and the last state of each span is carried to the later spans of its key. A key with very many rows
    thus spreads over as many tasks as it has spans. Without ``span`` each key is put in order in one task.

    Events without an earlier state, or with a null key or time, get nulls. Of states at the same time, that
    with the greatest ``values`` counts.
    """
    clash = {*values} & {*events.columns}
    if clash:
        raise ValueError(f"both sides have columns {sorted(clash)}")
    state = F.struct(F.col(state_at).alias("_at"), *values)
    kept = [F.col(c) for c in events.columns]
    known = states.select(*keys, F.col(state_at).alias("_at"), state.alias("_state"), F.lit(None).alias("_event")).dropna(subset=[*keys, "_at"])
    asked = events.select(*keys, F.col(event_at).alias("_at"), F.lit(None).cast(known.schema["_state"].dataType).alias("_state"), F.struct(*kept).alias("_event"))
    known = known.withColumn("_event", F.lit(None).cast(asked.schema["_event"].dataType))
    merged = known.unionByName(asked).withColumn("_span", F.lit(0) if span is None else span)
    # Rows of equal time are peers: a state counts for events at its own instant.
    within = Window.partitionBy(*keys, "_span").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    merged = merged.withColumn("_here", F.max("_state").over(within))
    if span is None:
        return _answered(merged.withColumn("_carried", F.lit(None).cast(known.schema["_state"].dataType)), keys, values)

    upto = Window.partitionBy(*keys).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = merged.groupBy(*keys, "_span").agg(F.max("_state").alias("_last"))
    carried = spans.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_span").alias("_s"), F.max("_last").over(upto).alias("_carried"))
    same = F.col("_span").eqNullSafe(F.col("_s"))
    for i, k in enumerate(keys):
        same &= F.col(k).eqNullSafe(F.col(f"_k{i}"))
    return _answered(merged.join(carried.hint("merge"), same), keys, values)


def _answered(merged: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The events of ``merged`` with the state found in their own span or else carried into it."""
    known_key = F.col("_at").isNotNull()
    for k in keys:
        known_key &= F.col(k).isNotNull()
    found = F.when(known_key, F.coalesce("_here", "_carried"))
    return merged.where("_event is not null").select("_event.*", *[found[v].alias(v) for v in values])
