import bisect
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cohortlab.operators.asof import latest_state
from cohortlab.operators.survival import product_limit

START = dt.datetime(2025, 1, 1)


@pytest.mark.parametrize("span", ["day", "month"])
def test_latest_state_with_a_heavy_key(spark, span):
    """One key holds a third of the rows; times repeat within and across both sides."""
    rng = random.Random(8)

    def rows(n, at):
        keys = [1 if i % 3 == 0 else rng.randrange(2, 40) for i in range(n)]
        return [(k if i % 50 else None, START + dt.timedelta(hours=rng.randrange(2000)) if i % 41 else None, i) for i, k in enumerate(keys)]

    states, events = rows(3000, "started"), rows(4000, "asked")
    found = latest_state(
        spark.createDataFrame(events, "k int, asked timestamp_ntz, event int"),
        spark.createDataFrame(states, "k int, started timestamp_ntz, state int"),
        ["k"], "asked", "started", ["started", "state"], F.date_trunc(span, "_at"),
    )
    known = {}
    for k, at, state in states:
        if k is not None and at is not None:
            known.setdefault(k, []).append((at, state))
    for own in known.values():
        own.sort()
    got = {r.event: (r.started, r.state) for r in found.collect()}
    assert len(got) == len(events)
    for k, at, event in events:
        own = known.get(k, []) if at is not None else []
        i = bisect.bisect_right(own, (at, float("inf"))) if own else 0
        assert got[event] == (own[i - 1] if i else (None, None))


def test_latest_state_without_rows(spark):
    states = spark.createDataFrame([], "k int, at int, state string")
    events = spark.createDataFrame([(1, 5)], "k int, asked int")
    found = latest_state(events, states.withColumnRenamed("at", "since"), ["k"], "asked", "since", ["state"], F.lit(0))
    assert [tuple(r) for r in found.collect()] == [(1, 5, None)]
    with pytest.raises(ValueError):
        latest_state(events, states.withColumnRenamed("at", "asked"), ["k"], "asked", "asked", ["asked"], F.lit(0))


def test_product_limit_by_hand(spark):
    """Group a: events on days 0, 2, 2 and 5, others unobserved after days 1, 2 and 9. Group b never has one."""
    rows = [("a", 0, 1), ("a", 1, 0), ("a", 2, 1), ("a", 2, 1), ("a", 2, 0), ("a", 5, 1), ("a", 9, 0), ("a", None, 0), ("b", 3, 0), ("c", 4, 1)]
    found = product_limit(spark.createDataFrame(rows, "arm string, day int, sent int"), ["arm"], "day", F.col("sent") == 1)
    got = {(r.arm, r.day): (r.at_risk, r.events, pytest.approx(r.share)) for r in found.collect()}
    assert got == {
        ("a", 0): (7, 1, 1 - 6 / 7),
        ("a", 2): (5, 2, 1 - 6 / 7 * 3 / 5),
        ("a", 5): (2, 1, 1 - 6 / 7 * 3 / 5 / 2),
        ("c", 4): (1, 1, 1.0),
    }
