"""Distributed ranking and first-per-key agree with brute force and ignore partitioning."""

import datetime as dt
import hashlib
import random

from pyspark.sql import functions as F

from cohortlab.operators.ranking import first_per_key, md5_order_key, smallest_by_hash


def _brute_sample(ids, seed, n):
    return sorted(sorted(ids, key=lambda i: (hashlib.md5(f"{seed}:{i}".encode()).hexdigest(), i))[:n])


def test_smallest_by_hash_matches_sort(spark):
    ids = list(range(1, 3001))
    df = spark.createDataFrame([(i,) for i in ids], "profile_id long").withColumn("_h", md5_order_key(42, F.col("profile_id")))
    for n in (0, 1, 7, 1500, 2999, 3000, 5000):
        got = sorted(r[0] for r in smallest_by_hash(df, "_h", "profile_id", n).select("profile_id").collect())
        assert got == _brute_sample(ids, 42, n), n


def test_smallest_by_hash_independent_of_partitioning(spark):
    df = spark.createDataFrame([(i,) for i in range(500)], "profile_id long").withColumn("_h", md5_order_key(7, F.col("profile_id")))
    a = sorted(r[0] for r in smallest_by_hash(df.repartition(1), "_h", "profile_id", 100).collect())
    b = sorted(r[0] for r in smallest_by_hash(df.repartition(13), "_h", "profile_id", 100).collect())
    assert a == b


def test_smallest_by_hash_per_group(spark):
    rows = [(s, i) for s in (1, 2, 3) for i in range(200)]
    df = spark.createDataFrame(rows, "seed int, profile_id long").withColumn("_h", md5_order_key(F.col("seed"), F.col("profile_id")))
    out = smallest_by_hash(df, "_h", "profile_id", 50, groups=["seed"]).collect()
    for s in (1, 2, 3):
        got = sorted(r["profile_id"] for r in out if r["seed"] == s)
        assert got == _brute_sample(range(200), s, 50)


def test_smallest_by_hash_never_broadcasts_a_pool_repeated_per_group(spark, capsys):
    pool = spark.range(200).withColumn("seed", F.explode(F.array(F.lit(1), F.lit(2))))
    drawn = smallest_by_hash(pool.withColumn("_h", md5_order_key(F.col("seed"), F.col("id"))), "_h", "id", 50, groups=["seed"])
    assert sorted(r["id"] for r in drawn.collect() if r["seed"] == 2) == _brute_sample(range(200), 2, 50)
    drawn.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_first_per_key_breaks_ties_and_puts_nulls_last(spark):
    rows = [(1, 5, 2, "b"), (1, 5, 1, "a"), (1, None, 0, "z"), (2, None, 3, "n"), (3, 1, 9, "x"), (3, 1, 9, "x")]
    df = spark.createDataFrame(rows, "k int, t int, id int, v string")
    got = {r["k"]: r["v"] for r in first_per_key(df, ["k"], ["t", "id"], ["v"]).collect()}
    assert got == {1: "a", 2: "n", 3: "x"}


def test_first_per_key_combines_in_a_hash_table(spark):
    """Made-up times before and after 1970, missing ones, ties, negative numbers and missing values."""
    rng = random.Random(1)
    at = [None, dt.datetime(1969, 5, 1), dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1, 0, 0, 0, 1)]
    rows = {(rng.randrange(80), rng.choice(at), rng.choice([None, -5, 0, 7, 2**62])) for _ in range(900)}
    rows = [(*r, None if i % 5 == 0 else i) for i, r in enumerate(sorted(rows, key=str))]
    df = spark.createDataFrame(rows * 2, "k int, t timestamp_ntz, id bigint, v int")
    first = first_per_key(df, ["k"], ["t", "id"], ["v", "t"])
    want = {}
    for k, t, i, v in rows:
        key = (t is None, t or at[1], i is None, i or 0)
        want[k] = min(want.get(k, (key, v, t)), (key, v, t), key=lambda r: r[0])
    assert {r.k: (r.v, r.t) for r in first.collect()} == {k: w[1:] for k, w in want.items()}
    plan = first._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Sort" not in plan
