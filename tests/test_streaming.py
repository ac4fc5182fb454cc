"""Streaming jobs, stopped and started again, reach the tables that the batch jobs give."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortlab import jobs
from cohortlab.session import new_run_dir
from cohortlab.sources.tables import scan_table
from cohortlab.streaming import jobs as S
from cohortlab.streaming.tables import KeyedTable


def test_keyed_table_writes_changes_only(spark):
    """Random upserts with null keys, each run twice as after a failure; every third change is followed by a full version."""
    rng = random.Random(4)
    schema = spark.createDataFrame([], "a int, b string, n int").schema
    table, want = KeyedTable(new_run_dir(spark), schema, ["a", "b"], merge_after=3), {}
    assert table.read(spark).count() == 0
    for batch in range(9):
        changed = {(rng.choice([None, 1, 2, 3]), rng.choice([None, "x", "y"])): rng.randrange(100) for _ in range(3)}
        want |= changed
        rows = spark.createDataFrame([(*k, n) for k, n in changed.items()], schema)
        for _ in range(2):
            table.upsert(rows, batch)
        assert {(r.a, r.b): r.n for r in table.read(spark).collect()} == want
        assert table.read(spark).count() == len(want)
        full = batch % 4 == 3
        folder = os.path.join(table.path, f"{'v' if full else 'd'}={batch}")
        assert spark.read.parquet(folder).count() == (len(want) if full else len(changed))
    assert table.versions(spark) == list(range(9))


def outcomes(spark, paths, source):
    cohort = jobs.balanced_cohort(spark, source)
    S.maintain_outcomes(spark, cohort, paths, landed=paths.landing)
    return S.current_outcomes(spark, paths.output, cohort)


def totals(spark, paths, source):
    S.maintain_movement_totals(spark, paths)
    return S.current_movement_totals(spark, paths.output)


def responses(spark, paths, source):
    S.maintain_responses(spark, paths)
    return S.current_responses(spark, paths.output)


@pytest.mark.parametrize(
    ("table", "time", "run", "batch"),
    [
        ("money_movements", "loaded_ts", totals, jobs.transfer_totals_since_cutoff),
        ("money_movements", "loaded_ts", outcomes, jobs.profile_rollup),
        ("feedback_messages", "ingested_ts", responses, jobs.survey_responses),
    ],
)
def test_rows_that_land_latest_first(spark, data_dir, table, time, run, batch):
    source, root = os.path.join(data_dir, "odd"), new_run_dir(spark)
    paths = S.StreamPaths(landing=f"{root}/landing", checkpoint=f"{root}/checkpoint", output=f"{root}/out")
    rows = scan_table(spark, source, table)
    middle = rows.select(F.median(F.unix_micros(F.col(time).cast("timestamp")))).first()[0]
    late = F.unix_micros(F.col(time).cast("timestamp")) >= middle
    for part in (late, ~late):
        rows.where(part).coalesce(1).write.mode("append").parquet(paths.landing)
        found = run(spark, paths, source)
    want = batch(spark, source)
    assert sorted(found.columns) == sorted(want.columns)
    assert Counter(found.select(*want.columns).collect()) == Counter(want.collect())
