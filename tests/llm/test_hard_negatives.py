import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.llm.hard_negatives import MiningConfig, hard_negatives

SCHEMA = "vec_id bigint, embedding array<double>, label int"
ANCHOR = "vec_id % 5 = 0"


def every_pair(rows, config):
    """The same negatives by scoring each anchor with each row."""
    vectors = {i: [int(np.floor(config.scale * x)) for x in v] for i, v, _ in rows}
    labels, out = {i: label for i, _, label in rows}, set()
    for anchor in (i for i in vectors if i % 5 == 0):
        score = {i: sum(a * b for a, b in zip(vectors[anchor], v)) for i, v in vectors.items()}
        order = sorted((i for i in vectors if i != anchor), key=lambda i: (-score[i], i))
        for positive in [i for i in order if labels[i] == labels[anchor]][: config.positives]:
            top = score[positive]
            hard = [i for i in order if labels[i] != labels[anchor] and config.least_percent * top <= 100 * score[i] <= 100 * top]
            out |= {(anchor, positive, k + 1, i, top, score[i]) for k, i in enumerate(hard[: config.negatives])}
    return out


@pytest.mark.parametrize("size,spread,block_rows", [(300, 1.0, 8192), (300, 1.0, 40), (400, 0.02, 70)])
def test_against_every_pair(spark, size, spread, block_rows):
    """Small spreads give many equal scores."""
    rng = np.random.default_rng(size)
    base = rng.normal(size=(6, 8))
    rows = [(i, (base[i % 6] + spread * rng.normal(size=8)).round(2).tolist(), int(rng.integers(3))) for i in range(size)]
    config = MiningConfig(scale=4, block_rows=block_rows)
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.expr(ANCHOR), config)
    want = every_pair(rows, config)
    assert len(want) > 500 and sorted(tuple(r) for r in found.collect()) == sorted(want)


def test_odd_rows(spark):
    good = [(0, [1.0, 0.5], 1), (1, [0.9, 0.5], 1), (2, [0.9, 0.4], 2), (3, [0.8], 2), (5, [0.0, 0.0], 3), (10, [-1.0, 0.0], 1)]
    odd = [(4, None, 2), (6, [1.0, None], 2), (7, [float("nan"), 1.0], 2), (8, [float("inf"), 1.0], 2), (9, [1.0, 0.5], None)]
    odd += [(None, [1.0, 0.5], 2), (2, [0.9, 0.4], 2), (11, [1e300, 0.0], 2), (15, [], 2)]
    rows = spark.createDataFrame([(*r, 7) for r in good + odd], SCHEMA + ", score int")
    padded = [(i, (v + [0.0, 0.0])[:2], label) for i, v, label in good + [(15, [], 2)]]
    got = hard_negatives(rows, F.expr(ANCHOR)).collect()
    assert len(got) > 1 and {tuple(r) for r in got} == every_pair(padded, MiningConfig())
    assert hard_negatives(rows.limit(0), F.expr(ANCHOR)).count() == 0
    assert hard_negatives(rows, F.lit(False)).count() == 0
