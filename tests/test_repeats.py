"""Transfer numbering against a brute-force sort, with a heavy profile, same-day ties and nulls."""

import datetime as dt
from collections import Counter

import numpy as np

from cohortlab.plans.repeats import transfer_ordinals


def test_transfer_ordinals_match_sorting(spark):
    rng = np.random.default_rng(17)
    day0 = dt.date(2024, 10, 1)
    rows = []
    # Profile 1 holds most rows, spread over few days, so many rows share a day.
    for profile, k in ((1, 300), (2, 12), (3, 1)):
        for _ in range(k):
            transfer = None if rng.random() < 0.1 else int(rng.integers(1, 10_000))
            day = None if rng.random() < 0.05 else day0 + dt.timedelta(days=int(rng.integers(0, 6)))
            rows.append((profile, transfer, day))
    df = spark.createDataFrame(rows, "profile_id bigint, transfer_id bigint, transaction_date date")

    expected = []
    for profile in {r[0] for r in rows}:
        dated = sorted(
            (r for r in rows if r[0] == profile and r[2] is not None),
            key=lambda r: (r[2], r[1] is None, r[1] or 0),
        )
        expected += [(p, t, d, i) for i, (p, t, d) in enumerate(dated, start=1)]
    got = [tuple(r) for r in transfer_ordinals(df).collect()]
    # Rows that tie on every ordering column (same day, null transfer) may swap numbers, so the
    # comparison is of multisets with those rows' numbers pooled.
    def pooled(rs):
        exact = Counter(r for r in rs if r[1] is not None)
        tied = Counter((r[0], r[2]) for r in rs if r[1] is None)
        numbers = Counter((r[0], r[2], r[3]) for r in rs if r[1] is None)
        return exact, tied, numbers

    assert pooled(got) == pooled(expected)
