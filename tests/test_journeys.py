"""Routes and weekly transfers of a few profiles, worked out by hand."""

import datetime as dt

from cohortlab.config import StudyConfig
from cohortlab.plans import journeys

START = dt.datetime(2025, 1, 6)


def at(days: float) -> dt.datetime:
    return START + dt.timedelta(days=days)


def movements(spark, rows):
    full = [(p, t, when, True, kind) for p, t, when, kind in rows]
    return spark.createDataFrame(full, "profile_id long, transfer_id long, created_ts timestamp_ntz, is_successful boolean, aggregation_type string")


def test_routes(spark):
    attempts = [(1, at(0)), (1, at(1)), (1, at(1)), (1, at(3)), (2, at(0)), (2, None), (None, at(0)), (3, at(5)), (4, at(0))]
    chats = [(i, p, when, "chat", "BUSINESS", "kyc", None, None) for i, (p, when) in enumerate([("1", at(2)), ("01", at(2.5)), ("2", at(9)), ("4", at(-1))])]
    sent = [(1, 7, at(4), "standard"), (1, 8, at(5), "standard"), (2, 9, at(1), "duplicate_leg"), (3, 1, at(4), "standard"), (4, 2, at(0), "standard")]
    routes = journeys.profile_routes(
        spark.createDataFrame(attempts, "profile_id long, created_ts timestamp_ntz"),
        spark.createDataFrame([(2, at(9)), (5, at(1))], "profile_id long, survey_ts timestamp_ntz"),
        spark.createDataFrame(
            chats,
            "case_id long, profile_id string, created_ts timestamp_ntz, first_contact_channel string, profile_type string, tier_one string, "
            "tier_three string, contains_virtual_agent boolean",
        ),
        movements(spark, sent),
        StudyConfig(),
    )
    assert {r.profile_id: (r.path, r.days) for r in routes.collect()} == {1: ("VCVT", 4.0), 2: ("VSC", None), 3: ("V", None), 4: ("VT", 0.0)}
    paths = {r.path: (r.profiles, r.transferred, r.median_days) for r in journeys.onboarding_paths(routes).collect()}
    assert paths == {"VCVT": (1, 1, 4.0), "VSC": (1, 0, None), "V": (1, 0, None), "VT": (1, 1, 0.0)}


def test_a_profile_counts_only_in_weeks_the_movements_cover(spark):
    exposure = spark.createDataFrame([(1, 1, at(0)), (2, 1, at(3))], "profile_id long, had_kyc_contact int, verification_start_ts timestamp_ntz")
    # Movements cover days -7 to 14. The second leg of transfer 5 and the movement without an id add no transfer.
    rows = [(9, 1, at(-7), "fee"), (9, 2, at(14), None), (1, 5, at(6.9), "fee"), (1, 5, at(7), "fee"), (1, 6, at(7), "fee"), (2, None, at(2), "fee")]
    found = journeys.transfer_event_study(exposure, movements(spark, rows), StudyConfig())
    got = {(r.is_existing_user, r.week): (r.observed, r.active, r.transfers, r.transfers_per_profile) for r in found.collect()}
    assert got == {(0, -1): (1, 0, 0, 0.0), (0, 0): (1, 1, 1, 1.0), (0, 1): (1, 1, 1, 1.0), (1, -1): (1, 0, 0, 0.0), (1, 0): (1, 0, 0, 0.0)}
