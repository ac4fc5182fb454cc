"""A profile with very many movements is spread over tasks, and joins don't pass growing tables through the driver."""

import datetime as dt
import re
from decimal import Decimal

import pytest

from cohortlab.config import StudyConfig
from cohortlab.plans import cohort as C
from cohortlab.plans import population, repeats
from cohortlab.plans.outcomes import profile_rollup, rolled_up
from cohortlab.sources.schemas import MONEY_MOVEMENTS, SUPPORT_CASES, VERIFICATION_ATTEMPTS

DAY = dt.datetime(2025, 1, 6, 12)
RESPONSES = "profile_id long, user_id long, ces_score int, ces_comment string, survey_ts timestamp_ntz, survey_date date, platform string"


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.fixture
def responses(spark):
    return spark.createDataFrame([(p, p, 5, None, DAY, DAY.date(), "WEB") for p in (1, 2, 3)], RESPONSES)


@pytest.fixture
def exposure(spark, responses):
    attempts = spark.createDataFrame([(p, p, DAY, None, None) for p in (1, 2, 3)], VERIFICATION_ATTEMPTS)
    return C.anchored_exposure(responses, attempts, spark.createDataFrame([], SUPPORT_CASES), StudyConfig())


@pytest.fixture
def movements(spark):
    """Profile 1 moves money every hour around its survey, profile 2 once without an amount or transfer id."""
    rows = [(h, 1, h // 2, DAY + dt.timedelta(hours=h), Decimal(h + 100), True, "standard", DAY) for h in range(-50, 50)]
    return spark.createDataFrame([*rows, (99, 2, None, DAY, None, True, "standard", DAY)], MONEY_MOVEMENTS)


def test_exposure_joins_are_not_broadcast(exposure, capsys):
    assert exposure.count() == 3
    assert "Broadcast" not in plan(exposure, capsys)


@pytest.mark.parametrize("step", [C.prior_activity, C.post_survey_transfers])
def test_movements_of_one_profile_meet_it_in_slices(exposure, movements, step, capsys):
    found = step(exposure, movements, StudyConfig())
    assert re.search(r"hashpartitioning\(profile_id#\d+L, _slice#\d+", plan(found, capsys))
    known = step(exposure, movements, StudyConfig(), 3)
    assert sorted(found.collect(), key=str) == sorted(known.collect(), key=str)


def test_transfers_summed_up_before_the_join_give_the_rollup(exposure, movements):
    cfg = StudyConfig()
    tables = exposure, C.prior_activity(exposure, movements, cfg), C.post_survey_transfers(exposure, movements, cfg)
    found, want = rolled_up(*tables), profile_rollup(C.cohort_extract(*tables))
    assert found.dtypes == want.dtypes
    assert sorted(found.collect()) == sorted(want.collect())
    assert {r.profile_id: (r.converted, r.send_count) for r in found.collect()} == {1: (1, 31), 2: (1, 0), 3: (0, 0)}


def test_comparison_sums_up_transfers_before_the_join(spark, responses, movements, capsys):
    contacts = spark.createDataFrame([(1,)], "profile_id long")
    found = population.population_comparison(responses, contacts, contacts, movements.where("created_ts >= '2025-01-06'"), StudyConfig())
    assert re.search(r"hashpartitioning\(profile_id#\d+L, transfer_id#\d+L", plan(found, capsys))
    assert {r.has_kyc_contact: (r.profiles, r.trans_per_profile) for r in found.collect()} == {"has kyc contact": (1, 31.0), "no kyc contact": (2, 0.0)}


def test_tables_of_all_profiles_are_not_broadcast(exposure, movements, capsys):
    cfg = StudyConfig()
    tables = exposure, C.prior_activity(exposure, movements, cfg), C.post_survey_transfers(exposure, movements, cfg)
    ordinals = repeats.transfer_ordinals(C.cohort_extract(*tables))
    for found, rows in ((population.existing_user_share(exposure, movements), 2), (ordinals, 32), (rolled_up(*tables), 3)):
        assert len(found.collect()) == rows
        assert "Broadcast" not in plan(found, capsys)
