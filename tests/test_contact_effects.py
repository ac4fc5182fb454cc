"""Contact reports against rows worked out by hand."""

import datetime as dt

from cohortlab.plans.summaries import contact_dose_response, exposure_lag_summary


def test_dose_response_has_every_group(spark):
    rows = [(0, 1, 1), (0, 0, None), (1, 1, 2), (1, 1, 5), (1, 1, 0), (3, 0, None), (7, 1, 4)]
    rollup = spark.createDataFrame(rows, "kyc_contact_count bigint, converted int, send_count bigint")
    assert {tuple(r) for r in contact_dose_response(rollup).collect()} == {
        ("0", 2, 1, 0.5, 0.0, 0.0),
        ("1", 3, 3, 1.0, 2.5, 2.5),
        ("2", 0, 0, None, None, None),
        ("3+", 2, 1, 0.5, 3.0, 3.0),
    }


def test_exposure_lag_by_arm_and_band(spark):
    survey = dt.datetime(2024, 11, 1, 12)
    rows = [(1, 7, survey - dt.timedelta(days=d), survey) for d in (1, 2, 4, 8.5)]
    rows += [(1, None, survey - dt.timedelta(hours=6), survey), (0, 6, None, survey), (0, 5, None, survey), (0, 1, None, survey)]
    cohort = spark.createDataFrame(
        rows, "had_kyc_contact int, ces_score int, first_kyc_contact_ts timestamp_ntz, survey_ts timestamp_ntz"
    )
    assert {tuple(r) for r in exposure_lag_summary(cohort).collect()} == {
        (1, ">5", 4, 3.875, 1.0, 1.75, 3.0, 5.125, 8.5),
        (1, "<=5", 1, 0.25, 0.25, 0.25, 0.25, 0.25, 0.25),
        (0, ">5", 1, None, None, None, None, None, None),
        (0, "<=5", 2, None, None, None, None, None, None),
    }
