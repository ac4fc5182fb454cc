"""Weighted effects against a plain NumPy fit over everyone who answered."""

import duckdb
import numpy as np
import pytest

from cohortlab import jobs
from cohortlab.operators.glm import FitError
from cohortlab.plans.report_sql import STUDY_CTES
from compare import TABLES

PEOPLE_SQL = STUDY_CTES + """
SELECT a.profile_id, a.platform, a.had_kyc_contact,
       (SELECT count(*) FROM valid m WHERE m.profile_id = a.profile_id AND m.created_ts < a.verification_start_ts) AS prior,
       (SELECT count(*) FROM valid m WHERE m.profile_id = a.profile_id AND m.created_ts::DATE >= a.survey_date) AS rows_later,
       (SELECT count(DISTINCT transfer_id) FROM valid m WHERE m.profile_id = a.profile_id AND m.created_ts::DATE >= a.survey_date) AS sends
FROM anchored a
WHERE platform IN (SELECT platform FROM anchored GROUP BY platform HAVING count(DISTINCT had_kyc_contact) = 2)"""


def expected(source):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source}/{t}.parquet')")
    people = con.execute(PEOPLE_SQL).df()
    levels = sorted(people.platform.unique())[1:]
    columns = {"is_existing_user": people.prior > 0, "pre_verif_txn_count": people.prior}
    columns |= {f"platform[T.{p}]": people.platform == p for p in levels}
    x = np.column_stack([np.ones(len(people)), *columns.values()]).astype(float)
    size, y, b = np.abs(x).max(axis=0), people.had_kyc_contact.to_numpy(), np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-x / size @ b))
        b += np.linalg.solve((x / size).T * (p * (1 - p)) @ (x / size), (x / size).T @ (y - p))
    p = 1 / (1 + np.exp(-x / size @ b))
    w = (p / (1 - p))[y == 0]
    out = {}
    for name, v in {"converted": people.rows_later > 0, "send_count": people.sends, **columns}.items():
        v = v.to_numpy().astype(float)
        out[name] = (sum(y), sum(1 - y), v[y == 1].mean(), v[y == 0].mean(), w @ v[y == 0] / sum(w), v[y == 1].mean() - w @ v[y == 0] / sum(w))
    return out


def test_weighted_effect_matches_numpy(spark, data_dir):
    want = expected(f"{data_dir}/sf0.1")
    got = {r.measure: tuple(r)[1:] for r in jobs.propensity_weighted_effect(spark, f"{data_dir}/sf0.1").collect()}
    assert got.keys() == want.keys()
    for name in want:
        assert got[name] == pytest.approx(want[name], rel=1e-6, abs=1e-7), name
    covariates = [r for name, r in got.items() if name not in ("converted", "send_count")]
    assert all(abs(effect) < 0.01 * max(1, abs(contacted)) for *_, contacted, _, _, effect in covariates)


def test_no_respondents_is_an_error(spark, data_dir):
    from cohortlab import StudyConfig
    from cohortlab.plans.study import Study

    nobody = Study(spark, f"{data_dir}/sf0.001", StudyConfig(survey_pattern="no such survey"))
    with pytest.raises(FitError, match="no rows"):
        nobody.propensity_weighted_effect()
