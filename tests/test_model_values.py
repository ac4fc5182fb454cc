"""The study's models against plain NumPy fits on samples that DuckDB derives from the raw tables."""

from math import erfc, lgamma, sqrt

import duckdb
import numpy as np
import pytest

from cohortlab import jobs
from cohortlab.plans.report_sql import STUDY_CTES
from compare import TABLES

PLATFORM = "platform"


@pytest.fixture(scope="module")
def source(data_dir):
    return f"{data_dir}/sf0.1"


@pytest.fixture(scope="module")
def converters(source):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source}/{t}.parquet')")
    rows = con.execute(STUDY_CTES + " SELECT * FROM rollup WHERE converted = 1").df()
    rows["count"] = rows.send_count - 1
    rows["value"] = (rows.send_value - rows.first_amount).astype(float)
    return rows


def sample(rows, outcome, terms):
    """Outcome capped at its 95% quantile, design matrix and term names; rows with a missing entry are left out."""
    rows = rows[rows[outcome] >= 0] if outcome == "count" else rows[rows[outcome] > 0]
    y = rows[outcome].clip(upper=np.quantile(rows[outcome], 0.95))
    used = sorted({part for t in terms for part in t.split(":")})
    whole = rows[used].notna().all(axis=1)
    rows, y = rows[whole], y[whole]
    columns = {"Intercept": np.ones(len(rows))}
    for term in terms:
        if term == PLATFORM:
            columns |= {f"platform[T.{p}]": rows.platform == p for p in sorted(rows.platform.unique())[1:]}
        else:
            columns[term] = np.prod([rows[part].astype(float) for part in term.split(":")], axis=0)
    return y.to_numpy(dtype=float), np.column_stack([np.asarray(c, dtype=float) for c in columns.values()]), list(columns)


def count_fit(rows, terms):
    """Negative binomial: weighted least squares for the coefficients and a search for the dispersion, in turn.

    Standard errors come from second differences of the log-likelihood.
    """
    y, x, names = sample(rows, "count", terms)
    size = np.abs(x).max(axis=0)
    x, log_gamma = x / size, np.vectorize(lgamma)

    def likelihood(b, log_alpha):
        r, eta = np.exp(-log_alpha), x @ b
        return np.sum(log_gamma(y + r) - lgamma(r) - log_gamma(y + 1) + r * np.log(r / (r + np.exp(eta))) + y * (eta - np.log(r + np.exp(eta))))

    b, a = np.zeros(len(names)), 0.0
    b[0] = np.log(y.mean())
    for _ in range(30):
        for _ in range(30):
            mu = np.exp(x @ b)
            w = mu / (1 + np.exp(a) * mu)
            b = np.linalg.solve((x.T * w) @ x, (x.T * w) @ (x @ b + (y - mu) / mu))
        low, high = a - 2, a + 2
        while high - low > 1e-9:
            left, right = high - 0.618034 * (high - low), low + 0.618034 * (high - low)
            low, high = (low, right) if likelihood(b, left) > likelihood(b, right) else (left, high)
        if abs((low + high) / 2 - a) < 1e-8:
            break
        a = (low + high) / 2
    at, h, n = np.append(b, a), 1e-3, len(b) + 1
    unit = np.eye(n) * h
    value = lambda p: likelihood(p[:-1], p[-1])
    second = [[(value(at + u + v) - value(at + u - v) - value(at - u + v) + value(at - u - v)) / (4 * h * h) for v in unit] for u in unit]
    error = np.sqrt(np.diag(np.linalg.inv(-np.array(second))))[:-1]
    return {t: (c / s, e / s, erfc(abs(c / e) / sqrt(2))) for t, c, e, s in zip(names, b, error, size)}


def percent(effect):
    return 100 * np.expm1(effect)


def check(table, model, want):
    got = {r.term: (r.coef, r.std_err, r.p_value) for r in table if r.model == model}
    assert got.keys() == want.keys()
    for term, (coef, error, p) in want.items():
        assert got[term] == (pytest.approx(coef, rel=1e-4, abs=1e-6), pytest.approx(error, rel=1e-3), pytest.approx(p, rel=1e-2, abs=1e-8)), term


def test_count_effects(spark, source, converters):
    effects = jobs.followon_count_effects(spark, source).collect()
    check(effects, "followon_count", count_fit(converters, ["ces_score", PLATFORM, "had_kyc_contact"]))


def test_value_effects(spark, source, converters):
    y, x, names = sample(converters, "value", ["ces_score", PLATFORM, "had_kyc_contact"])
    b = np.linalg.lstsq(x, np.log(y), rcond=None)[0]
    for _ in range(200):
        mu = np.exp(x @ b)
        b = b + np.linalg.lstsq(x, (y - mu) / mu, rcond=None)[0]
    mu = np.exp(x @ b)
    spread = np.sum(((y - mu) / mu) ** 2) / (len(y) - len(b))
    error = np.sqrt(spread * np.diag(np.linalg.inv(x.T @ x)))
    want = {t: (c, e, erfc(abs(c / e) / sqrt(2))) for t, c, e in zip(names, b, error)}
    check(jobs.followon_value_effects(spark, source).collect(), "followon_value", want)


def test_moderation(spark, source, converters):
    score = count_fit(converters, ["ces_score", "had_kyc_contact", "ces_score:had_kyc_contact", PLATFORM])
    tenure = count_fit(converters, ["ces_score", PLATFORM, "had_kyc_contact", "is_existing_user", "had_kyc_contact:is_existing_user"])
    check(jobs.score_contact_interaction(spark, source).collect(), "score_x_contact", score)
    check(jobs.tenure_effects(spark, source).collect(), "B", tenure)
    got = {r.model: r for r in jobs.interaction_effects(spark, source).collect()}
    for model, fit, focal, product in (
        ("score_x_contact", score, "ces_score", "ces_score:had_kyc_contact"),
        ("B", tenure, "had_kyc_contact", "had_kyc_contact:is_existing_user"),
    ):
        plain, with_moderator = percent(fit[focal][0]), percent(fit[focal][0] + fit[product][0])
        assert (got[model].effect_at_0, got[model].effect_at_1) == pytest.approx((plain, with_moderator), rel=1e-3, abs=1e-4)
        assert got[model].interaction_p == pytest.approx(fit[product][2], rel=1e-2)
        stronger = "none" if fit[product][2] >= 0.05 else "1" if with_moderator > plain else "0"
        assert got[model].stronger == stronger


def test_adjusted_and_mediated_effect(spark, source, converters):
    base = count_fit(converters, ["ces_score", PLATFORM, "had_kyc_contact"])
    adjusted = count_fit(converters, ["ces_score", PLATFORM, "had_kyc_contact", "is_existing_user"])
    check(jobs.tenure_effects(spark, source).collect(), "baseline", base)
    check(jobs.tenure_effects(spark, source).collect(), "A", adjusted)
    contact = [fit["had_kyc_contact"] for fit in (base, adjusted)]
    want = [*(percent(c[0]) for c in contact), *(c[2] for c in contact), percent(adjusted["is_existing_user"][0])]
    assert tuple(jobs.adjusted_contact_effect(spark, source).first()) == pytest.approx(want, rel=1e-2)

    controls = [PLATFORM, "had_kyc_contact", "is_existing_user", "pre_verif_txn_count"]
    total, direct = (percent(count_fit(converters, t)["had_kyc_contact"][0]) for t in (controls, ["ces_score", *controls]))
    _, x, names = sample(converters, "count", ["ces_score", *controls])
    score, x = x[:, 1], np.delete(x, 1, axis=1)
    b, rss = np.linalg.lstsq(x, score, rcond=None)[:2]
    row = jobs.contact_mediation(spark, source).first()
    assert (row.total_pct, row.direct_pct, row.mediated_points) == pytest.approx((total, direct, total - direct), rel=1e-3)
    r2 = 1 - rss[0] / np.sum((score - score.mean()) ** 2)
    at = [n for n in names if n != "ces_score"].index("had_kyc_contact")
    assert (row.link_coef, row.link_r2) == pytest.approx((b[at], r2), rel=1e-6)
    table = {r.term: r for r in jobs.contact_score_ols(spark, source).collect()}
    error = np.sqrt(rss[0] / (len(x) - x.shape[1]) * np.diag(np.linalg.inv(x.T @ x)))[at]
    assert (table["had_kyc_contact"].coef, table["had_kyc_contact"].std_err) == pytest.approx((b[at], error), rel=1e-6)
