"""Known answers for the rank, contingency, quantile, bootstrap and model operators."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.operators import glm
from cohortlab.operators.inference import bootstrap_median_ci, box_stats, chi_square_2x2, mann_whitney, total_below
from cohortlab.functions.distributions import mann_whitney_exact_sf


def test_mann_whitney_with_ties(spark):
    rows = [(1, v) for v in (1, 2, 2, 3)] + [(0, v) for v in (2, 3, 4, 4)]
    df = spark.createDataFrame(rows, "g int, v int")
    t = mann_whitney(df, "v", F.col("g") == 1)
    assert (t.n1, t.n2) == (4, 4)
    assert t.u == pytest.approx(2.5)
    assert t.p == pytest.approx(0.1342, abs=1e-4)


def test_mann_whitney_u_sums_to_pairs(spark):
    rng = np.random.default_rng(3)
    rows = [(int(g), float(v)) for g, v in zip(rng.integers(0, 2, 300), rng.integers(0, 40, 300))]
    df = spark.createDataFrame(rows, "g int, v double")
    u1 = mann_whitney(df, "v", F.col("g") == 1)
    u2 = mann_whitney(df, "v", F.col("g") == 0)
    assert u1.u + u2.u == pytest.approx(u1.n1 * u1.n2)
    brute = sum(1.0 if a > b else 0.5 if a == b else 0.0 for ga, a in rows if ga == 1 for gb, b in rows if gb == 0)
    assert u1.u == pytest.approx(brute)
    assert u1.p == pytest.approx(u2.p)


@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_total_below_matches_brute_force(spark, buckets):
    rng = np.random.default_rng(11)
    values = sorted({float(v) for v in rng.integers(-50, 50, 120)} | {0.5, -0.5})
    rows = [(v, float(rng.integers(0, 5))) for v in values]
    df = spark.createDataFrame(rows, "v double, b double")
    got = {r["v"]: r["below"] for r in total_below(df, "v", "b", "below", buckets).collect()}
    assert len(got) == len(rows)
    for v, _ in rows:
        assert got[v] == pytest.approx(sum(b for u, b in rows if u < v))


def test_mann_whitney_exact_small_sample(spark):
    rows = [(1, v) for v in (1.0, 4.0, 9.0)] + [(0, v) for v in (2.0, 3.0, 5.0, 6.0, 7.0)]
    t = mann_whitney(spark.createDataFrame(rows, "g int, v double"), "v", F.col("g") == 1)
    assert t.u == 7.0
    assert t.p == pytest.approx(min(1.0, 2 * mann_whitney_exact_sf(8.0, 3, 5)))


def test_mann_whitney_empty_sample(spark):
    t = mann_whitney(spark.createDataFrame([(1, 1.0)], "g int, v double"), "v", F.col("g") == 1)
    assert t.u is None and t.p is None


def test_chi_square_yates(spark):
    rows = [(0, 0)] * 10 + [(0, 1)] * 20 + [(1, 0)] * 5 + [(1, 1)] * 25
    c = chi_square_2x2(spark.createDataFrame(rows, "a int, b int"), "a", "b")
    assert c.statistic == pytest.approx(1.4222, abs=1e-4)
    assert c.p == pytest.approx(0.2330, abs=1e-4)
    assert c.dof == 1


def test_chi_square_missing_level(spark):
    c = chi_square_2x2(spark.createDataFrame([(0, 1), (1, 1)], "a int, b int"), "a", "b")
    assert (c.statistic, c.dof, c.p) == (0.0, 0, 1.0)


def test_quantile_cap_matches_linear_interpolation(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (10.0,), (None,)], "x double")
    cap = df.agg(F.percentile("x", 0.95)).first()[0]
    assert cap == pytest.approx(8.8)


def test_box_stats(spark):
    df = spark.createDataFrame([(0, float(v)) for v in (1, 2, 3, 4, 10)], "g int, v double")
    r = box_stats(df, ["g"], "v").first()
    assert (r["q1"], r["median"], r["q3"]) == (2.0, 3.0, 4.0)
    assert (r["lower_whisker"], r["upper_whisker"]) == (1.0, 4.0)


def _exact_median_quantiles(values, q_lo, q_hi):
    """Quantiles of the resample median by brute-force enumeration of all n^n resamples (tiny n)."""
    import itertools

    meds = [float(np.median(s)) for s in itertools.product(values, repeat=len(values))]
    return np.quantile(meds, q_lo), np.quantile(meds, q_hi)


def test_bootstrap_interval_within_exact_band(spark):
    values = [1.0, 2.0, 4.0, 7.0, 11.0, 16.0]
    rows = [(1, v) for v in values] + [(2, 5.0)]
    out = {r["g"]: r for r in bootstrap_median_ci(spark.createDataFrame(rows, "g int, v double"), ["g"], "v").collect()}
    lo1, hi1 = _exact_median_quantiles(values, 0.01, 0.04)
    lo2, hi2 = _exact_median_quantiles(values, 0.96, 0.99)
    assert out[1]["n"] == 6 and out[1]["median"] == 5.5
    assert lo1 - 1e-9 <= out[1]["lo"] <= hi1 + 1e-9
    assert lo2 - 1e-9 <= out[1]["hi"] <= hi2 + 1e-9
    assert (out[2]["median"], out[2]["lo"], out[2]["hi"]) == (5.0, 5.0, 5.0)


def _design(spark, rows):
    return spark.createDataFrame([tuple(float(v) for v in r) for r in rows], "y double, Intercept double, x double")


def test_count_models_closed_form(spark):
    rows = [(y, 1.0, 0.0) for y in (1, 1, 10)] + [(y, 1.0, 1.0) for y in (2, 2, 20)]
    d = _design(spark, rows)
    for family in ("negbin", "poisson", "gamma"):
        f = glm.fit(d, "y", ["Intercept", "x"], family)
        assert f.coef[0] == pytest.approx(math.log(4), abs=1e-6), family
        assert f.coef[1] == pytest.approx(math.log(2), abs=1e-6), family


def test_count_model_falls_back_when_underdispersed(spark):
    rows = [(y, 1.0, 0.0) for y in (2, 2, 3, 3)] + [(y, 1.0, 1.0) for y in (4, 5, 5, 6)]
    f = glm.fit(_design(spark, rows), "y", ["Intercept", "x"], "count")
    assert f.family == "Poisson (robust SE)"
    assert f.coef[1] == pytest.approx(math.log(2), abs=1e-6)


def test_logit_closed_form(spark):
    rows = [(0.0, 1.0, 0.0)] * 10 + [(1.0, 1.0, 0.0)] * 20 + [(0.0, 1.0, 1.0)] * 5 + [(1.0, 1.0, 1.0)] * 25
    f = glm.fit(_design(spark, rows), "y", ["Intercept", "x"], "logit")
    assert f.coef[0] == pytest.approx(math.log(2), abs=1e-6)
    assert f.coef[1] == pytest.approx(math.log(2.5), abs=1e-6)


def test_logit_perfect_separation_fails(spark):
    rows = [(0.0, 1.0, 0.0)] * 5 + [(1.0, 1.0, 1.0)] * 5
    with pytest.raises(glm.FitError, match="separation"):
        glm.fit(_design(spark, rows), "y", ["Intercept", "x"], "logit")


def test_constant_column_fails(spark):
    rows = [(float(i % 2), 1.0, 3.0) for i in range(10)]
    with pytest.raises(glm.FitError, match="constant"):
        glm.fit(_design(spark, rows), "y", ["Intercept", "x"], "logit")


def test_ols_matches_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=200)
    y = 2.0 + 0.5 * x + rng.normal(size=200)
    f = glm.fit(_design(spark, [(float(a), 1.0, float(b)) for a, b in zip(y, x)]), "y", ["Intercept", "x"], "ols")
    X = np.column_stack([np.ones(200), x])
    b, *_ = np.linalg.lstsq(X, y, rcond=None)
    assert np.allclose(f.coef, b)
    resid = y - X @ b
    assert f.extra["r2"] == pytest.approx(1 - resid @ resid / ((y - y.mean()) @ (y - y.mean())))


def test_distributed_path_matches_local(spark):
    rng = np.random.default_rng(7)
    x = rng.integers(0, 5, 400).astype(float)
    y = rng.negative_binomial(2, 2 / (2 + np.exp(0.3 + 0.2 * x))).astype(float)
    d = _design(spark, [(float(a), 1.0, float(b)) for a, b in zip(y, x)])
    local = glm.fit(d, "y", ["Intercept", "x"], "negbin")
    dist = glm.fit(d, "y", ["Intercept", "x"], "negbin", local_rows=1)
    assert np.allclose(local.coef, dist.coef, atol=1e-7)
    assert local.alpha == pytest.approx(dist.alpha, rel=1e-6)
    assert np.allclose(local.std_err, dist.std_err, rtol=1e-6)


def test_auc_from_rank_statistic(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "y int, p double")
    t = mann_whitney(df, "p", F.col("y") == 1)
    assert t.u / (t.n1 * t.n2) == pytest.approx(0.875)


@pytest.mark.parametrize("ranges,direct", [(2, 0), (5, 0), (256, 0), (256, 100_000)])
def test_group_quantiles_match_percentile(spark, ranges, direct):
    from cohortlab.operators.quantiles import group_quantiles

    rng = np.random.default_rng(5)
    rows = []
    for g in ("a", "b", None):
        for _ in range(int(rng.integers(1, 60))):
            rows.append((g, float(rng.integers(0, 25)) / 4 if rng.random() > 0.1 else None))
    rows.append(("c", 7.5))  # a group of one value
    rows.append(("d", None))  # a group with no value is absent
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in group_quantiles(df, ["g"], "v", {"median": 0.5, "p95": 0.95, "p0": 0.0}, ranges, direct).collect()}
    want = {
        r["g"]: r
        for r in df.groupBy("g")
        .agg(F.count("v").alias("n"), F.percentile("v", 0.5).alias("median"), F.percentile("v", 0.95).alias("p95"), F.min("v").alias("p0"))
        .filter(F.col("n") > 0)
        .collect()
    }
    assert set(got) == set(want)
    for g, w in want.items():
        assert got[g]["n"] == w["n"]
        for c in ("median", "p95", "p0"):
            assert got[g][c] == pytest.approx(w[c], rel=1e-12, abs=1e-12)


def test_group_quantiles_without_keys(spark):
    from cohortlab.operators.quantiles import group_quantiles

    values = [float(x) for x in np.random.default_rng(9).normal(size=500)]
    df = spark.createDataFrame([(x,) for x in values], "v double")
    row = group_quantiles(df, [], "v", {"q": 0.95}, 8, direct_distinct=0).collect()[0]
    assert row["n"] == 500
    assert row["q"] == pytest.approx(float(np.quantile(values, 0.95)), rel=1e-12)


def test_count_family_does_not_depend_on_the_number_of_outcomes(spark, monkeypatch):
    rng = np.random.default_rng(8)
    x = rng.integers(0, 2, 400)
    y = rng.negative_binomial(2, 2 / (2 + np.exp(1 + 0.5 * x)))
    d = _design(spark, [(float(a), 1.0, float(b)) for a, b in zip(y, x)])
    local = glm.fit(d, "y", ["Intercept", "x"], "count")
    monkeypatch.setattr(glm, "MAX_OUTCOME_VALUES", 3)
    many = glm.fit(d, "y", ["Intercept", "x"], "count", local_rows=1)
    assert many.family == local.family == "NegBin"
    assert many.coef == pytest.approx(local.coef, rel=1e-6) and many.alpha == pytest.approx(local.alpha, rel=1e-6)


@pytest.mark.parametrize("family", ["negbin", "poisson", "gamma", "logit", "ols"])
@pytest.mark.parametrize("local_rows", [200_000, 1])
def test_columns_of_any_scale(spark, family, local_rows):
    """A column that holds 1e9 once, and one far from 0, give the same effects as in small units."""
    rng = np.random.default_rng(4)
    x, z = rng.integers(0, 6, 300).astype(float), rng.normal(size=300)
    x[0] = 1e9 / 1e8
    mean = np.exp(0.4 + 0.1 * x + 0.2 * z)
    y = {"logit": rng.random(300) < mean / (1 + mean), "gamma": rng.gamma(2, mean / 2), "ols": mean + z}.get(family)
    y = (rng.negative_binomial(2, 2 / (2 + mean)) if y is None else y).astype(float)
    terms = ["Intercept", "x", "z"]

    def fitted(*columns):
        rows = [tuple(float(v) for v in r) for r in zip(y, np.ones(300), *columns, strict=True)]
        return glm.fit(spark.createDataFrame(rows, "y double, Intercept double, x double, z double"), "y", terms, family, local_rows)

    small, large = fitted(x, z), fitted(x * 1e8, z + 1e6)
    assert large.coef[1:] * [1e8, 1] == pytest.approx(small.coef[1:], rel=1e-5)
    assert large.std_err[1:] * [1e8, 1] == pytest.approx(small.std_err[1:], rel=1e-5)
    assert large.p_values[1:] == pytest.approx(small.p_values[1:], rel=1e-4)
    assert large.loglik == pytest.approx(small.loglik) if large.loglik else family == "ols"


def test_rare_group_without_one_outcome_is_separation(spark):
    rows = [(float(i % 2), 1.0, 0.0) for i in range(2000)] + [(1.0, 1.0, 1.0)] * 3
    with pytest.raises(glm.FitError, match="separation"):
        glm.fit(_design(spark, rows), "y", ["Intercept", "x"], "logit")


def _resample_median_quantile(values, prob):
    """Quantile of the median of resamples of an odd number of distinct values, from the binomial law."""
    n, m = len(values), (len(values) + 1) // 2
    for r, value in enumerate(sorted(values), 1):
        terms = [math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(r / n) + (n - k) * math.log1p(-r / n) for k in range(m, n)] if r < n else []
        if r == n or sum(map(math.exp, terms)) + (r / n) ** n >= prob:
            return value


@pytest.mark.parametrize("direct", [100_000, 0])
def test_bootstrap_of_continuous_values(spark, direct):
    """Cells of continuous values, ordered whole or spread over value ranges, give the same bounds."""
    rng = np.random.default_rng(6)
    cells = {"a": rng.lognormal(size=501).tolist(), None: rng.lognormal(3, 2, size=301).tolist(), "b": [4.5], "c": [1.0, 3.0]}
    rows = spark.createDataFrame([(g, v) for g, values in cells.items() for v in [*values, None]], "g string, v double")
    got = {r.g: r for r in bootstrap_median_ci(rows, ["g"], "v", direct_distinct=direct).collect()}
    for g, values in cells.items():
        assert got[g]["n"] == len(values) and got[g]["median"] == pytest.approx(np.median(values), rel=1e-12)
    for g in ("a", None):
        low, high = ([_resample_median_quantile(cells[g], p) for p in band] for band in ((0.01, 0.04), (0.96, 0.99)))
        assert low[0] <= got[g]["lo"] <= low[1] and high[0] <= got[g]["hi"] <= high[1]
    assert (got["b"]["lo"], got["b"]["hi"], got["c"]["lo"], got["c"]["hi"]) == (4.5, 4.5, 1.0, 3.0)


@pytest.mark.parametrize("direct", [100_000, 3])
def test_quantiles_of_very_many_groups(spark, direct):
    from cohortlab.operators.quantiles import group_quantiles

    rows = spark.range(400_000).selectExpr("id % 50000 as g", "pmod(xxhash64(id), 1000) / 8 as v").cache()
    found = group_quantiles(rows, ["g"], "v", {"q": 0.3}, 4, direct)
    want = rows.groupBy("g").agg(F.percentile("v", 0.3).alias("p"))
    matched = found.join(want, "g").where("abs(q - p) < 1e-9 and n = 8")
    assert matched.count() == 50_000


def test_chi_square_tail_at_published_critical_values():
    """Upper 5% and 1% points of the chi-square law as printed in its tables."""
    from cohortlab.functions.distributions import chi2_one_dof_sf, chi2_sf

    for dof, five, one in ((1, 3.841, 6.635), (2, 5.991, 9.210), (5, 11.070, 15.086), (10, 18.307, 23.209), (30, 43.773, 50.892), (100, 124.342, 135.807)):
        assert chi2_sf(five, dof) == pytest.approx(0.05, abs=2e-5)
        assert chi2_sf(one, dof) == pytest.approx(0.01, abs=1e-5)
    for x in (1e-9, 0.3, 2.0, 40.0, 700.0):
        assert chi2_sf(x, 1) == pytest.approx(chi2_one_dof_sf(x), rel=1e-11)
        assert chi2_sf(x, 2) == pytest.approx(math.exp(-x / 2), rel=1e-11)


def test_independence_of_any_table(spark):
    """Platform by conversion, 30/10, 20/20 and 10/30; a factor with two levels; one with a single level."""
    from cohortlab.operators.inference import independence_tests

    rows = [(p, i % 2, "x", c) for p, (a, b) in {"ios": (30, 10), "web": (20, 20), "app": (10, 30)}.items() for i, c in enumerate([1] * a + [0] * b)]
    rows += [(None, None, None, 1), ("ios", 1, "x", None)]
    df = spark.createDataFrame(rows, "platform string, tenure int, same string, converted int")
    got = {(r.factor, r.level, r.converted): r for r in independence_tests(df, ["platform", "tenure", "same"], "converted").collect()}
    assert len(got) == 2 * (3 + 2 + 1)
    assert {(k[1], k[2]): (r.observed, r.expected) for k, r in got.items() if k[0] == "platform"} == {
        ("ios", 1): (30, 20.0), ("ios", 0): (10, 20.0), ("web", 1): (20, 20.0),
        ("web", 0): (20, 20.0), ("app", 1): (10, 20.0), ("app", 0): (30, 20.0),
    }
    test = got["platform", "web", 0]
    assert (test.statistic, test.dof) == (20.0, 2) and test.p_value == pytest.approx(math.exp(-10))
    yates = chi_square_2x2(df.dropna(), "tenure", "converted")
    assert got["tenure", "1", 1].statistic == pytest.approx(yates.statistic) and got["tenure", "1", 1].p_value == pytest.approx(yates.p)
    assert [(r.statistic, r.dof, r.p_value) for k, r in got.items() if k[0] == "same"] == [(0.0, 0, 1.0)] * 2
    one_outcome = independence_tests(df.where("converted = 1"), ["platform"], "converted").collect()
    assert {(r.converted, r.expected, r.dof, r.p_value) for r in one_outcome if r.level == "web"} == {(1, 20.0, 0, 1.0), (0, 0.0, 0, 1.0)}
    assert independence_tests(df.limit(0), ["platform"], "converted").count() == 0


@pytest.mark.parametrize("family", ["negbin", "poisson", "gamma", "logit", "ols"])
@pytest.mark.parametrize("local_rows", [200_000, 1])
def test_a_category_equals_a_column_per_level(spark, family, local_rows):
    rng = np.random.default_rng(12)
    level, x = rng.integers(0, 5, 500), rng.normal(size=500).round(1)
    mean = np.exp(0.5 + 0.3 * x + 0.2 * level)
    y = {"logit": rng.random(500) < mean / (1 + mean), "gamma": rng.gamma(2, mean / 2), "ols": mean + x}.get(family)
    y = (rng.negative_binomial(2, 2 / (2 + mean)) if y is None else y).astype(float)
    names = [f"p[T.{v}]" for v in "bcde"]
    rows = [(float(a), 1.0, float(b), "abcde"[k], *(float(k == i) for i in range(1, 5))) for a, b, k in zip(y, x, level)]
    df = spark.createDataFrame(rows, "y double, Intercept double, x double, p string, " + ", ".join(f"`{n}` double" for n in names))
    columns = glm.fit(df, "y", ["Intercept", "x", *names], family)
    category = glm.fit(df, "y", ["Intercept", "x"], family, local_rows, levels=glm.Levels("p", tuple("bcde")))
    assert category.terms == columns.terms
    assert category.coef == pytest.approx(columns.coef, rel=1e-5, abs=1e-7)
    assert category.std_err == pytest.approx(columns.std_err, rel=1e-5)
    assert category.p_values == pytest.approx(columns.p_values, rel=1e-3, abs=1e-9)


def test_five_thousand_levels(spark):
    """Made-up platforms, each with counts of its own mean; the terms are the logs of the ratios of means."""
    from cohortlab.plans.models import Spec, design

    rows = spark.range(40_000).selectExpr("id as profile_id", "concat('p', lpad(id % 5000, 4, '0')) as platform", "id % 5000 % 7 + 1 + id div 20000 as n")
    model = design(rows, "n", Spec(()))
    fit = model.fit("poisson", 200_000)
    assert len(fit.terms) == 5000
    assert fit.get("platform[T.p0006]")[0] == pytest.approx(math.log(7.5 / 1.5), rel=1e-6)
    assert fit.get("platform[T.p4998]")[0] == pytest.approx(0, abs=1e-6)
