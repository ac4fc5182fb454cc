"""Laws of the cohort: disjoint arms, control count, partition independence, model readouts."""

import os

from pyspark.sql import functions as F

from cohortlab import jobs
from cohortlab.config import StudyConfig
from cohortlab.operators.glm import FitError
from cohortlab.plans.report import REPORT_TABLES
from cohortlab.plans.study import Study

MODEL_REPORTS = {
    "adjusted_contact_effect", "contact_mediation", "contact_score_ols", "conversion_fit_metrics",
    "conversion_model", "conversion_scores", "count_model_choice", "followon_count_effects",
    "followon_design_table", "followon_value_effects", "interaction_effects", "score_contact_interaction",
    "tenure_effects",
}


def test_arms_are_disjoint_and_balanced(spark, data_dir):
    s = Study.open(spark, os.path.join(data_dir, "sf0.01"))
    a = s.anchored_exposure
    contacted = a.filter("had_kyc_contact = 1").count()
    pool = a.filter("had_kyc_contact = 0").count()
    c = s.balanced_cohort
    assert c.filter("had_kyc_contact = 1").count() == contacted
    assert c.filter("had_kyc_contact = 0").count() == min(contacted, pool)
    assert c.select("profile_id").distinct().count() == c.count()


def test_cohort_does_not_depend_on_partitioning(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = Study(spark, source, StudyConfig()).balanced_cohort.select("profile_id").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    base = Study.open(spark, source).balanced_cohort.select("profile_id").collect()
    assert sorted(r[0] for r in other) == sorted(r[0] for r in base)


def test_score_distribution_shares_sum_to_one(spark, data_dir):
    df = jobs.score_distribution(spark, os.path.join(data_dir, "sf0.01"))
    assert df.count() == 14
    for r in df.groupBy("had_kyc_contact").agg(F.sum("share").alias("s")).collect():
        assert abs(r["s"] - 1.0) < 1e-9


def test_conversion_scores_mean_equals_base_rate(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01")
    r = jobs.conversion_scores(spark, source).agg(F.avg("probability"), F.avg("converted")).first()
    assert abs(r[0] - r[1]) < 1e-6
    m = jobs.conversion_fit_metrics(spark, source).first()
    assert 0.5 <= m["auc"] <= 1.0 and 0.0 <= m["mcfadden_r2"] <= 1.0


def test_model_tables_have_expected_terms(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01")
    terms = {r["term"] for r in jobs.followon_count_effects(spark, source).collect()}
    assert {"Intercept", "ces_score", "had_kyc_contact"} <= terms
    assert any(t.startswith("platform[T.") for t in terms)
    choice = {r["model"]: r for r in jobs.count_model_choice(spark, source).collect()}
    assert set(choice) == {"followon_count", "score_x_contact", "baseline", "A", "B", "direct", "total"}
    for r in choice.values():
        assert (r["family"] == "NegBin") == (r["alpha"] is not None)
    med = jobs.contact_mediation(spark, source).first()
    assert abs(med["mediated_points"] - (med["total_pct"] - med["direct_pct"])) < 1e-9


def test_every_report_runs_on_the_smallest_set(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    no_estimates = []
    for name in jobs.__all__:
        fn = getattr(jobs, name)
        if callable(fn):
            try:
                fn(spark, source).collect()
            except FitError:
                # A model without estimates on so few rows must say why instead of returning numbers.
                no_estimates.append(name)
    assert set(no_estimates) <= MODEL_REPORTS
    report = {r["report"]: r for r in jobs.study_report(spark, source).collect()}
    assert set(report) == set(REPORT_TABLES)
    for name, r in report.items():
        assert (r["status"] == "written") == (name not in no_estimates)
