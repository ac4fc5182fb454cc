"""The whole study end to end: every table from the raw sources to the models, written to one folder."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cohortlab.operators.glm import FitError
from cohortlab.plans.study import Study

# Tables of the study in the order they are built; each is a Study attribute or method.
REPORT_TABLES = (
    "survey_responses",
    "contact_cases",
    "anchored_exposure",
    "balanced_cohort",
    "prior_activity",
    "post_survey_transfers",
    "cohort_extract",
    "profile_rollup",
    "cohort_funnel",
    "source_load_check",
    "feedback_quarantine",
    "verification_span",
    "contact_summary_since_cutoff",
    "transfer_totals_since_cutoff",
    "case_key_mismatches",
    "population_comparison",
    "existing_user_share",
    "first_leg_per_transfer",
    "amount_quantiles_approx",
    "transferring_profiles_approx",
    "arm_headline",
    "cohort_overview",
    "conversion_by_contact",
    "conversion_by_tenure_contact",
    "conversion_chi_square",
    "survey_month_summary",
    "score_by_contact",
    "score_rank_test",
    "score_distribution",
    "transfers_by_score_contact",
    "band_contact_summary",
    "band_contact_tenure_medians",
    "tenure_contact_summary",
    "contact_dose_response",
    "exposure_lag_summary",
    "time_to_first_transfer_summary",
    "time_to_second_transfer",
    "transfer_ordinals",
    "repeat_rate_by_arm",
    "repeat_gap_box_stats",
    "repeat_gap_rank_test",
    "repeat_gap_bootstrap_ci",
    "contact_timing",
    "followon_caps",
    "winsorized_followon",
    "followon_design_table",
    "followon_count_effects",
    "followon_value_effects",
    "score_contact_interaction",
    "tenure_effects",
    "interaction_effects",
    "adjusted_contact_effect",
    "contact_mediation",
    "contact_score_ols",
    "count_model_choice",
    "conversion_model",
    "conversion_scores",
    "conversion_fit_metrics",
    "control_seed_sensitivity",
    "contact_rate_monitor",
    "first_transfer_curve",
    "comment_terms_by_band",
    "conversion_factor_tests",
    "followon_value_bootstrap_ci",
    "propensity_weighted_effect",
    "onboarding_paths",
    "transfer_event_study",
    "contact_topic_outcomes",
    "conversion_by_survey_month",
)
# The first of them, which the others start from, are written one after another; then so many at a time.
SHARED, AT_ONCE = REPORT_TABLES.index("profile_rollup") + 1, 4

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("path", T.StringType()),
    ]
)


def _table(study: Study, name: str) -> DataFrame:
    value = getattr(study, name)
    return value() if callable(value) else value


def study_report(study: Study, out_dir: str | None = None) -> DataFrame:
    """Build and write every table; returns one row per table with its status, row count and path.

    A model without estimates on the data (perfect separation, a constant column) is recorded with
    its reason instead of stopping the run. Tables that don't build on each other are written side by side.
    """
    out_dir = out_dir or study.path("report")

    def build(name: str) -> tuple:
        target = os.path.join(out_dir, name)
        try:
            _table(study, name).write.mode("overwrite").parquet(target)
        except FitError as exc:
            return name, f"no estimates: {exc}", None, None
        return name, "written", study.spark.read.parquet(target).count(), target

    rows = [build(name) for name in REPORT_TABLES[:SHARED]]
    _ = study.time_to_second_transfer, study.model_sample
    with ThreadPoolExecutor(AT_ONCE) as pool:
        rows += pool.map(build, REPORT_TABLES[SHARED:])
    return study.spark.createDataFrame(rows, REPORT_SCHEMA)
