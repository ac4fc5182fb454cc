"""Entry points: one function per report, each taking a Spark session and the folder of the sources.

Every function opens (or reuses) the ``Study`` of that folder, so running several reports in one
session parses, samples and rolls up the data once. The folder holds the four raw sources as
``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.plans.study import Study
from cohortlab.sources.csv import read_csv
from cohortlab.sources.schemas import EXTRACT, EXTRACT_OPTIONAL


def _study(spark: SparkSession, source_dir: str) -> Study:
    return Study.open(spark, source_dir)

def survey_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """First qualifying survey response per profile, typed from the raw JSON message."""
    return _study(spark, source_dir).survey_responses

def anchored_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Respondents with their verification anchor and exposure contacts before the survey."""
    return _study(spark, source_dir).anchored_exposure

def balanced_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """All contacted respondents plus an equal-size reproducible hash sample of the others."""
    return _study(spark, source_dir).balanced_cohort

def post_survey_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each cohort profile's transfers from the survey day on, one earliest valid leg each."""
    return _study(spark, source_dir).post_survey_transfers

def profile_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per cohort profile with conversion, first transfer, transfer count and value."""
    return _study(spark, source_dir).profile_rollup

def time_to_second_transfer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days between each converter's first and second post-survey transfer."""
    return _study(spark, source_dir).time_to_second_transfer

def followon_caps(spark: SparkSession, source_dir: str) -> DataFrame:
    """The upper-quantile caps of follow-on count and value used before modelling."""
    return _study(spark, source_dir).followon_caps

def winsorized_followon(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per converter, follow-on count and value with the upper tail capped."""
    return _study(spark, source_dir).winsorized_followon

def verification_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """See ``Study.verification_span``."""
    return _study(spark, source_dir).verification_span()

def contact_summary_since_cutoff(spark: SparkSession, source_dir: str) -> DataFrame:
    """See ``Study.contact_summary_since_cutoff``."""
    return _study(spark, source_dir).contact_summary_since_cutoff()

def transfer_totals_since_cutoff(spark: SparkSession, source_dir: str) -> DataFrame:
    """See ``Study.transfer_totals_since_cutoff``."""
    return _study(spark, source_dir).transfer_totals_since_cutoff()

def case_key_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """See ``Study.case_key_mismatches``."""
    return _study(spark, source_dir).case_key_mismatches()

def population_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """See ``Study.population_comparison``."""
    return _study(spark, source_dir).population_comparison()

def first_leg_per_transfer(spark: SparkSession, source_dir: str) -> DataFrame:
    """See ``Study.first_leg_per_transfer``."""
    return _study(spark, source_dir).first_leg_per_transfer()

def existing_user_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """See ``Study.existing_user_share``."""
    return _study(spark, source_dir).existing_user_share()

def amount_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """See ``Study.amount_quantiles_approx``."""
    return _study(spark, source_dir).amount_quantiles_approx()

def transferring_profiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """See ``Study.transferring_profiles_approx``."""
    return _study(spark, source_dir).transferring_profiles_approx()

def source_load_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """See ``Study.source_load_check``."""
    return _study(spark, source_dir).source_load_check()

def control_seed_sensitivity(spark: SparkSession, source_dir: str) -> DataFrame:
    """See ``Study.control_seed_sensitivity``."""
    return _study(spark, source_dir).control_seed_sensitivity()

def cohort_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """See ``Study.cohort_funnel``."""
    return _study(spark, source_dir).cohort_funnel()

def transfer_ordinals(spark: SparkSession, source_dir: str) -> DataFrame:
    """See ``Study.transfer_ordinals``."""
    return _study(spark, source_dir).transfer_ordinals()

def contact_timing(spark: SparkSession, source_dir: str) -> DataFrame:
    """See ``Study.contact_timing``."""
    return _study(spark, source_dir).contact_timing()

def repeat_gap_box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """See ``Study.repeat_gap_box_stats``."""
    return _study(spark, source_dir).repeat_gap_box_stats()

def repeat_gap_rank_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """See ``Study.repeat_gap_rank_test``."""
    return _study(spark, source_dir).repeat_gap_rank_test()

def repeat_gap_bootstrap_ci(spark: SparkSession, source_dir: str) -> DataFrame:
    """See ``Study.repeat_gap_bootstrap_ci``."""
    return _study(spark, source_dir).repeat_gap_bootstrap_ci()

def repeat_rate_by_arm(spark: SparkSession, source_dir: str) -> DataFrame:
    """See ``Study.repeat_rate_by_arm``."""
    return _study(spark, source_dir).repeat_rate_by_arm()

def arm_headline(spark: SparkSession, source_dir: str) -> DataFrame:
    """See ``Study.arm_headline``."""
    return _study(spark, source_dir).arm_headline()

def conversion_by_contact(spark: SparkSession, source_dir: str) -> DataFrame:
    """See ``Study.conversion_by_contact``."""
    return _study(spark, source_dir).conversion_by_contact()

def conversion_by_tenure_contact(spark: SparkSession, source_dir: str) -> DataFrame:
    """See ``Study.conversion_by_tenure_contact``."""
    return _study(spark, source_dir).conversion_by_tenure_contact()

def survey_month_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """See ``Study.survey_month_summary``."""
    return _study(spark, source_dir).survey_month_summary()

def cohort_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """See ``Study.cohort_overview``."""
    return _study(spark, source_dir).cohort_overview()

def score_by_contact(spark: SparkSession, source_dir: str) -> DataFrame:
    """See ``Study.score_by_contact``."""
    return _study(spark, source_dir).score_by_contact()

def transfers_by_score_contact(spark: SparkSession, source_dir: str) -> DataFrame:
    """See ``Study.transfers_by_score_contact``."""
    return _study(spark, source_dir).transfers_by_score_contact()

def band_contact_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """See ``Study.band_contact_summary``."""
    return _study(spark, source_dir).band_contact_summary()

def score_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """See ``Study.score_distribution``."""
    return _study(spark, source_dir).score_distribution()

def tenure_contact_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """See ``Study.tenure_contact_summary``."""
    return _study(spark, source_dir).tenure_contact_summary()

def band_contact_tenure_medians(spark: SparkSession, source_dir: str) -> DataFrame:
    """See ``Study.band_contact_tenure_medians``."""
    return _study(spark, source_dir).band_contact_tenure_medians()

def contact_dose_response(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conversion and follow-on transfers by number of exposure contacts."""
    return _study(spark, source_dir).contact_dose_response()

def exposure_lag_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from the first exposure contact to the survey, by arm and score band."""
    return _study(spark, source_dir).exposure_lag_summary()

def time_to_first_transfer_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """See ``Study.time_to_first_transfer_summary``."""
    return _study(spark, source_dir).time_to_first_transfer_summary()

def score_rank_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """See ``Study.score_rank_test``."""
    return _study(spark, source_dir).score_rank_test()

def conversion_chi_square(spark: SparkSession, source_dir: str) -> DataFrame:
    """See ``Study.conversion_chi_square``."""
    return _study(spark, source_dir).conversion_chi_square()

def followon_count_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """See ``Study.followon_count_effects``."""
    return _study(spark, source_dir).followon_count_effects()

def followon_value_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """See ``Study.followon_value_effects``."""
    return _study(spark, source_dir).followon_value_effects()

def score_contact_interaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """See ``Study.score_contact_interaction``."""
    return _study(spark, source_dir).score_contact_interaction()

def tenure_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """See ``Study.tenure_effects``."""
    return _study(spark, source_dir).tenure_effects()

def interaction_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """See ``Study.interaction_effects``."""
    return _study(spark, source_dir).interaction_effects()

def adjusted_contact_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """See ``Study.adjusted_contact_effect``."""
    return _study(spark, source_dir).adjusted_contact_effect()

def contact_mediation(spark: SparkSession, source_dir: str) -> DataFrame:
    """See ``Study.contact_mediation``."""
    return _study(spark, source_dir).contact_mediation()

def contact_score_ols(spark: SparkSession, source_dir: str) -> DataFrame:
    """See ``Study.contact_score_ols``."""
    return _study(spark, source_dir).contact_score_ols()

def count_model_choice(spark: SparkSession, source_dir: str) -> DataFrame:
    """See ``Study.count_model_choice``."""
    return _study(spark, source_dir).count_model_choice()

def followon_design_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """See ``Study.followon_design_table``."""
    return _study(spark, source_dir).followon_design_table()

def conversion_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """See ``Study.conversion_model``."""
    return _study(spark, source_dir).conversion_model()

def conversion_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """See ``Study.conversion_scores``."""
    return _study(spark, source_dir).conversion_scores()

def conversion_fit_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """See ``Study.conversion_fit_metrics``."""
    return _study(spark, source_dir).conversion_fit_metrics()

def kyc_chat_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Support cases that count as exposure contacts, with the text profile id read as an integer."""
    return _study(spark, source_dir).contact_cases


def prior_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid movement rows of each cohort profile before its anchor, and the existing-user flag."""
    return _study(spark, source_dir).prior_activity


def cohort_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The study's primary job: write the sorted extract as Parquet and export it as CSV."""
    study = _study(spark, source_dir)
    extract = study.cohort_extract
    _ = study.extract_csv_path
    return extract


def extract_csv_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the exported extract CSV back by header with the declared types."""
    study = _study(spark, source_dir)
    return read_csv(spark, study.extract_csv_path, EXTRACT, EXTRACT_OPTIONAL)


def feedback_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed messages that cannot be used, with the reason, written to a quarantine table."""
    study = _study(spark, source_dir)
    target = study.path("feedback_quarantine.parquet")
    study.feedback_quarantine().write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def study_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the whole study and write every table; one row per table with status, rows and path."""
    from cohortlab.plans.report import study_report as run

    return run(_study(spark, source_dir))


__all__ = [name for name in dir() if not name.startswith("_") and name not in {"DataFrame", "SparkSession", "F", "Study", "read_csv", "EXTRACT", "EXTRACT_OPTIONAL", "annotations"}]

def contact_rate_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly share of verification episodes with a support contact, beside the scores of the same months."""
    return _study(spark, source_dir).contact_rate_monitor()

def first_transfer_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each contact arm with a first transfer by each day after the survey, for unequal observation times."""
    return _study(spark, source_dir).first_transfer_curve()

def comment_terms_by_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of the survey comments with the shares of low and high scorers who use them."""
    return _study(spark, source_dir).comment_terms_by_band()

def propensity_weighted_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contact's effect on conversion and transfers over all respondents, with controls weighted by propensity."""
    return _study(spark, source_dir).propensity_weighted_effect()

def followon_value_bootstrap_ci(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median follow-on transfer value with a bootstrap interval, per effort score within each contact arm."""
    return _study(spark, source_dir).followon_value_bootstrap_ci()

def conversion_factor_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chi-square tests of conversion against platform, score, tenure and month, with the counts of every cell."""
    return _study(spark, source_dir).conversion_factor_tests()

def onboarding_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Routes from the first verification attempt to the next transfer, with their profiles and median days."""
    return _study(spark, source_dir).onboarding_paths()

def transfer_event_study(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transfers per respondent in each week before and after the verification, per contact arm and tenure."""
    return _study(spark, source_dir).transfer_event_study()

def contact_topic_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Effort score and conversion per topic of the verification chats, against respondents without a chat."""
    return _study(spark, source_dir).contact_topic_outcomes()

def conversion_by_survey_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conversion rate per survey month and contact arm, with the gap between the arms."""
    return _study(spark, source_dir).conversion_by_survey_month()

def shareable_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The extract without ids and comments, so that others can rerun the analyses; also written as CSV."""
    return _study(spark, source_dir).shareable_extract
