"""One study over one set of sources: builds each intermediate once and reuses it.

``Study.open(spark, source_dir)`` returns the same object for the same session, folder and
configuration, so a batch of reports shares one parse of the messages, one persisted cohort and
one persisted rollup. Once a source file is added, changed or removed, it opens a new study and
releases the old one's tables.
"""

from __future__ import annotations

import os
import threading
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.config import StudyConfig
from cohortlab.functions.messages import parse_messages
from cohortlab.operators.inference import (
    bootstrap_median_ci,
    box_stats,
    chi_square_2x2,
    independence_tests,
    mann_whitney,
)
from cohortlab.plans import cohort as C
from cohortlab.plans import journeys
from cohortlab.plans import models as M
from cohortlab.plans import monitor
from cohortlab.plans import population as P
from cohortlab.plans import repeats as R
from cohortlab.plans import summaries as S
from cohortlab.plans.outcomes import profile_rollup
from cohortlab.plans.weighting import propensity_weighted_effect
from cohortlab.plans.sharing import shareable_extract
from cohortlab.session import new_run_dir, persist, written
from cohortlab.sources.csv import export_csv
from cohortlab.sources.tables import Sources, sources_state

_OPEN: dict[tuple, tuple[str, "Study"]] = {}
_LOCK = threading.Lock()


class Study:
    def __init__(self, spark: SparkSession, source_dir: str, config: StudyConfig | None = None, run_dir: str | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.cfg = config or StudyConfig()
        self._run_dir = run_dir

    @classmethod
    def open(cls, spark: SparkSession, source_dir: str, config: StudyConfig | None = None) -> "Study":
        key = (id(spark), spark.sparkContext.applicationId, os.path.abspath(source_dir), config or StudyConfig())
        with _LOCK:
            state = sources_state(spark, source_dir)
            known, study = _OPEN.get(key, (None, None))
            if known != state:
                if study:
                    study.release()
                study = cls(spark, source_dir, config)
                _OPEN[key] = state, study
            return study

    def release(self) -> None:
        """Free the memory and disk that the study's persisted tables take; they are computed again if still used."""
        for table in self.__dict__.values():
            if isinstance(table, DataFrame) and table.is_cached:
                table.unpersist()

    @cached_property
    def run_dir(self) -> str:
        return self._run_dir or new_run_dir(self.spark)

    def path(self, name: str) -> str:
        return os.path.join(self.run_dir, name)

    # Sources -------------------------------------------------------------------------------

    @cached_property
    def sources(self) -> Sources:
        return Sources.load(self.spark, self.source_dir)

    @cached_property
    def parsed_messages(self) -> DataFrame:
        """Every landed message parsed once; reused by the responses, the audit and the quarantine."""
        return persist(parse_messages(self.sources.feedback_messages))

    # Cohort --------------------------------------------------------------------------------

    @cached_property
    def survey_responses(self) -> DataFrame:
        return persist(C.survey_responses(self.parsed_messages, self.cfg))

    @cached_property
    def contact_cases(self) -> DataFrame:
        return C.contact_cases(self.sources.support_cases, self.cfg)

    @cached_property
    def anchored_exposure(self) -> DataFrame:
        return persist(
            C.anchored_exposure(self.survey_responses, self.sources.verification_attempts, self.sources.support_cases, self.cfg)
        )

    @cached_property
    def balanced_cohort(self) -> DataFrame:
        return persist(C.balanced_cohort(self.anchored_exposure, self.cfg))

    @cached_property
    def cohort_rows(self) -> int:
        return self.balanced_cohort.count()

    @cached_property
    def prior_activity(self) -> DataFrame:
        return C.prior_activity(self.balanced_cohort, self.sources.money_movements, self.cfg, self.cohort_rows)

    @cached_property
    def post_survey_transfers(self) -> DataFrame:
        return C.post_survey_transfers(self.balanced_cohort, self.sources.money_movements, self.cfg, self.cohort_rows)

    @cached_property
    def cohort_extract(self) -> DataFrame:
        """The extract, written once as a sorted Parquet table and read back.

        Reading the written table cuts the lineage: every later analysis starts from it, and a
        lost executor recomputes from the table, not from the raw sources.
        """
        extract = C.cohort_extract(self.balanced_cohort, self.prior_activity, self.post_survey_transfers)
        target = self.path("cohort_extract.parquet")
        C.sort_extract(extract).write.mode("overwrite").parquet(target)
        return self.spark.read.parquet(target)

    @cached_property
    def extract_csv_path(self) -> str:
        """Export the extract as CSV with a header, in the written order."""
        target = self.path("cohort_extract.csv")
        export_csv(C.sort_extract(self.cohort_extract), target)
        return target

    @cached_property
    def shareable_extract(self) -> DataFrame:
        """The copy for others, also exported as CSV with a header."""
        copy = written(shareable_extract(self.cohort_extract))
        export_csv(copy.orderBy("profile_key", "transfer_no"), self.path("shareable_extract.csv"))
        return copy

    # Outcomes ------------------------------------------------------------------------------

    @cached_property
    def profile_rollup(self) -> DataFrame:
        """One row per cohort profile, persisted for all later analyses."""
        return persist(profile_rollup(self.cohort_extract))

    @cached_property
    def converters(self) -> DataFrame:
        return self.profile_rollup.filter(F.col("converted") == 1)

    # Population tables ---------------------------------------------------------------------

    @cached_property
    def valid_movements_since_cutoff(self) -> DataFrame:
        return C.valid_movements(self.sources.money_movements).filter(
            (F.col("created_ts") >= F.lit(self.cfg.cutoff_literal).cast("timestamp_ntz")) & F.col("profile_id").isNotNull()
        )

    def verification_span(self) -> DataFrame:
        return P.verification_span(self.sources.verification_attempts)

    def contact_summary_since_cutoff(self) -> DataFrame:
        return P.contact_summary_since_cutoff(self.survey_responses, self.contact_cases, self.cfg)

    def transfer_totals_since_cutoff(self) -> DataFrame:
        return P.transfer_totals(self.valid_movements_since_cutoff)

    def case_key_mismatches(self) -> DataFrame:
        return P.case_key_mismatches(self.contact_cases, self.survey_responses)

    def population_comparison(self) -> DataFrame:
        return P.population_comparison(
            self.survey_responses,
            self.contact_summary_since_cutoff(),
            self.sources.verification_attempts,
            self.valid_movements_since_cutoff,
            self.cfg,
        )

    def first_leg_per_transfer(self) -> DataFrame:
        return P.first_leg_per_transfer(self.valid_movements_since_cutoff)

    def existing_user_share(self) -> DataFrame:
        return P.existing_user_share(self.anchored_exposure, self.sources.money_movements)

    def amount_quantiles_approx(self) -> DataFrame:
        return P.amount_quantiles_approx(C.valid_movements(self.sources.money_movements))

    def transferring_profiles_approx(self) -> DataFrame:
        return P.transferring_profiles_approx(C.valid_movements(self.sources.money_movements))

    def source_load_check(self) -> DataFrame:
        return P.source_load_check(self.sources)

    def feedback_quarantine(self) -> DataFrame:
        return P.feedback_quarantine(self.parsed_messages)

    def control_seed_sensitivity(self) -> DataFrame:
        return P.control_seed_sensitivity(self.anchored_exposure, self.sources.money_movements, self.cfg)

    def cohort_funnel(self) -> DataFrame:
        return P.cohort_funnel(self)

    def contact_rate_monitor(self) -> DataFrame:
        return monitor.contact_rate_monitor(
            self.sources.verification_attempts, self.sources.support_cases, self.anchored_exposure, self.cfg
        )

    def first_transfer_curve(self) -> DataFrame:
        return monitor.first_transfer_curve(self.profile_rollup, self.sources.money_movements)

    def comment_terms_by_band(self) -> DataFrame:
        return monitor.comment_terms_by_band(self.survey_responses, self.cfg.high_band_min)

    # Journeys ------------------------------------------------------------------------------

    @cached_property
    def profile_routes(self) -> DataFrame:
        s = self.sources
        return persist(journeys.profile_routes(s.verification_attempts, self.survey_responses, s.support_cases, s.money_movements, self.cfg))

    def onboarding_paths(self) -> DataFrame:
        return journeys.onboarding_paths(self.profile_routes)

    def transfer_event_study(self) -> DataFrame:
        exposure = self.anchored_exposure
        return journeys.transfer_event_study(exposure, self.sources.money_movements, self.cfg, exposure.count())

    def contact_topic_outcomes(self) -> DataFrame:
        return journeys.contact_topic_outcomes(self.anchored_exposure, self.sources.support_cases, self.sources.money_movements, self.cfg)

    def conversion_by_survey_month(self) -> DataFrame:
        return S.conversion_by_survey_month(self.profile_rollup)

    # Repeat activity -----------------------------------------------------------------------

    @cached_property
    def time_to_second_transfer(self) -> DataFrame:
        return persist(R.time_to_second_transfer(self.cohort_extract))

    def transfer_ordinals(self) -> DataFrame:
        return R.transfer_ordinals(self.cohort_extract)

    def contact_timing(self) -> DataFrame:
        return R.contact_timing(self.balanced_cohort)

    def repeat_gap_box_stats(self) -> DataFrame:
        return box_stats(self.time_to_second_transfer, ["had_kyc_contact"], "days_to_2nd")

    def repeat_gap_rank_test(self) -> DataFrame:
        t = mann_whitney(self.time_to_second_transfer, "days_to_2nd", F.col("had_kyc_contact") == 0)
        return self.spark.createDataFrame(
            [(t.n1, t.n2, t.u, t.p)], "n_control bigint, n_contacted bigint, u_statistic double, p_value double"
        )

    def repeat_gap_bootstrap_ci(self) -> DataFrame:
        cells = self.time_to_second_transfer.filter(F.col("ces_score").isNotNull())
        return bootstrap_median_ci(
            cells, ["had_kyc_contact", "ces_score"], "days_to_2nd", self.cfg.n_boot, self.cfg.ci, self.cfg.seed
        )

    def repeat_rate_by_arm(self) -> DataFrame:
        return S.repeat_rate_by_arm(self.converters, self.time_to_second_transfer)

    # Summaries -----------------------------------------------------------------------------

    def arm_headline(self) -> DataFrame:
        return S.arm_headline(self.profile_rollup)

    def conversion_by_contact(self) -> DataFrame:
        return S.conversion_by_contact(self.profile_rollup)

    def conversion_by_tenure_contact(self) -> DataFrame:
        return S.conversion_by_tenure_contact(self.profile_rollup)

    def survey_month_summary(self) -> DataFrame:
        return S.survey_month_summary(self.profile_rollup)

    def cohort_overview(self) -> DataFrame:
        return S.cohort_overview(self.profile_rollup)

    def score_by_contact(self) -> DataFrame:
        return S.score_by_contact(self.converters)

    def transfers_by_score_contact(self) -> DataFrame:
        return S.transfers_by_score_contact(self.converters)

    def band_contact_summary(self) -> DataFrame:
        return S.band_contact_summary(self.converters, self.cfg.high_band_min)

    def score_distribution(self) -> DataFrame:
        return S.score_distribution(self.converters)

    def tenure_contact_summary(self) -> DataFrame:
        return S.tenure_contact_summary(self.converters)

    def band_contact_tenure_medians(self) -> DataFrame:
        return S.band_contact_tenure_medians(self.converters, self.cfg.high_band_min)

    def contact_dose_response(self) -> DataFrame:
        return S.contact_dose_response(self.profile_rollup)

    def exposure_lag_summary(self) -> DataFrame:
        return S.exposure_lag_summary(self.balanced_cohort, self.cfg.high_band_min)

    def time_to_first_transfer_summary(self) -> DataFrame:
        return S.time_to_first_transfer_summary(self.converters)

    def score_rank_test(self) -> DataFrame:
        scored = self.converters.filter(F.col("ces_score").isNotNull())
        t = mann_whitney(scored, "ces_score", F.col("had_kyc_contact") == 1)
        means = scored.groupBy().agg(
            F.avg(F.when(F.col("had_kyc_contact") == 1, F.col("ces_score"))).alias("m1"),
            F.avg(F.when(F.col("had_kyc_contact") == 0, F.col("ces_score"))).alias("m2"),
        ).first()
        gap = means["m2"] - means["m1"] if means["m1"] is not None and means["m2"] is not None else None
        return self.spark.createDataFrame(
            [(t.n1, t.n2, gap, t.u, t.p)],
            "n_contacted bigint, n_control bigint, mean_gap double, u_statistic double, p_value double",
        )

    def conversion_chi_square(self) -> DataFrame:
        c = chi_square_2x2(self.profile_rollup, "had_kyc_contact", "converted")
        return self.spark.createDataFrame(
            [(None if c.rate_gap is None else float(c.rate_gap), float(c.statistic), int(c.dof), float(c.p))],
            "rate_gap double, statistic double, dof int, p_value double",
        )

    def conversion_factor_tests(self) -> DataFrame:
        return independence_tests(self.profile_rollup, ["platform", "ces_score", "is_existing_user", "survey_month"], "converted")

    # Models --------------------------------------------------------------------------------

    @cached_property
    def followon_caps(self) -> DataFrame:
        return persist(M.followon_caps(self.converters, self.cfg.cap_quantile))

    @cached_property
    def winsorized_followon(self) -> DataFrame:
        return persist(M.winsorized_followon(self.converters, M.cap_values(self.followon_caps)))

    @cached_property
    def model_sample(self) -> DataFrame:
        """Converters with their capped follow-on outcomes, the sample of every follow-on model."""
        return persist(self.converters.join(self.winsorized_followon.hint("merge"), "profile_id"))

    def _fit(self, key: str, sample: DataFrame, y: str, spec: M.Spec, family: str):
        fits = self.__dict__.setdefault("_fits", {})
        memo = (key, y, spec, family)
        if memo not in fits:
            model = M.design(sample, y, spec)
            fits[memo] = model.fit(family, self.cfg.local_design_rows), model
        return fits[memo]

    @property
    def _count_sample(self) -> DataFrame:
        return self.model_sample.filter(F.col("followon_count") >= 0)

    def count_fit(self, name: str):
        specs = {
            "followon_count": M.Spec(("ces_score", "had_kyc_contact")),
            "score_x_contact": M.Spec(("ces_score", "had_kyc_contact"), products=(("ces_score", "had_kyc_contact"),)),
            "baseline": M.Spec(("ces_score", "had_kyc_contact")),
            "A": M.Spec(("ces_score", "had_kyc_contact", "is_existing_user")),
            "B": M.Spec(
                ("ces_score", "had_kyc_contact", "is_existing_user"),
                products=(("had_kyc_contact", "is_existing_user"),),
            ),
            "direct": M.Spec(("ces_score", "had_kyc_contact", "is_existing_user", "pre_verif_txn_count")),
            "total": M.Spec(("had_kyc_contact", "is_existing_user", "pre_verif_txn_count")),
        }
        return self._fit("count", self._count_sample, "followon_count_w", specs[name], "count")

    def followon_count_effects(self) -> DataFrame:
        return M.coefficient_table(self.spark, [("followon_count", self.count_fit("followon_count")[0])])

    def followon_value_effects(self) -> DataFrame:
        sample = self.model_sample.filter(F.col("followon_value") > 0)
        fit, _ = self._fit("value", sample, "followon_value_w", M.Spec(("ces_score", "had_kyc_contact")), "gamma")
        return M.coefficient_table(self.spark, [("followon_value", fit)])

    def score_contact_interaction(self) -> DataFrame:
        return M.coefficient_table(self.spark, [("score_x_contact", self.count_fit("score_x_contact")[0])])

    def tenure_effects(self) -> DataFrame:
        return M.coefficient_table(self.spark, [(m, self.count_fit(m)[0]) for m in ("baseline", "A", "B")])

    def interaction_effects(self) -> DataFrame:
        rows = [
            M.moderation_row("score_x_contact", self.count_fit("score_x_contact")[0], "ces_score", "had_kyc_contact"),
            M.moderation_row("B", self.count_fit("B")[0], "had_kyc_contact", "is_existing_user"),
        ]
        return self.spark.createDataFrame(
            rows,
            "model string, focal string, moderator string, effect_at_0 double, effect_at_1 double, interaction_p double, stronger string",
        )

    def adjusted_contact_effect(self) -> DataFrame:
        base, a = self.count_fit("baseline")[0], self.count_fit("A")[0]
        b0, p0 = base.get("had_kyc_contact")
        b1, p1 = a.get("had_kyc_contact")
        bt, _ = a.get("is_existing_user")
        return self.spark.createDataFrame(
            [(M.pct(b0), M.pct(b1), p0, p1, M.pct(bt))],
            "pct_before double, pct_after double, p_before double, p_after double, tenure_pct double",
        )

    def _link_fit(self):
        spec = M.Spec(("had_kyc_contact", "is_existing_user", "pre_verif_txn_count"))
        return self._fit("link", self._count_sample, "ces_score", spec, "ols")

    def followon_value_bootstrap_ci(self) -> DataFrame:
        valued = self.model_sample.where("followon_value > 0 and ces_score is not null")
        return bootstrap_median_ci(
            valued, ["had_kyc_contact", "ces_score"], "followon_value", self.cfg.n_boot, self.cfg.ci, self.cfg.seed
        )

    def propensity_weighted_effect(self) -> DataFrame:
        return propensity_weighted_effect(self.anchored_exposure, self.sources.money_movements, self.cfg)

    def contact_mediation(self) -> DataFrame:
        total, direct = self.count_fit("total")[0], self.count_fit("direct")[0]
        link = self._link_fit()[0]
        t_pct, d_pct = M.pct(total.get("had_kyc_contact")[0]), M.pct(direct.get("had_kyc_contact")[0])
        lc, lp = link.get("had_kyc_contact")
        return self.spark.createDataFrame(
            [(t_pct, d_pct, t_pct - d_pct, lc, lp, float(link.extra["r2"]), total.n, direct.n, link.n)],
            "total_pct double, direct_pct double, mediated_points double, link_coef double, link_p double, "
            "link_r2 double, n_total bigint, n_direct bigint, n_link bigint",
        )

    def contact_score_ols(self) -> DataFrame:
        fit = self._link_fit()[0]
        rows = [(t, float(b), float(s), float(p), float(fit.extra["r2"]), fit.n) for t, b, s, p in zip(fit.terms, fit.coef, fit.std_err, fit.p_values)]
        return self.spark.createDataFrame(rows, "term string, coef double, std_err double, p_value double, r2 double, n bigint")

    def count_model_choice(self) -> DataFrame:
        rows = []
        for name in ("followon_count", "score_x_contact", "baseline", "A", "B", "direct", "total"):
            f = self.count_fit(name)[0]
            rows.append((name, f.family, f.alpha, f.n))
        return self.spark.createDataFrame(rows, "model string, family string, alpha double, n bigint")

    def followon_design_table(self) -> DataFrame:
        return M.long_design(self.count_fit("followon_count")[1])

    def _conversion(self):
        spec = M.Spec(("had_kyc_contact", "is_existing_user", "pre_verif_txn_count"))
        return self._fit("conversion", self.profile_rollup, "converted", spec, "logit")

    def conversion_model(self) -> DataFrame:
        return M.coefficient_table(self.spark, [("conversion", self._conversion()[0])])

    def conversion_scores(self) -> DataFrame:
        fit, model = self._conversion()
        return M.probabilities(model, fit)

    def conversion_fit_metrics(self) -> DataFrame:
        fit, _ = self._conversion()
        scores = self.conversion_scores()
        agg = scores.agg(F.count(F.lit(1)).alias("n"), F.sum("converted").alias("k")).first()
        n, k = int(agg["n"]), int(agg["k"] or 0)
        ll0 = M.null_loglik_binary(k, n)
        mcf = 1.0 - fit.loglik / ll0 if ll0 != 0 else None
        rt = mann_whitney(scores, "probability", F.col("converted") == 1)
        auc = rt.u / (rt.n1 * rt.n2) if rt.u is not None else None
        return self.spark.createDataFrame(
            [(n, k / n if n else None, mcf, auc)], "n bigint, base_rate double, mcfadden_r2 double, auc double"
        )
