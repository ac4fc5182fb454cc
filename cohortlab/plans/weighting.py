"""Contact's effect over all respondents, with controls weighted to resemble the contacted."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.config import StudyConfig
from cohortlab.operators import glm
from cohortlab.plans import cohort as C
from cohortlab.plans import models as M
from cohortlab.plans.outcomes import rolled_up
from cohortlab.session import persist

#: Terms of the contact model besides the platform.
COVARIATES = ("is_existing_user", "pre_verif_txn_count")
OUTCOMES = ("converted", "send_count")


def with_both_arms(rows: DataFrame, arm: str, level: str) -> DataFrame:
    """Rows whose ``level`` is known and occurs at ``arm`` 0 and 1; elsewhere there is nobody to compare with."""
    levels = rows.where(F.col(level).isNotNull()).groupBy(level).agg(F.count_distinct(arm).alias("_arms"))
    return rows.join(levels.where("_arms = 2").select(level), level, "left_semi")


def respondent_outcomes(exposure: DataFrame, movements: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Prior activity and later transfers per respondent, derived for all of them as for the sampled cohort."""
    prior = C.prior_activity(exposure, movements, cfg)
    later = C.post_survey_transfers(exposure, movements, cfg)
    return rolled_up(exposure, prior, later)


def propensity_weighted_effect(exposure: DataFrame, movements: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Per outcome and covariate, the mean of the contacted and that of the controls before and after weighting.

    Each control weighs the odds of being contacted that a logistic model of its tenure, prior activity and
    platform gives, so that weighted controls have the contacted's mix of these. ``effect`` is the contacted's
    mean less the weighted one; for a covariate it shows what imbalance is left. Respondents whose platform is
    unknown or lacks one of the arms are left out. Raises ``glm.FitError`` where the model has no estimates.
    """
    people = persist(respondent_outcomes(with_both_arms(exposure, "had_kyc_contact", "platform"), movements, cfg))
    try:
        model = M.design(people, "had_kyc_contact", M.Spec(COVARIATES))
        fit = model.fit("logit", cfg.local_design_rows)
        rows = glm.with_predictor(model.table, fit, model.levels).join(people.select("profile_id", *OUTCOMES).hint("merge"), "profile_id")
        measures = [*OUTCOMES, *model.terms[1:]]
        # Sums per platform give the counts of its own term and add up to the means of the others.
        contacted, control = F.col("y") == 1, F.col("y") == 0
        sums = [
            F.array(F.sum(F.when(contacted, v)), F.sum(F.when(control, v)), F.sum(F.when(control, v * F.exp("_eta"))))
            for v in (F.lit(1.0), *(F.col(f"`{m}`").cast("double") for m in measures))
        ]
        found = {level: np.array(values, dtype=float) for level, *values in rows.groupBy("platform").agg(*sums).collect()}
    finally:
        people.unpersist()
    sizes, *totals = sum(found.values())
    totals += [found[level][0] for level in model.levels.values]
    rows = [(m, int(sizes[0]), int(sizes[1]), *(t / sizes).tolist()) for m, t in zip([*measures, *model.levels.terms], totals, strict=True)]
    return exposure.sparkSession.createDataFrame(
        [(*r, r[3] - r[5]) for r in rows],
        "measure string, n_contacted bigint, n_control bigint, contacted_mean double, control_mean double, "
        "weighted_control_mean double, effect double",
    )
