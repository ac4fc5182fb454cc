"""Study parameters: every constant of the study design is a field here, so a new study changes only these."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class StudyConfig:
    """Parameters of one cohort study.

    The defaults describe the business onboarding-verification drop-off survey: responses from
    1 October 2024 on, KYC chats of business profiles as the exposure, a seeded MD5 control draw,
    a high score band of 6 and above, and 95th-percentile caps on follow-on outcomes.
    """

    # LIKE pattern of the survey name, matched case-insensitively; '_' matches any one character.
    survey_pattern: str = "%BUSINESS_ONBOARDING_VERIFICATION_DROP_OFF_SURVEY%"
    # First instant of the study window, applied to survey, contact and movement times.
    cutoff: dt.datetime = dt.datetime(2024, 10, 1, 0, 0, 0)
    # A support case is an exposure when these columns hold exactly these values.
    contact_filters: tuple[tuple[str, str], ...] = (
        ("first_contact_channel", "chat"),
        ("profile_type", "BUSINESS"),
        ("tier_one", "kyc"),
    )
    # Seed of the reproducible control draw: the pool is ordered by md5('<seed>:<profile id>').
    seed: int = 42
    # Scores at or above this value form the high band '>5'; others, and missing scores, '<=5'.
    high_band_min: int = 6
    # Upper quantile at which follow-on outcomes are capped before modelling.
    cap_quantile: float = 0.95
    # Bootstrap resamples and the two-sided coverage of the interval, in percent.
    n_boot: int = 2000
    ci: float = 95.0
    # Seeds of the control-draw sensitivity analysis.
    sensitivity_seeds: tuple[int, ...] = field(default_factory=lambda: tuple(range(1, 21)))
    # Weighted distinct design rows up to which a model is solved on the driver; beyond it every
    # Newton step is one Spark aggregation.
    local_design_rows: int = 200_000
    # Rows up to which a persisted side of a join may be broadcast.
    broadcast_rows: int = 2_000_000

    @property
    def cutoff_literal(self) -> str:
        return self.cutoff.strftime("%Y-%m-%d %H:%M:%S")
