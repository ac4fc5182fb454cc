"""From raw sources to the balanced cohort and its profile-by-transfer extract.

Each function is DataFrame in, DataFrame out. The profile timeline is
``[earlier transfers] -> verification anchor -> [KYC chats] -> survey -> transfers``.

Joins of tables that grow with the sources ask for a merge join: from a small file or a compressed cached table
Spark would broadcast far more than the file's size, through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.config import StudyConfig
from cohortlab.functions.columns import flag, valid_movement
from cohortlab.operators.joins import sliced_join
from cohortlab.operators.ranking import first_per_key, md5_order_key, smallest_by_hash

RESPONSE_COLUMNS = ["profile_id", "user_id", "ces_score", "ces_comment", "survey_ts", "survey_date", "platform"]
EXPOSURE_COLUMNS = RESPONSE_COLUMNS + [
    "verification_start_ts",
    "kyc_contact_count",
    "first_kyc_contact_ts",
    "last_kyc_contact_ts",
    "had_kyc_contact",
]
EXTRACT_COLUMNS = [
    "profile_id",
    "had_kyc_contact",
    "ces_score",
    "ces_comment",
    "survey_date",
    "platform",
    "verification_start_ts",
    "kyc_contact_count",
    "first_kyc_contact_ts",
    "last_kyc_contact_ts",
    "is_existing_user",
    "pre_verif_txn_count",
    "transfer_id",
    "transaction_date",
    "amount",
]


def _ts(cfg: StudyConfig):
    return F.lit(cfg.cutoff_literal).cast("timestamp_ntz")


def qualifying_messages(parsed: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Parsed messages of the study's survey, submitted from the cutoff on, with a non-zero profile."""
    return parsed.filter(
        F.col("is_object")
        & F.col("survey").ilike(cfg.survey_pattern)
        & (F.col("submitted_ts") >= _ts(cfg))
        & F.col("profile_id").isNotNull()
        & (F.col("profile_id") != 0)
    )


def survey_responses(parsed: DataFrame, cfg: StudyConfig) -> DataFrame:
    """First qualifying response per profile: earliest submitted time, ties to the smallest message id.

    Repeated deliveries of one message are identical rows, so they cannot change the choice.
    """
    firsts = first_per_key(
        qualifying_messages(parsed, cfg),
        ["profile_id"],
        ["submitted_ts", "message_id"],
        ["user_id", "ces_score", "ces_comment", "submitted_ts", "platform"],
    )
    return firsts.select(
        "profile_id",
        "user_id",
        "ces_score",
        "ces_comment",
        F.col("submitted_ts").alias("survey_ts"),
        F.to_date("submitted_ts").alias("survey_date"),
        "platform",
    )


def contact_cases(cases: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Support cases that count as exposure contacts, with the text profile id read as an integer.

    The filters compare exactly and case-sensitively. The integer id trims spaces and accepts
    leading zeros; any other text gives null.
    """
    cond = None
    for column, value in cfg.contact_filters:
        term = F.col(column) == F.lit(value)
        cond = term if cond is None else cond & term
    trimmed = F.trim(F.col("profile_id"))
    return cases.filter(cond).select(
        "case_id",
        F.col("profile_id").alias("profile_text"),
        F.when(trimmed.rlike(r"^[0-9]+\z"), trimmed.try_cast("bigint")).alias("profile_id"),
        "created_ts",
        "tier_three",
        "contains_virtual_agent",
    )


def verification_anchor(responses: DataFrame, attempts: DataFrame) -> DataFrame:
    """Latest verification attempt at or before each response's survey instant (an as-of join).

    Respondents without such an attempt are absent. The join is an equi-join on profile with the
    time bound as a residual condition, followed by a per-profile maximum that is combined
    map-side.
    """
    usable = attempts.filter(F.col("profile_id").isNotNull() & F.col("created_ts").isNotNull()).select(
        "profile_id", "created_ts"
    )
    r = responses.select("profile_id", "survey_ts").alias("r")
    a = usable.hint("merge").alias("a")
    return (
        r.join(a, (F.col("r.profile_id") == F.col("a.profile_id")) & (F.col("a.created_ts") <= F.col("r.survey_ts")))
        .groupBy(F.col("r.profile_id").alias("profile_id"))
        .agg(F.max("a.created_ts").alias("verification_start_ts"))
    )


def exposure_contacts(anchored: DataFrame, cases: DataFrame, cfg: StudyConfig) -> DataFrame:
    """The exposure contacts of anchored respondents in ``[anchor, survey)``, a row per case.

    Contacts match when the stored text id equals the profile id written as plain digits, so
    padded or zero-led ids do not match here.
    """
    kyc = contact_cases(cases, cfg).drop("profile_id").hint("merge").alias("c")
    e = anchored.select("profile_id", "verification_start_ts", "survey_ts").alias("e")
    window = e.join(
        kyc,
        (F.col("c.profile_text") == F.col("e.profile_id").cast("string"))
        & (F.col("c.created_ts") >= F.col("e.verification_start_ts"))
        & (F.col("c.created_ts") < F.col("e.survey_ts")),
    )
    return window.select("e.profile_id", "c.created_ts", "c.tier_three", "c.contains_virtual_agent")


def anchored_exposure(responses: DataFrame, attempts: DataFrame, cases: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Anchor each respondent and count exposure contacts in ``[anchor, survey)``."""
    anchored = responses.join(verification_anchor(responses, attempts).hint("merge"), "profile_id")
    contacts = exposure_contacts(anchored, cases, cfg).groupBy("profile_id").agg(
        F.count(F.lit(1)).alias("kyc_contact_count"),
        F.min("created_ts").alias("first_kyc_contact_ts"),
        F.max("created_ts").alias("last_kyc_contact_ts"),
    )
    out = anchored.join(contacts.hint("merge"), "profile_id", "left")
    count = F.coalesce(F.col("kyc_contact_count"), F.lit(0)).cast("bigint")
    return out.select(
        *RESPONSE_COLUMNS,
        "verification_start_ts",
        count.alias("kyc_contact_count"),
        "first_kyc_contact_ts",
        "last_kyc_contact_ts",
        flag(count > 0).alias("had_kyc_contact"),
    )


def draw_controls(pool: DataFrame, n: int, seed: int) -> DataFrame:
    """The ``n`` pool profiles first in the order of md5('<seed>:<profile id>'), then profile id."""
    keyed = pool.withColumn("_draw", md5_order_key(seed, F.col("profile_id")))
    return smallest_by_hash(keyed, "_draw", "profile_id", n).drop("_draw")


def balanced_cohort(anchored: DataFrame, cfg: StudyConfig, seed: int | None = None) -> DataFrame:
    """Every contacted respondent plus an equal number of reproducibly drawn uncontacted ones.

    No covariate is matched; a pool smaller than the contacted group is taken whole. ``anchored``
    should be persisted, as it is read three times.
    """
    contacted = anchored.filter(F.col("had_kyc_contact") == 1)
    pool = anchored.filter(F.col("had_kyc_contact") == 0)
    n = contacted.count()
    controls = draw_controls(pool, n, cfg.seed if seed is None else seed)
    return contacted.unionByName(controls)


def valid_movements(movements: DataFrame) -> DataFrame:
    return movements.filter(valid_movement(F.col("is_successful"), F.col("aggregation_type")))


def _with_profile(rows: DataFrame, cohort: DataFrame, column: str, cfg: StudyConfig, cohort_rows: int | None) -> DataFrame:
    """``rows`` of cohort profiles with the profile's ``column``.

    The cohort side is broadcast only when its row count is known to be within ``cfg.broadcast_rows``; otherwise
    both sides are shuffled, the rows of one profile to several tasks.
    """
    profiles = cohort.select("profile_id", column)
    if cohort_rows is not None and cohort_rows <= cfg.broadcast_rows:
        return rows.join(F.broadcast(profiles), "profile_id")
    return sliced_join(rows, profiles, "profile_id", "created_ts")


def prior_activity(cohort: DataFrame, movements: DataFrame, cfg: StudyConfig, cohort_rows: int | None = None) -> DataFrame:
    """Valid movement rows of each cohort profile strictly before its anchor, and the existing-user flag.

    Rows are counted, not transfers.
    """
    mv = _with_profile(valid_movements(movements).select("profile_id", "created_ts"), cohort, "verification_start_ts", cfg, cohort_rows)
    counts = mv.where("created_ts < verification_start_ts").groupBy("profile_id").agg(F.count(F.lit(1)).alias("n"))
    count = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return (
        cohort.select("profile_id")
        .join(counts.hint("merge"), "profile_id", "left")
        .select("profile_id", count.alias("pre_verif_txn_count"), flag(count > 0).alias("is_existing_user"))
    )


def post_survey_transfers(cohort: DataFrame, movements: DataFrame, cfg: StudyConfig, cohort_rows: int | None = None) -> DataFrame:
    """One earliest valid leg per (profile, transfer) from the survey day on.

    The whole survey day counts. Legs with a null transfer id of one profile form one group. Ties
    in time go to the smallest movement id; filtering happens before the choice.
    """
    mv = valid_movements(movements).select("profile_id", "transfer_id", "movement_id", "created_ts", "amount")
    joined = _with_profile(mv, cohort, "survey_date", cfg, cohort_rows).where(F.to_date("created_ts") >= F.col("survey_date"))
    firsts = first_per_key(joined, ["profile_id", "transfer_id"], ["created_ts", "movement_id"], ["created_ts", "amount"])
    return firsts.select("profile_id", "transfer_id", F.to_date("created_ts").alias("transaction_date"), "amount")


def cohort_extract(cohort: DataFrame, prior: DataFrame, post: DataFrame) -> DataFrame:
    """The profile-by-post-survey-transfer extract; a profile without transfers keeps one null-padded row."""
    joined = cohort.join(prior.hint("merge"), "profile_id", "left").join(post.hint("merge"), "profile_id", "left")
    return joined.select(*EXTRACT_COLUMNS)


def sort_extract(extract: DataFrame) -> DataFrame:
    """The written order: profile, then transfer date, then transfer id, nulls last."""
    return extract.orderBy(
        F.col("profile_id").asc_nulls_last(),
        F.col("transaction_date").asc_nulls_last(),
        F.col("transfer_id").asc_nulls_last(),
    )
