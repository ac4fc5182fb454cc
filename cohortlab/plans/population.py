"""Whole-population tables: source audits, the unsampled comparison, movement totals and sketches.

Joins of tables that grow with the sources ask for a merge join (see ``cohort``).
"""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.config import StudyConfig
from cohortlab.operators.ranking import md5_order_key, smallest_by_hash, time_order
from cohortlab.plans import cohort as C
from cohortlab.sources.tables import Sources

if TYPE_CHECKING:
    from cohortlab.plans.study import Study


def _cutoff(cfg: StudyConfig):
    return F.lit(cfg.cutoff_literal).cast("timestamp_ntz")


def verification_span(attempts: DataFrame) -> DataFrame:
    """Per profile: distinct attempts, first and latest attempt time (null times ignored)."""
    return (
        attempts.filter(F.col("profile_id").isNotNull())
        .groupBy("profile_id")
        .agg(
            F.count_distinct("verification_id").alias("attempts"),
            F.min("created_ts").alias("first_attempt_ts"),
            F.max("created_ts").alias("latest_attempt_ts"),
        )
    )


def contact_summary_since_cutoff(responses: DataFrame, kyc_cases: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Exposure contacts from the cutoff up to each respondent's survey, matched on the integer id."""
    r = responses.select("profile_id", "survey_ts").alias("r")
    c = kyc_cases.filter(F.col("profile_id").isNotNull()).select("profile_id", "created_ts").hint("merge").alias("c")
    joined = r.join(
        c,
        (F.col("c.profile_id") == F.col("r.profile_id"))
        & (F.col("c.created_ts") >= _cutoff(cfg))
        & (F.col("c.created_ts") < F.col("r.survey_ts")),
    )
    return joined.groupBy(F.col("r.profile_id").alias("profile_id"), F.col("r.survey_ts").alias("survey_ts")).agg(
        F.count(F.lit(1)).alias("kyc_contact_count"),
        F.min("c.created_ts").alias("first_kyc_contact_ts"),
        F.max("c.created_ts").alias("last_kyc_contact_ts"),
    )


def transfer_totals(valid_since: DataFrame) -> DataFrame:
    """Per profile: distinct transfers, first transfer date and the volume of every valid row."""
    return valid_since.groupBy("profile_id").agg(
        F.count_distinct("transfer_id").alias("tot_transfers"),
        F.to_date(F.min("created_ts")).alias("first_transaction_date"),
        F.sum("amount").cast("decimal(28,2)").alias("tot_vol"),
    )


def case_key_mismatches(kyc_cases: DataFrame, responses: DataFrame) -> DataFrame:
    """Exposure cases that reach a respondent only when the text id is read as an integer."""
    return (
        kyc_cases.filter(F.col("profile_id").isNotNull() & (F.col("profile_text") != F.col("profile_id").cast("string")))
        .join(responses.select("profile_id").hint("merge"), "profile_id", "left_semi")
        .select("case_id", "profile_text", "profile_id", "created_ts")
    )


def population_comparison(
    responses: DataFrame, contacts: DataFrame, attempts: DataFrame, valid_since: DataFrame, cfg: StudyConfig
) -> DataFrame:
    """The unsampled comparison: transfers and volume per respondent by arm and score band.

    A respondent is contacted when it has a contact since the cutoff and any verification attempt;
    every other respondent is a control. Totals join only when the first transfer since the
    cutoff falls on or after the survey day; otherwise the respondent still counts as a profile.
    """
    verified = attempts.filter(F.col("profile_id").isNotNull()).select("profile_id")
    contacted = contacts.select("profile_id").join(verified.hint("merge"), "profile_id", "left_semi").withColumn("_c", F.lit(1))
    resp = responses.select("profile_id", "ces_score", "survey_date")
    # Summed up before they meet their respondent, so a profile with very many movements is one row in the join.
    totals = transfer_totals(valid_since).hint("merge").alias("t")
    armed = resp.join(contacted.hint("merge"), "profile_id", "left").alias("r")
    joined = armed.join(
        totals,
        (F.col("t.profile_id") == F.col("r.profile_id")) & (F.col("t.first_transaction_date") >= F.col("r.survey_date")),
        "left",
    )
    arm = F.when(F.col("r._c") == 1, F.lit("has kyc contact")).otherwise(F.lit("no kyc contact"))
    # The comparison's band: strictly above 5 is high.
    band = F.when(F.col("r.ces_score") > 5, F.lit(">5")).otherwise(F.lit("<=5"))
    return (
        joined.groupBy(arm.alias("has_kyc_contact"), band.alias("ces_band"))
        .agg(
            F.count_distinct("r.profile_id").alias("profiles"),
            F.sum("t.tot_transfers").alias("_t"),
            F.sum("t.tot_vol").alias("_v"),
        )
        .select(
            "has_kyc_contact",
            "ces_band",
            "profiles",
            (F.col("_t").cast("double") / F.col("profiles")).alias("trans_per_profile"),
            (F.col("_v").cast("double") / F.col("profiles")).alias("vol_per_profile"),
        )
    )


def first_leg_per_transfer(valid_since: DataFrame) -> DataFrame:
    """Earliest valid leg of every transfer since the cutoff, and its number of valid legs."""
    return (
        valid_since.filter(F.col("transfer_id").isNotNull())
        .withColumn("_order", time_order("created_ts", "movement_id"))
        .groupBy("profile_id", "transfer_id")
        .agg(
            F.min_by("movement_id", "_order").alias("first_movement_id"),
            F.min("created_ts").alias("first_created_ts"),
            F.min_by("amount", "_order").alias("first_amount"),
            F.count(F.lit(1)).alias("valid_legs"),
        )
    )


def existing_user_share(anchored: DataFrame, movements: DataFrame) -> DataFrame:
    """Share of anchored respondents (before sampling) with a valid movement before their anchor."""
    # Each profile's earliest movement settles the question, so a heavy profile is one row in the join.
    earliest = C.valid_movements(movements).groupBy("profile_id").agg(F.min("created_ts").alias("_first"))
    flagged = anchored.select("profile_id", "had_kyc_contact", "verification_start_ts").join(earliest.hint("merge"), "profile_id", "left")
    flagged = flagged.withColumn("_e", F.when(F.col("_first") < F.col("verification_start_ts"), 1))
    per_arm = flagged.groupBy(F.col("had_kyc_contact").cast("string").alias("arm")).agg(
        F.count(F.lit(1)).alias("anchored"), F.count("_e").alias("existing")
    )
    total = flagged.agg(F.count(F.lit(1)).alias("anchored"), F.count("_e").alias("existing")).select(
        F.lit("all").alias("arm"), "anchored", "existing"
    )
    return per_arm.unionByName(total).withColumn("share", F.col("existing").cast("double") / F.col("anchored"))


def _month(ts):
    return F.trunc(F.to_date(ts), "month")


def amount_quantiles_approx(valid: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of valid amounts per month with bounded-memory sketches.

    ``percentile_approx`` with accuracy 10,000 keeps the rank error within 1/10,000 of the month's
    count, well inside half a percentile point, in memory that does not grow with the data.
    """
    per_month = (
        valid.filter(F.col("amount").isNotNull())
        .groupBy(_month(F.col("created_ts")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(F.col("amount").cast("double"), list(qs), accuracy).alias("_a"),
        )
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_a").alias("amount"))
    return per_month.select("month", "n", F.explode(pairs).alias("_p")).select(
        "month", F.col("_p.q").alias("q"), "n", F.col("_p.amount").alias("amount")
    )


def transferring_profiles_approx(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct transferring profiles per month (relative error ~1%)."""
    return (
        valid.filter(F.col("profile_id").isNotNull())
        .groupBy(_month(F.col("created_ts")).alias("month"))
        .agg(F.approx_count_distinct("profile_id", rsd).cast("double").alias("approx_profiles"))
    )


def source_load_check(sources: Sources) -> DataFrame:
    """Per source: rows, distinct ids and exact repeated rows, after a schema-checked load."""
    parts = []
    for name in ("feedback_messages", "verification_attempts", "support_cases", "money_movements"):
        df = sources.table(name)
        id_col = df.columns[0]
        # One shuffle: distinct whole rows with their multiplicity, then totals over them.
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_k"))
        parts.append(
            groups.agg(
                F.sum("_k").alias("rows"), F.count_distinct(id_col).alias("distinct_ids"), F.count(F.lit(1)).alias("_u")
            ).select(
                F.lit(name).alias("table_name"),
                F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
                "distinct_ids",
                (F.coalesce(F.col("rows"), F.lit(0)) - F.col("_u")).cast("bigint").alias("repeated_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feedback_quarantine(parsed: DataFrame) -> DataFrame:
    """Messages that cannot be used, with the first failed check as the reason."""
    reason = (
        F.when(~F.col("is_object"), F.lit("invalid_json"))
        .when(F.col("profile_id").isNull() | (F.col("profile_id") == 0), F.lit("missing_profile"))
        .when(F.col("submitted_ts").isNull(), F.lit("bad_date"))
    )
    return (
        parsed.select("message_id", "ingested_ts", reason.alias("reason"), "message")
        .filter(F.col("reason").isNotNull())
        .dropDuplicates(["message_id"])
    )


def control_seed_sensitivity(anchored: DataFrame, movements: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Headline numbers of the control arm drawn with each seed of ``cfg.sensitivity_seeds``.

    All seeds are drawn in one pass: the pool is repeated once per seed (a fixed, configured
    factor) and each seed's first n profiles by md5('<seed>:<profile id>') are selected with
    the distributed bucket ranking, grouped by seed.
    """
    n = anchored.filter(F.col("had_kyc_contact") == 1).count()
    pool = anchored.filter(F.col("had_kyc_contact") == 0).select("profile_id", "ces_score", "survey_date")
    seeds = F.explode(F.array(*[F.lit(s) for s in cfg.sensitivity_seeds]))
    keyed = pool.select("*", seeds.alias("seed")).withColumn("_draw", md5_order_key(F.col("seed"), F.col("profile_id")))
    drawn = smallest_by_hash(keyed, "_draw", "profile_id", n, groups=["seed"])
    post = C.post_survey_transfers(pool, movements, cfg)
    outcomes = post.groupBy("profile_id").agg(F.count_distinct("transfer_id").alias("_k")).withColumn("_conv", F.lit(1))
    joined = drawn.join(outcomes.hint("merge"), "profile_id", "left")
    return joined.groupBy("seed").agg(
        F.count(F.lit(1)).alias("controls"),
        F.avg("ces_score").alias("mean_score"),
        F.count("_conv").alias("converters"),
        F.median(F.when(F.col("_conv") == 1, F.col("_k"))).cast("double").alias("median_transfers"),
    ).select(F.col("seed").cast("int").alias("seed"), "controls", "mean_score", "converters", "median_transfers")


def cohort_funnel(study: "Study") -> DataFrame:
    """Row and profile counts at every stage from raw messages to the extract, in one job."""
    a = study.anchored_exposure
    stages = [
        ("messages", study.sources.feedback_messages.agg(F.count_distinct("message_id").alias("count"))),
        ("respondents", study.survey_responses.agg(F.count(F.lit(1)).alias("count"))),
        ("anchored", a.agg(F.count(F.lit(1)).alias("count"))),
        ("contacted", a.filter(F.col("had_kyc_contact") == 1).agg(F.count(F.lit(1)).alias("count"))),
        ("pool", a.filter(F.col("had_kyc_contact") == 0).agg(F.count(F.lit(1)).alias("count"))),
        ("cohort", study.balanced_cohort.agg(F.count(F.lit(1)).alias("count"))),
        ("existing", study.profile_rollup.filter(F.col("is_existing_user") == 1).agg(F.count(F.lit(1)).alias("count"))),
        ("converters", study.profile_rollup.filter(F.col("converted") == 1).agg(F.count(F.lit(1)).alias("count"))),
        ("repeats", study.time_to_second_transfer.agg(F.count(F.lit(1)).alias("count"))),
        ("extract", study.cohort_extract.agg(F.count(F.lit(1)).alias("count"))),
    ]
    out = None
    for name, df in stages:
        part = df.select(F.lit(name).alias("stage"), F.col("count").cast("bigint").alias("count"))
        out = part if out is None else out.unionByName(part)
    return out

