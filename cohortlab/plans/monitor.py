"""Reports over everyone who verified or answered, sampled or not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.config import StudyConfig
from cohortlab.operators.asof import latest_state
from cohortlab.operators.survival import product_limit
from cohortlab.plans.cohort import contact_cases


def contact_rate_monitor(attempts: DataFrame, cases: DataFrame, exposure: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Per month, the share of verification episodes with an exposure contact, and the scores given for them.

    An episode is a distinct (profile, start) among the attempts and lasts until the profile's next one. A
    contact belongs to the latest episode that began at or before it; ids match as stored text, as in
    ``anchored_exposure``. ``exposure`` adds the survey responses whose verification began in the month.
    """
    episodes = attempts.select(F.col("profile_id").cast("string").alias("profile_text"), F.col("created_ts").alias("started"))
    episodes = episodes.dropna().distinct()
    contacts = contact_cases(cases, cfg).select("profile_text", "created_ts")
    placed = latest_state(contacts, episodes, ["profile_text"], "created_ts", "started", ["started"], F.trunc("_at", "month"))
    month = F.trunc("started", "month").alias("month")
    contacted = placed.where("started is not null").select("profile_text", "started").distinct()
    contacted = contacted.groupBy(month).agg(F.count("*").alias("contacted"))
    answered = exposure.groupBy(F.trunc("verification_start_ts", "month").alias("month")).agg(
        F.count("*").alias("responses"), F.avg("ces_score").alias("mean_score")
    )
    counted = F.coalesce("contacted", F.lit(0))
    return (
        episodes.groupBy(month)
        .agg(F.count("*").alias("episodes"))
        .join(contacted, "month", "left")
        .join(answered, "month", "left")
        .select(
            "month",
            "episodes",
            counted.alias("contacted"),
            (counted / F.col("episodes")).alias("contact_rate"),
            F.coalesce("responses", F.lit(0)).alias("responses"),
            "mean_score",
        )
    )


def first_transfer_curve(rollup: DataFrame, movements: DataFrame) -> DataFrame:
    """Share of each contact arm that has made its first transfer by each day after the survey.

    Profiles surveyed late are observed for fewer days. Observation ends with the latest movement of any kind;
    a profile without a transfer counts as at risk until then.
    """
    end = movements.agg(F.to_date(F.max("created_ts")).alias("_end"))
    observed = F.when(F.col("converted") == 1, F.col("time_to_first_transfer")).otherwise(F.datediff("_end", "survey_date"))
    # One row: the end of observation.
    subjects = rollup.join(F.broadcast(end)).select("had_kyc_contact", "converted", observed.cast("int").alias("day"))
    curve = product_limit(subjects.where("day >= 0"), ["had_kyc_contact"], "day", F.col("converted") == 1)
    return curve.withColumnsRenamed({"events": "first_transfers", "share": "converted_share"})


def comment_terms_by_band(responses: DataFrame, high_min: int) -> DataFrame:
    """How many low and high scorers use each word in their comment, and the gap between the shares.

    A word is a Unicode letter with the letters and combining marks that follow it, in lower case. Every
    respondent counts once per word. Shares are of those who wrote any word. A missing score is low.
    """
    words = F.regexp_extract_all("ces_comment", F.lit(r"\p{L}[\p{L}\p{M}]*"), F.lit(0))
    written = responses.select(
        F.coalesce(F.col("ces_score") >= high_min, F.lit(False)).alias("high"), F.array_distinct(F.transform(words, F.lower)).alias("terms")
    ).where(F.size("terms") > 0)
    totals = written.agg(F.count_if(~F.col("high")).alias("_low"), F.count_if("high").alias("_high"))
    terms = written.select("high", F.explode("terms").alias("term")).groupBy("term")
    counts = terms.agg(F.count_if(~F.col("high")).alias("low_comments"), F.count_if("high").alias("high_comments"))
    low, high = F.try_divide("low_comments", "_low"), F.try_divide("high_comments", "_high")
    # One row: the respondents of each band.
    return counts.join(F.broadcast(totals)).select(
        "term", "low_comments", "high_comments", low.alias("low_share"), high.alias("high_share"), (low - high).alias("share_gap")
    )
