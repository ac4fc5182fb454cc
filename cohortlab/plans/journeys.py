"""What profiles do around their verification: routes to a transfer, transfers week by week, topics of their chats.

Joins of tables that grow with the sources ask for a merge join (see ``cohort``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.config import StudyConfig
from cohortlab.functions.columns import MICROS_PER_DAY, days_between_ts, flag
from cohortlab.operators.joins import bounded_broadcast, sliced_join
from cohortlab.operators.quantiles import group_quantiles
from cohortlab.plans.cohort import contact_cases, exposure_contacts, valid_movements

#: Letters of a route: verification attempt, survey response, support chat, transfer. At equal times they come in this order.
STEPS = "VSCT"


def profile_routes(attempts: DataFrame, responses: DataFrame, cases: DataFrame, movements: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Per verified profile: its ``path`` from the first attempt to the next valid movement, and the ``days`` it took.

    A path has a letter of ``STEPS`` per event, direct repeats written once. Without a later movement it goes on
    to the profile's last event and ``days`` is null. Rows without profile or time are left out.
    """
    tried = attempts.select("profile_id", F.col("created_ts").alias("at")).dropna()
    started = tried.groupBy("profile_id").agg(F.min("at").alias("started"))

    sent = sliced_join(valid_movements(movements).select("profile_id", "created_ts"), started, "profile_id", "created_ts")
    sent = sent.where("created_ts >= started").groupBy("profile_id").agg(F.min("created_ts").alias("sent"))

    chats = contact_cases(cases, cfg).where(F.col("profile_text") == F.col("profile_id").cast("string"))
    kinds = (tried, responses.select("profile_id", F.col("survey_ts").alias("at")), chats.select("profile_id", F.col("created_ts").alias("at")))
    events = None
    for step, rows in enumerate(kinds):
        rows = rows.withColumn("step", F.lit(step))
        events = rows if events is None else events.union(rows)
    profiles = started.join(sent.hint("merge"), "profile_id", "left")
    events = events.distinct().join(profiles.hint("merge"), "profile_id").where("at >= started and (sent is null or at <= sent)")

    # Repeats go within each day first, so that few rows are left of a profile with very many events.
    for keys in (["profile_id", F.to_date("at")], ["profile_id"]):
        earlier = F.lag("step").over(Window.partitionBy(*keys).orderBy("at", "step"))
        events = events.withColumn("_earlier", earlier).where("_earlier is null or _earlier != step").drop("_earlier")
    route = F.transform(F.array_sort(F.collect_list(F.struct("at", "step"))), lambda e: F.substring(F.lit(STEPS), e.step + 1, F.lit(1)))
    end = F.when(F.col("sent").isNotNull(), STEPS[-1]).otherwise("")
    return events.groupBy("profile_id", "started", "sent").agg(F.array_join(route, "").alias("path")).select(
        "profile_id", F.concat("path", end).alias("path"), days_between_ts(F.col("started"), F.col("sent")).alias("days")
    )


def onboarding_paths(routes: DataFrame) -> DataFrame:
    """How many profiles take each route, whether it ends in a transfer, and the median days until then."""
    counts = routes.groupBy("path").agg(F.count("*").alias("profiles"))
    medians = group_quantiles(routes, ["path"], "days", {"median_days": 0.5})
    ends = flag(F.col("path").endswith(STEPS[-1])).alias("transferred")
    return counts.join(medians, "path", "left").select("path", "profiles", ends, "median_days")


def _weeks(end: Column) -> Column:
    """Weeks from the start of a profile's verification to ``end``, with their fraction."""
    return F.timestamp_diff("MICROSECOND", F.col("verification_start_ts"), end) / F.lit(7 * MICROS_PER_DAY)


def transfer_event_study(exposure: DataFrame, movements: DataFrame, cfg: StudyConfig, respondents: int | None = None) -> DataFrame:
    """Transfers per respondent in each week around the verification, per contact arm and tenure.

    Week 0 begins with the verification. A profile counts in the weeks that lie wholly within the time the
    movements cover. A transfer is all valid legs of a profile with one transfer id, at the time of the first.
    """
    people = bounded_broadcast(exposure.select("profile_id", "had_kyc_contact", "verification_start_ts"), respondents, cfg.broadcast_rows)
    legs = valid_movements(movements).select("profile_id", "transfer_id", "created_ts").join(people, "profile_id")
    firsts = legs.groupBy("profile_id", "transfer_id", "had_kyc_contact", "verification_start_ts").agg(F.min("created_ts").alias("at"))
    weekly = firsts.groupBy("profile_id", F.floor(_weeks(F.col("at"))).cast("int").alias("week")).agg(
        F.count("transfer_id").alias("n"), F.min("at").alias("first_at")
    )
    # One entry per week with a movement; a movement without transfer id only tells the tenure.
    active = weekly.groupBy("profile_id").agg(F.min("first_at").alias("first_at"), F.collect_list(F.struct("week", "n")).alias("weeks"))
    covered = movements.agg(F.min("created_ts").alias("_begin"), F.max("created_ts").alias("_end"))
    profiles = exposure.select("profile_id", "had_kyc_contact", "verification_start_ts").join(active.hint("merge"), "profile_id", "left")
    # One row: the time that the movements cover.
    profiles = profiles.join(F.broadcast(covered)).select(
        "had_kyc_contact",
        flag(F.col("first_at") < F.col("verification_start_ts")).alias("is_existing_user"),
        F.ceil(_weeks(F.col("_begin"))).cast("int").alias("begin"),
        (F.floor(_weeks(F.col("_end"))) - 1).cast("int").alias("end"),
        "weeks",
    ).where("begin <= end")
    keys = ["had_kyc_contact", "is_existing_user", "week"]
    spans = profiles.groupBy("had_kyc_contact", "is_existing_user", "begin", "end").agg(F.count("*").alias("n"))
    observed = spans.withColumn("week", F.explode(F.sequence("begin", "end"))).groupBy(*keys).agg(F.sum("n").alias("observed"))
    sent = profiles.select("*", F.inline("weeks")).where("n > 0 and week between begin and end")
    sent = sent.groupBy(*keys).agg(F.count("*").alias("active"), F.sum("n").alias("transfers"))
    none = F.lit(0).cast("bigint")
    return observed.join(sent, keys, "left").select(
        *keys,
        "observed",
        F.coalesce("active", none).alias("active"),
        F.coalesce("transfers", none).alias("transfers"),
        (F.coalesce("transfers", none) / F.col("observed")).alias("transfers_per_profile"),
    )


def contact_topic_outcomes(exposure: DataFrame, cases: DataFrame, movements: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Score and conversion of respondents per topic of their support chats, against those without any chat.

    A topic is a detailed case topic with or without a virtual agent, as stored; null is a topic too. Respondents
    count once per topic. Converted are those with a valid movement on or after the survey day.
    """
    latest = valid_movements(movements).groupBy("profile_id").agg(F.to_date(F.max("created_ts")).alias("_latest"))
    outcomes = exposure.join(latest.hint("merge"), "profile_id", "left").select(
        "profile_id", "ces_score", "had_kyc_contact", flag(F.col("_latest") >= F.col("survey_date")).alias("_converted")
    )
    usual = outcomes.where("had_kyc_contact = 0").agg(F.avg("ces_score").alias("_score"), F.avg("_converted").alias("_rate"))
    topic = ["tier_three", "contains_virtual_agent"]
    contacts = exposure_contacts(exposure, cases, cfg).groupBy("profile_id", *topic).agg(F.count("*").alias("n"))
    topics = contacts.join(outcomes.hint("merge"), "profile_id").groupBy(*topic).agg(
        F.sum("n").alias("contacts"), F.count("*").alias("respondents"), F.avg("ces_score").alias("mean_score"), F.avg("_converted").alias("rate")
    )
    # One row: the respondents without a chat.
    return topics.join(F.broadcast(usual)).select(
        *topics.columns, (F.col("mean_score") - F.col("_score")).alias("score_gap"), (F.col("rate") - F.col("_rate")).alias("rate_gap")
    )
