"""Per-profile outcomes rolled up from the extract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import days_between_dates, flag

PROFILE_COLUMNS = [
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
]

ROLLUP_COLUMNS = ["profile_id"] + PROFILE_COLUMNS + [
    "first_transaction_date",
    "first_amount",
    "send_count",
    "send_value",
    "time_to_first_transfer",
    "survey_month",
    "converted",
]


def _transfer_sums() -> list[Column]:
    """Aggregates over the transfers of one profile."""
    order = F.struct(F.col("transaction_date"), F.col("transfer_id").isNull(), F.col("transfer_id"))
    return [
        F.min("transaction_date").alias("first_transaction_date"),
        F.min_by("amount", F.when(F.col("amount").isNotNull(), order)).alias("first_amount"),
        F.count_distinct("transfer_id").alias("send_count"),
        F.sum("amount").alias("send_value"),
    ]


def profile_rollup(extract: DataFrame) -> DataFrame:
    """One row per profile with conversion, first transfer, transfer count and value.

    The profile columns are constant within a profile, so they are carried with ``any_value``
    instead of widening the grouping key. The first amount is the first non-null amount by
    transfer date, then transfer id with nulls last. A profile whose only transfer id is null
    converts with a count of 0.
    """
    return _outcomes(extract.groupBy("profile_id").agg(*[F.any_value(c).alias(c) for c in PROFILE_COLUMNS], *_transfer_sums()))


def rolled_up(cohort: DataFrame, prior: DataFrame, post: DataFrame) -> DataFrame:
    """``profile_rollup`` of the extract of these tables, each of one row per profile but ``post``.

    Transfers are summed up before they meet their profile, so one with very many of them is one row in the join.
    """
    sums = post.groupBy("profile_id").agg(*_transfer_sums())
    return _outcomes(cohort.join(prior.hint("merge"), "profile_id", "left").join(sums.hint("merge"), "profile_id", "left"))


def _outcomes(rolled: DataFrame) -> DataFrame:
    return rolled.select(
        "profile_id",
        *PROFILE_COLUMNS,
        "first_transaction_date",
        "first_amount",
        F.coalesce("send_count", F.lit(0)).cast("bigint").alias("send_count"),
        F.coalesce("send_value", F.lit(0)).cast("decimal(28,2)").alias("send_value"),
        days_between_dates(F.col("survey_date"), F.col("first_transaction_date")).alias("time_to_first_transfer"),
        F.trunc("survey_date", "month").alias("survey_month"),
        flag(F.col("first_transaction_date").isNotNull()).alias("converted"),
    )
