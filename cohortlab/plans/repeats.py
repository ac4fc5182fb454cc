"""Repeat activity after the survey: transfer ordinals, gap to the second transfer, contact timing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.columns import days_between_dates, days_between_ts


def _dated(extract: DataFrame) -> DataFrame:
    return extract.filter(F.col("transaction_date").isNotNull())


def _transfer_order() -> Window:
    return Window.partitionBy("profile_id").orderBy(F.col("transaction_date").asc(), F.col("transfer_id").asc_nulls_last())


def transfer_ordinals(extract: DataFrame) -> DataFrame:
    """Number each profile's dated extract rows from 1 by date, then transfer id with nulls last.

    A window over a whole profile would put a heavy profile's rows in one task. Instead rows are
    counted per (profile, day); a running total over that reduced table gives each day the number
    of the profile's rows on earlier days, and rows are numbered within their (profile, day) only.
    """
    dated = _dated(extract).select("profile_id", "transfer_id", "transaction_date")
    per_day = dated.groupBy("profile_id", "transaction_date").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("profile_id").orderBy("transaction_date").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(
        "profile_id", "transaction_date", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    same_day = Window.partitionBy("profile_id", "transaction_date").orderBy(F.col("transfer_id").asc_nulls_last())
    return dated.join(offsets.hint("merge"), ["profile_id", "transaction_date"]).select(
        "profile_id",
        "transfer_id",
        "transaction_date",
        (F.col("_offset") + F.row_number().over(same_day)).cast("int").alias("ordinal"),
    )


def time_to_second_transfer(extract: DataFrame) -> DataFrame:
    """Days from each profile's first to second dated extract row; profiles with fewer are absent.

    Only the first two rows per profile are needed, so the rank filter is a literal ``<= 2``: the
    optimizer then keeps at most two rows per profile in every task before the shuffle, however
    many transfers a heavy profile has.
    """
    ranked = _dated(extract).withColumn("_rn", F.row_number().over(_transfer_order())).filter(F.col("_rn") <= 2)
    pairs = ranked.groupBy("profile_id").agg(
        F.any_value("had_kyc_contact").alias("had_kyc_contact"),
        F.any_value("ces_score").alias("ces_score"),
        F.max(F.when(F.col("_rn") == 1, F.col("transaction_date"))).alias("first_txn_date"),
        F.max(F.when(F.col("_rn") == 2, F.col("transaction_date"))).alias("second_txn_date"),
    )
    return pairs.filter(F.col("second_txn_date").isNotNull()).select(
        "profile_id",
        "had_kyc_contact",
        "ces_score",
        "first_txn_date",
        "second_txn_date",
        days_between_dates(F.col("first_txn_date"), F.col("second_txn_date")).alias("days_to_2nd"),
    )


def contact_timing(cohort: DataFrame) -> DataFrame:
    """Fractional days from anchor to first contact and from last contact to the survey."""
    return cohort.filter(F.col("had_kyc_contact") == 1).select(
        "profile_id",
        "kyc_contact_count",
        days_between_ts(F.col("verification_start_ts"), F.col("first_kyc_contact_ts")).alias("days_to_first_contact"),
        days_between_ts(F.col("last_kyc_contact_ts"), F.col("survey_ts")).alias("days_last_contact_to_survey"),
    )
