"""Declared schemas of the four raw sources.

Times are wall-clock timestamps without zone (``timestamp_ntz``). Reading with these schemas, never
inferred ones, keeps a changed upstream type from silently changing results.
"""

from __future__ import annotations

from pyspark.sql import types as T

FEEDBACK_MESSAGES = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("source_partition", T.IntegerType()),
        T.StructField("source_offset", T.LongType()),
        T.StructField("published_ts", T.TimestampNTZType()),
        T.StructField("ingested_ts", T.TimestampNTZType()),
        T.StructField("message", T.StringType()),
    ]
)

VERIFICATION_ATTEMPTS = T.StructType(
    [
        T.StructField("verification_id", T.LongType()),
        T.StructField("profile_id", T.LongType()),
        T.StructField("created_ts", T.TimestampNTZType()),
        T.StructField("check_type", T.StringType()),
        T.StructField("outcome", T.StringType()),
    ]
)

SUPPORT_CASES = T.StructType(
    [
        T.StructField("case_id", T.LongType()),
        T.StructField("profile_id", T.StringType()),
        T.StructField("created_ts", T.TimestampNTZType()),
        T.StructField("first_contact_channel", T.StringType()),
        T.StructField("profile_type", T.StringType()),
        T.StructField("tier_one", T.StringType()),
        T.StructField("tier_three", T.StringType()),
        T.StructField("contains_virtual_agent", T.BooleanType()),
    ]
)

MONEY_MOVEMENTS = T.StructType(
    [
        T.StructField("movement_id", T.LongType()),
        T.StructField("profile_id", T.LongType()),
        T.StructField("transfer_id", T.LongType()),
        T.StructField("created_ts", T.TimestampNTZType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("is_successful", T.BooleanType()),
        T.StructField("aggregation_type", T.StringType()),
        T.StructField("loaded_ts", T.TimestampNTZType()),
    ]
)

SOURCES: dict[str, T.StructType] = {
    "feedback_messages": FEEDBACK_MESSAGES,
    "verification_attempts": VERIFICATION_ATTEMPTS,
    "support_cases": SUPPORT_CASES,
    "money_movements": MONEY_MOVEMENTS,
}

# The declared layout of the cohort extract, also the CSV export's header and column types.
EXTRACT = T.StructType(
    [
        T.StructField("profile_id", T.LongType()),
        T.StructField("had_kyc_contact", T.IntegerType()),
        T.StructField("ces_score", T.IntegerType()),
        T.StructField("ces_comment", T.StringType()),
        T.StructField("survey_date", T.DateType()),
        T.StructField("platform", T.StringType()),
        T.StructField("verification_start_ts", T.TimestampNTZType()),
        T.StructField("kyc_contact_count", T.LongType()),
        T.StructField("first_kyc_contact_ts", T.TimestampNTZType()),
        T.StructField("last_kyc_contact_ts", T.TimestampNTZType()),
        T.StructField("is_existing_user", T.IntegerType()),
        T.StructField("pre_verif_txn_count", T.LongType()),
        T.StructField("transfer_id", T.LongType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("amount", T.DecimalType(18, 2)),
    ]
)

# Columns of the extract that a CSV load may lack; they load as nulls.
EXTRACT_OPTIONAL = ("pre_verif_txn_count",)
