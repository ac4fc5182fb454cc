"""Incremental jobs over landing folders of raw rows.

Each job reads a folder of Parquet files as a stream with the source's declared schema, keeps its
progress and operator state in a checkpoint folder, and writes through ``foreachBatch`` into tables
that a replayed batch overwrites (see ``tables``). Stopping a job at any point and starting it again
with the same checkpoint resumes after the last completed batch: no row is lost or applied twice.
No watermark is set, so no row is ever dropped for arriving late; state is kept per key (message,
profile or transfer), which is the size of the result tables themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.config import StudyConfig
from cohortlab.functions.columns import valid_movement
from cohortlab.functions.messages import parse_messages
from cohortlab.plans import cohort as C
from cohortlab.plans.outcomes import ROLLUP_COLUMNS, profile_rollup
from cohortlab.plans.population import feedback_quarantine as quarantine_rows
from cohortlab.sources.schemas import FEEDBACK_MESSAGES, MONEY_MOVEMENTS, SUPPORT_CASES
from cohortlab.streaming.tables import AppendTable, KeyedTable

PARSED_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("ingested_ts", T.TimestampNTZType()),
        T.StructField("survey", T.StringType()),
        T.StructField("profile_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("submitted_ts", T.TimestampNTZType()),
        T.StructField("ces_score", T.IntegerType()),
        T.StructField("ces_comment", T.StringType()),
        T.StructField("platform", T.StringType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("ingested_ts", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("profile_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("ces_score", T.IntegerType()),
        T.StructField("ces_comment", T.StringType()),
        T.StructField("survey_ts", T.TimestampNTZType()),
        T.StructField("survey_date", T.DateType()),
        T.StructField("platform", T.StringType()),
    ]
)

CONTACT_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("profile_id", T.LongType()),
        T.StructField("kyc_contact_count", T.LongType()),
        T.StructField("first_kyc_contact_ts", T.TimestampNTZType()),
        T.StructField("last_kyc_contact_ts", T.TimestampNTZType()),
    ]
)

PAIR_SCHEMA = T.StructType(
    [
        T.StructField("profile_id", T.LongType()),
        T.StructField("transfer_id", T.LongType()),
        T.StructField("first_ts", T.TimestampNTZType()),
        T.StructField("vol", T.DecimalType(28, 2)),
    ]
)

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("profile_id", T.LongType()),
        T.StructField("tot_transfers", T.LongType()),
        T.StructField("first_transaction_date", T.DateType()),
        T.StructField("tot_vol", T.DecimalType(28, 2)),
    ]
)


@dataclass(frozen=True)
class StreamPaths:
    """Where a job reads landed files, keeps its checkpoint and writes its tables."""

    landing: str
    checkpoint: str
    output: str


def _read_landing(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _run(query_builder, checkpoint: str, available_now: bool = True):
    """Start a foreachBatch query; with ``available_now`` process what has landed, then stop."""
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# Parsed-message ingest ---------------------------------------------------------------------------


def ingest_feedback(spark: SparkSession, paths: StreamPaths, files_per_batch: int | None = 1, available_now: bool = True):
    """Parse landed messages once, drop redeliveries, append parsed rows and quarantine bad ones.

    Redeliveries are removed by streaming deduplication on message_id, whose state lives in the
    checkpoint, so a copy landing in a later batch, or after a restart, is still recognised.
    """
    parsed_table = AppendTable(f"{paths.output}/parsed", PARSED_SCHEMA)
    quarantine_table = AppendTable(f"{paths.output}/quarantine", QUARANTINE_SCHEMA)
    stream = _read_landing(spark, paths.landing, FEEDBACK_MESSAGES, files_per_batch).dropDuplicates(["message_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_messages(batch).persist()
        parsed_table.write(
            parsed.filter(F.col("is_object")).select(*[f.name for f in PARSED_SCHEMA.fields]), batch_id
        )
        quarantine_table.write(quarantine_rows(parsed), batch_id)
        parsed.unpersist()

    return _run(stream.writeStream.foreachBatch(write), paths.checkpoint, available_now)


def parsed_feedback(spark: SparkSession, output: str) -> DataFrame:
    return AppendTable(f"{output}/parsed", PARSED_SCHEMA).read(spark)


def quarantined_feedback(spark: SparkSession, output: str) -> DataFrame:
    return AppendTable(f"{output}/quarantine", QUARANTINE_SCHEMA).read(spark)


# First response per profile --------------------------------------------------------------------


def maintain_responses(
    spark: SparkSession, paths: StreamPaths, cfg: StudyConfig | None = None, files_per_batch: int | None = 1, available_now: bool = True
):
    """Keep the first qualifying response per profile as messages land, late ones included.

    The stateful aggregation holds, per profile, the minimum of (submitted time, message id,
    fields): a late message with an earlier time replaces the kept one, and a redelivered copy
    cannot change a minimum. Update mode emits only changed profiles, merged by profile_id.
    """
    cfg = cfg or StudyConfig()
    table = KeyedTable(f"{paths.output}/responses", RESPONSE_SCHEMA, ["profile_id"])
    parsed = parse_messages(_read_landing(spark, paths.landing, FEEDBACK_MESSAGES, files_per_batch))
    firsts = C.survey_responses(parsed, cfg)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id)

    return _run(firsts.writeStream.outputMode("update").foreachBatch(write), paths.checkpoint, available_now)


def current_responses(spark: SparkSession, output: str) -> DataFrame:
    return KeyedTable(f"{output}/responses", RESPONSE_SCHEMA, ["profile_id"]).read(spark)


# Running contact counts ------------------------------------------------------------------------


def maintain_contact_counts(
    spark: SparkSession, paths: StreamPaths, cfg: StudyConfig | None = None, files_per_batch: int | None = 1, available_now: bool = True
):
    """Per-profile exposure contact counts since the cutoff, updated as support cases land."""
    cfg = cfg or StudyConfig()
    table = KeyedTable(f"{paths.output}/contact_counts", CONTACT_COUNT_SCHEMA, ["profile_id"])
    cases = C.contact_cases(_read_landing(spark, paths.landing, SUPPORT_CASES, files_per_batch), cfg)
    counts = (
        cases.filter(F.col("profile_id").isNotNull() & (F.col("created_ts") >= F.lit(cfg.cutoff_literal).cast("timestamp_ntz")))
        .groupBy("profile_id")
        .agg(
            F.count(F.lit(1)).alias("kyc_contact_count"),
            F.min("created_ts").alias("first_kyc_contact_ts"),
            F.max("created_ts").alias("last_kyc_contact_ts"),
        )
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id)

    return _run(counts.writeStream.outputMode("update").foreachBatch(write), paths.checkpoint, available_now)


def current_contact_counts(spark: SparkSession, output: str) -> DataFrame:
    return KeyedTable(f"{output}/contact_counts", CONTACT_COUNT_SCHEMA, ["profile_id"]).read(spark)


# Movement totals -------------------------------------------------------------------------------


def maintain_movement_totals(
    spark: SparkSession, paths: StreamPaths, cfg: StudyConfig | None = None, files_per_batch: int | None = 1, available_now: bool = True
):
    """Per-profile transfer totals since the cutoff, updated as movement rows land.

    A distinct count cannot be a streaming aggregate, so the state is kept one level down: per
    (profile, transfer) the earliest time and the volume, as a streaming aggregation. Each batch
    merges its changed transfers into a transfer table and then re-totals only the profiles it
    touched, so a late row with an earlier time moves the first date back and repeated legs of a
    transfer count it once.
    """
    cfg = cfg or StudyConfig()
    pairs = KeyedTable(f"{paths.output}/transfers", PAIR_SCHEMA, ["profile_id", "transfer_id"])
    totals = KeyedTable(f"{paths.output}/totals", TOTALS_SCHEMA, ["profile_id"])
    rows = _read_landing(spark, paths.landing, MONEY_MOVEMENTS, files_per_batch)
    valid = rows.filter(
        valid_movement(F.col("is_successful"), F.col("aggregation_type"))
        & F.col("profile_id").isNotNull()
        & (F.col("created_ts") >= F.lit(cfg.cutoff_literal).cast("timestamp_ntz"))
    )
    per_transfer = valid.groupBy("profile_id", "transfer_id").agg(
        F.min("created_ts").alias("first_ts"), F.sum("amount").cast("decimal(28,2)").alias("vol")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        pairs.upsert(batch, batch_id)
        touched = batch.select("profile_id").distinct()
        current = pairs.read(spark).join(touched, "profile_id", "left_semi")
        retotalled = current.groupBy("profile_id").agg(
            F.count("transfer_id").alias("tot_transfers"),
            F.to_date(F.min("first_ts")).alias("first_transaction_date"),
            F.sum("vol").cast("decimal(28,2)").alias("tot_vol"),
        )
        totals.upsert(retotalled, batch_id)
        batch.unpersist()

    return _run(per_transfer.writeStream.outputMode("update").foreachBatch(write), paths.checkpoint, available_now)


def current_movement_totals(spark: SparkSession, output: str) -> DataFrame:
    return KeyedTable(f"{output}/totals", TOTALS_SCHEMA, ["profile_id"]).read(spark)


# Per-profile outcomes --------------------------------------------------------------------------


def _rollup_schema(spark: SparkSession, cohort: DataFrame) -> T.StructType:
    empty = cohort.limit(0)
    movements = spark.createDataFrame([], MONEY_MOVEMENTS)
    cfg = StudyConfig()
    return _outcomes(empty, movements, cfg).schema


def _outcomes(cohort: DataFrame, movements: DataFrame, cfg: StudyConfig, cohort_rows: int | None = None) -> DataFrame:
    prior = C.prior_activity(cohort, movements, cfg, cohort_rows)
    post = C.post_survey_transfers(cohort, movements, cfg, cohort_rows)
    return profile_rollup(C.cohort_extract(cohort, prior, post)).select(*ROLLUP_COLUMNS)


def maintain_outcomes(
    spark: SparkSession,
    cohort: DataFrame,
    paths: StreamPaths,
    landed: str,
    cfg: StudyConfig | None = None,
    files_per_batch: int | None = 1,
    available_now: bool = True,
):
    """Keep the per-profile outcome table current as movement rows land, late rows included.

    ``cohort`` is the balanced cohort (from the other three sources). Every batch finds the cohort
    profiles its rows touch, recomputes their outcomes from all rows landed so far under
    ``landed`` (the landing folder itself, read as a table), and merges them by profile_id. The
    first batch also writes every cohort profile, so profiles that never move money are present.
    """
    cfg = cfg or StudyConfig()
    schema = _rollup_schema(spark, cohort)
    table = KeyedTable(f"{paths.output}/outcomes", schema, ["profile_id"])
    stream = _read_landing(spark, paths.landing, MONEY_MOVEMENTS, files_per_batch).select("profile_id")
    cohort_ids = cohort.select("profile_id")
    # Every batch's members are a subset of the cohort, so its size bounds theirs: within the
    # broadcast limit, the members are broadcast and the landed movements are never shuffled.
    cohort_rows = cohort.count()

    def write(batch: DataFrame, batch_id: int) -> None:
        touched = batch.select("profile_id").distinct().join(cohort_ids, "profile_id", "left_semi")
        if not [v for v in table.versions(spark) if v < batch_id]:
            touched = cohort_ids
        members = cohort.join(touched, "profile_id", "left_semi")
        so_far = spark.read.schema(MONEY_MOVEMENTS).option("recursiveFileLookup", "true").parquet(landed)
        table.upsert(_outcomes(members, so_far, cfg, cohort_rows), batch_id)

    return _run(stream.writeStream.foreachBatch(write), paths.checkpoint, available_now)


def current_outcomes(spark: SparkSession, output: str, cohort: DataFrame) -> DataFrame:
    return KeyedTable(f"{output}/outcomes", _rollup_schema(spark, cohort), ["profile_id"]).read(spark)


__all__ = [
    "StreamPaths",
    "current_contact_counts",
    "current_movement_totals",
    "current_outcomes",
    "current_responses",
    "ingest_feedback",
    "maintain_contact_counts",
    "maintain_movement_totals",
    "maintain_outcomes",
    "maintain_responses",
    "parsed_feedback",
    "quarantined_feedback",
]
