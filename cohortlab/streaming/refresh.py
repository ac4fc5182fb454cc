"""Scheduled refresh of the cohort extract as sources land, resuming after a failed or stopped run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.config import StudyConfig
from cohortlab.functions.messages import parse_messages
from cohortlab.plans import cohort as C
from cohortlab.session import persist
from cohortlab.sources.tables import Sources
from cohortlab.streaming.tables import _committed_children


def landed_by(sources: Sources, end: dt.datetime) -> Sources:
    """The sources as they stood at ``end``: rows whose landing (or, lacking one, event) time is earlier."""
    limit = F.lit(end.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return Sources(
        feedback_messages=sources.feedback_messages.filter(F.col("ingested_ts") < limit),
        verification_attempts=sources.verification_attempts.filter(F.col("created_ts") < limit),
        support_cases=sources.support_cases.filter(F.col("created_ts") < limit),
        money_movements=sources.money_movements.filter(F.col("loaded_ts") < limit),
    )


def write_extract_as_of(sources: Sources, cfg: StudyConfig, path: str) -> None:
    """Build the cohort extract from ``sources`` and write it to ``path``.

    The anchored respondents and the cohort are each read more than once, so they are kept while
    the extract is built and released once it is written.
    """
    responses = C.survey_responses(parse_messages(sources.feedback_messages), cfg)
    anchored = persist(C.anchored_exposure(responses, sources.verification_attempts, sources.support_cases, cfg))
    cohort = persist(C.balanced_cohort(anchored, cfg))
    try:
        rows = cohort.count()
        prior = C.prior_activity(cohort, sources.money_movements, cfg, rows)
        post = C.post_survey_transfers(cohort, sources.money_movements, cfg, rows)
        C.sort_extract(C.cohort_extract(cohort, prior, post)).write.mode("overwrite").parquet(path)
    finally:
        cohort.unpersist()
        anchored.unpersist()


def refresh_daily(
    spark: SparkSession, sources: Sources, days: list[dt.date], state_dir: str, cfg: StudyConfig | None = None
) -> DataFrame:
    """Write the extract as of the end of each day in ``days`` that is not yet done; return the latest.

    A day counts as done once its folder has the writer's success marker, so a rerun after a
    failure or stop redoes only the unfinished days, and redoing a day overwrites its own folder.
    """
    cfg = cfg or StudyConfig()
    done = set(_committed_children(spark, state_dir, "day="))
    for day in sorted(days):
        key = int(day.strftime("%Y%m%d"))
        if key in done:
            continue
        end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        write_extract_as_of(landed_by(sources, end), cfg, f"{state_dir}/day={key}")
    latest = int(max(days).strftime("%Y%m%d"))
    return spark.read.parquet(f"{state_dir}/day={latest}")
