"""Descriptive tables of the cohort: counts, rates, means and exact medians by arm, band and tenure.

All inputs are the persisted per-profile rollup (or its converters). Each table is one grouped
aggregation; cells that must always appear are built from a fixed domain and left-joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.columns import days_between_ts, round_half_even, score_band
from cohortlab.operators.quantiles import group_quantiles


def _rate(num: str, den: str):
    return (F.col(num).cast("double") / F.col(den).cast("double"))


def arm_headline(rollup: DataFrame) -> DataFrame:
    """Per arm (both always): profiles, mean score, converters, median transfer count among converters."""
    cells = rollup.groupBy("had_kyc_contact").agg(
        F.count(F.lit(1)).alias("profiles"),
        F.avg("ces_score").alias("mean_score"),
        F.sum("converted").cast("bigint").alias("converters"),
        F.median(F.when(F.col("converted") == 1, F.col("send_count"))).cast("double").alias("median_transfers"),
    )
    grid = _domain(rollup.sparkSession, had_kyc_contact=[0, 1])
    return grid.join(cells, "had_kyc_contact", "left").select(
        "had_kyc_contact",
        F.coalesce(F.col("profiles"), F.lit(0)).cast("bigint").alias("profiles"),
        "mean_score",
        F.coalesce(F.col("converters"), F.lit(0)).cast("bigint").alias("converters"),
        "median_transfers",
    )


def conversion_by_contact(rollup: DataFrame) -> DataFrame:
    return (
        rollup.groupBy("had_kyc_contact")
        .agg(F.count(F.lit(1)).alias("profiles"), F.sum("converted").cast("bigint").alias("converters"))
        .withColumn("rate", _rate("converters", "profiles"))
    )


def conversion_by_tenure_contact(rollup: DataFrame) -> DataFrame:
    """Conversion per arm within each tenure, with the contacted-minus-control gap of that tenure."""
    cells = (
        rollup.groupBy("is_existing_user", "had_kyc_contact")
        .agg(F.count(F.lit(1)).alias("profiles"), F.sum("converted").cast("bigint").alias("converters"))
        .withColumn("rate", _rate("converters", "profiles"))
    )
    gaps = cells.groupBy("is_existing_user").agg(
        (
            F.max(F.when(F.col("had_kyc_contact") == 1, F.col("rate")))
            - F.max(F.when(F.col("had_kyc_contact") == 0, F.col("rate")))
        ).alias("rate_gap")
    )
    return cells.join(gaps, "is_existing_user").select(
        "is_existing_user", "had_kyc_contact", "profiles", "converters", "rate", "rate_gap"
    )


def survey_month_summary(rollup: DataFrame) -> DataFrame:
    return (
        rollup.groupBy("survey_month", "had_kyc_contact")
        .agg(
            F.count(F.lit(1)).alias("profiles"),
            F.avg("ces_score").alias("mean_score"),
            F.sum("converted").cast("bigint").alias("converters"),
        )
        .withColumn("rate", _rate("converters", "profiles"))
        .select("survey_month", "had_kyc_contact", "profiles", "mean_score", "converters", "rate")
    )


def conversion_by_survey_month(rollup: DataFrame) -> DataFrame:
    """Conversion rate per survey month and contact arm, with the month's gap between the arms (null with one arm)."""
    rates = survey_month_summary(rollup)
    arms = [F.max(F.when(F.col("had_kyc_contact") == arm, F.col("rate"))) for arm in (1, 0)]
    gaps = rates.groupBy("survey_month").agg((arms[0] - arms[1]).alias("rate_gap"))
    return rates.join(gaps, "survey_month").select("survey_month", "had_kyc_contact", F.col("profiles").alias("n"), "rate", "rate_gap")


def cohort_overview(rollup: DataFrame) -> DataFrame:
    """Headline counts as long rows (measure, level, value), in one pass over the rollup."""
    arm = F.col("had_kyc_contact").cast("string")
    parts = [
        rollup.agg(F.count(F.lit(1)).cast("double").alias("value"))
        .filter(F.col("value") > 0)
        .select(F.lit("profiles").alias("measure"), F.lit("all").alias("level"), "value"),
        rollup.filter(F.col("platform").isNotNull())
        .groupBy("platform")
        .agg(F.count(F.lit(1)).cast("double").alias("value"))
        .select(F.lit("platform").alias("measure"), F.col("platform").alias("level"), "value"),
        rollup.groupBy(arm.alias("level"))
        .agg(F.count(F.lit(1)).cast("double").alias("value"))
        .select(F.lit("had_kyc_contact").alias("measure"), "level", "value"),
        rollup.groupBy(F.col("is_existing_user").cast("string").alias("level"))
        .agg(F.count(F.lit(1)).cast("double").alias("value"))
        .select(F.lit("is_existing_user").alias("measure"), "level", "value"),
        rollup.agg(F.count(F.lit(1)).alias("n"), F.sum("converted").cast("double").alias("value"))
        .filter(F.col("n") > 0)
        .select(F.lit("converters").alias("measure"), F.lit("all").alias("level"), "value"),
        rollup.filter(F.col("had_kyc_contact") == 1)
        .agg(F.avg("kyc_contact_count").alias("value"), F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 0)
        .select(F.lit("mean_kyc_contact_count").alias("measure"), F.lit("contacted").alias("level"), "value"),
        rollup.groupBy(arm.alias("level"))
        .agg(F.avg("ces_score").alias("value"))
        .select(F.lit("mean_ces_score").alias("measure"), "level", "value"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def score_by_contact(converters: DataFrame) -> DataFrame:
    return converters.groupBy("had_kyc_contact").agg(
        F.count(F.lit(1)).alias("converters"),
        F.count("ces_score").alias("scored"),
        F.avg("ces_score").alias("mean_score"),
        F.median("ces_score").cast("double").alias("median_score"),
    )


def transfers_by_score_contact(converters: DataFrame) -> DataFrame:
    """Median transfer count per arm, and per (score, arm) for scored converters."""
    arm = converters.groupBy("had_kyc_contact").agg(
        F.median("send_count").cast("double").alias("median_send_count"), F.count(F.lit(1)).alias("n")
    )
    cell = (
        converters.filter(F.col("ces_score").isNotNull())
        .groupBy("had_kyc_contact", "ces_score")
        .agg(F.median("send_count").cast("double").alias("median_send_count"), F.count(F.lit(1)).alias("n"))
    )
    return arm.select(
        F.lit("arm").alias("grain"), "had_kyc_contact", F.lit(None).cast("int").alias("ces_score"), "median_send_count", "n"
    ).unionByName(cell.select(F.lit("score_arm").alias("grain"), "had_kyc_contact", "ces_score", "median_send_count", "n"))


def _with_median(cells: DataFrame, rows: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """``cells`` with the exact median of ``value`` per group of ``keys`` joined on, null-safely.

    For continuous values, where a group's distinct values would not fit one task; see
    ``group_quantiles``. A group without values gets null.
    """
    med = group_quantiles(rows, keys, value, {name: 0.5}).drop("n").alias("_m")
    cond = None
    for k in keys:
        term = F.col(f"_c.{k}").eqNullSafe(F.col(f"_m.{k}"))
        cond = term if cond is None else cond & term
    return cells.alias("_c").join(med, cond, "left").select("_c.*", F.col(f"_m.{name}").alias(name))


def band_contact_summary(converters: DataFrame, high_min: int = 6) -> DataFrame:
    banded = converters.withColumn("ces_band", score_band(F.col("ces_score"), high_min)).withColumn(
        "_value", F.col("send_value").cast("double")
    )
    cells = banded.groupBy("had_kyc_contact", "ces_band").agg(
        F.avg("send_count").alias("mean_count"),
        F.median("send_count").cast("double").alias("median_count"),
        F.avg("_value").alias("mean_value"),
        F.count(F.lit(1)).alias("n"),
    )
    return _with_median(cells, banded, ["had_kyc_contact", "ces_band"], "_value", "median_value").select(
        "had_kyc_contact", "ces_band", "mean_count", "median_count", "mean_value", "median_value", "n"
    )


def _domain(spark: SparkSession, **levels: list) -> DataFrame:
    """Every combination of the given levels: a fixed, data-independent grid of cells."""
    df = spark.range(1).select()
    for name, values in levels.items():
        df = df.withColumn(name, F.explode(F.array(*[F.lit(v) for v in values])))
    return df


def score_distribution(converters: DataFrame, scores: list[int] | None = None) -> DataFrame:
    """Share of each score among an arm's scored converters; absent scores are 0, an unscored arm null."""
    scores = scores or list(range(1, 8))
    spark = converters.sparkSession
    scored = converters.filter(F.col("ces_score").isNotNull())
    counts = scored.groupBy("had_kyc_contact", "ces_score").agg(F.count(F.lit(1)).alias("k"))
    totals = scored.groupBy("had_kyc_contact").agg(F.count(F.lit(1)).alias("total"))
    grid = _domain(spark, had_kyc_contact=[0, 1], ces_score=scores)
    return (
        grid.join(counts, ["had_kyc_contact", "ces_score"], "left")
        .join(totals, "had_kyc_contact", "left")
        .select(
            "had_kyc_contact",
            "ces_score",
            F.when(F.col("total") > 0, F.coalesce(F.col("k"), F.lit(0)).cast("double") / F.col("total")).alias("share"),
        )
    )


def tenure_contact_summary(converters: DataFrame) -> DataFrame:
    user_type = F.when(F.col("is_existing_user") == 0, F.lit("New")).when(F.col("is_existing_user") == 1, F.lit("Existing"))
    contact = F.when(F.col("had_kyc_contact") == 0, F.lit("No contact")).when(F.col("had_kyc_contact") == 1, F.lit("Contacted"))
    return (
        converters.groupBy(user_type.alias("user_type"), contact.alias("contact"))
        .agg(
            F.count_distinct("profile_id").alias("n"),
            F.avg("ces_score").alias("mean_ces"),
            F.median("send_count").cast("double").alias("median_followon"),
            F.avg("send_count").alias("mean_followon"),
        )
        .select(
            "user_type",
            "contact",
            "n",
            round_half_even(F.col("mean_ces"), 2).alias("mean_ces"),
            round_half_even(F.col("median_followon"), 2).alias("median_followon"),
            round_half_even(F.col("mean_followon"), 2).alias("mean_followon"),
        )
    )


def band_contact_tenure_medians(converters: DataFrame, high_min: int = 6) -> DataFrame:
    """Median count and value in all eight band x arm x tenure cells; empty cells have n 0."""
    spark = converters.sparkSession
    keys = ["ces_band", "had_kyc_contact", "is_existing_user"]
    banded = converters.withColumn("ces_band", score_band(F.col("ces_score"), high_min)).withColumn(
        "_value", F.col("send_value").cast("double")
    )
    cells = banded.groupBy(*keys).agg(
        F.median("send_count").cast("double").alias("median_count"),
        F.count_distinct("profile_id").alias("n"),
    )
    cells = _with_median(cells, banded, keys, "_value", "median_value")
    grid = _domain(spark, ces_band=[">5", "<=5"], had_kyc_contact=[0, 1], is_existing_user=[0, 1])
    return grid.join(cells, ["ces_band", "had_kyc_contact", "is_existing_user"], "left").select(
        "ces_band",
        "had_kyc_contact",
        "is_existing_user",
        "median_count",
        "median_value",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def contact_dose_response(rollup: DataFrame) -> DataFrame:
    """Conversion and follow-on count by number of contacts (0, 1, 2, 3+; all always), to see whether effects grow."""
    count = F.col("kyc_contact_count")
    followon = F.when((F.col("converted") == 1) & (F.col("send_count") >= 1), F.col("send_count") - 1)
    cells = rollup.groupBy(F.when(count >= 3, "3+").otherwise(count.cast("string")).alias("contacts")).agg(
        F.count(F.lit(1)).alias("profiles"),
        F.sum("converted").cast("bigint").alias("converters"),
        F.avg(followon).alias("mean_followon"),
        F.median(followon).cast("double").alias("median_followon"),
    )
    return _domain(rollup.sparkSession, contacts=["0", "1", "2", "3+"]).join(cells, "contacts", "left").select(
        "contacts",
        F.coalesce("profiles", F.lit(0)).cast("bigint").alias("profiles"),
        F.coalesce("converters", F.lit(0)).cast("bigint").alias("converters"),
        _rate("converters", "profiles").alias("rate"),
        "mean_followon",
        "median_followon",
    )


def exposure_lag_summary(cohort: DataFrame, high_min: int = 6) -> DataFrame:
    """Days from the first contact to the survey per arm and score band; controls have no lag, so nulls."""
    keys = ["had_kyc_contact", "ces_band"]
    lags = cohort.select(
        "had_kyc_contact",
        score_band(F.col("ces_score"), high_min).alias("ces_band"),
        days_between_ts(F.col("first_kyc_contact_ts"), F.col("survey_ts")).alias("lag"),
    )
    cells = lags.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("profiles"),
        F.avg("lag").alias("mean_days"),
        F.min("lag").alias("min_days"),
        F.max("lag").alias("max_days"),
    )
    quartiles = group_quantiles(lags, keys, "lag", {"q1_days": 0.25, "median_days": 0.5, "q3_days": 0.75})
    return cells.join(quartiles, keys, "left").select(
        *keys, "profiles", "mean_days", "min_days", "q1_days", "median_days", "q3_days", "max_days"
    )


def time_to_first_transfer_summary(converters: DataFrame) -> DataFrame:
    t = F.col("time_to_first_transfer")
    return converters.groupBy("had_kyc_contact").agg(
        F.count(t).alias("n"),
        F.avg(t).alias("mean_days"),
        F.median(t).cast("double").alias("median_days"),
        F.min(t).alias("min_days"),
        F.max(t).alias("max_days"),
    )


def repeat_rate_by_arm(converters: DataFrame, second: DataFrame) -> DataFrame:
    flagged = converters.join(second.select("profile_id").withColumn("_r", F.lit(1)).hint("merge"), "profile_id", "left")
    return (
        flagged.groupBy("had_kyc_contact")
        .agg(F.count(F.lit(1)).alias("converters"), F.count("_r").alias("repeaters"))
        .withColumn("repeat_rate", _rate("repeaters", "converters"))
    )
