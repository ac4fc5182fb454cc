"""Model-ready samples, design tables and the study's regression readouts.

Follow-on outcomes exclude the first transfer: count ``send_count - 1`` and value
``send_value - first_amount``, each capped above at its 95th percentile over the converters in
its sample. Designs hold an intercept, numeric terms, 0/1 platform dummies against the
alphabetically first level present, and product terms. The dummies are not expanded into columns: a design keeps the platform itself.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.distributions import significance
from cohortlab.operators import glm
from cohortlab.operators.glm import Fit, Levels
from cohortlab.operators.quantiles import group_quantiles

COEFFICIENT_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("coef", T.DoubleType()),
        T.StructField("std_err", T.DoubleType()),
        T.StructField("ratio", T.DoubleType()),
        T.StructField("pct_change", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
        T.StructField("significance", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)

def followon_caps(converters: DataFrame, q: float = 0.95) -> DataFrame:
    """The q-quantile caps of follow-on count (over f >= 0) and follow-on value (over v > 0).

    The quantile is exact (linear interpolation, as ``percentile``) but computed by
    ``group_quantiles``, so the distinct values of the whole table never meet in one task.
    """
    f = (F.col("send_count") - 1).cast("double")
    v = (F.col("send_value") - F.col("first_amount")).cast("double")
    rows = []
    for outcome, column, keep in (("count", f, f >= 0), ("value", v, v > 0)):
        found = group_quantiles(converters.filter(keep), [], column, {"cap": q}).collect()
        rows.append((outcome, int(found[0]["n"]), float(found[0]["cap"])) if found else (outcome, 0, None))
    return converters.sparkSession.createDataFrame(rows, "outcome string, n bigint, cap double")


def cap_values(caps: DataFrame) -> dict[str, float | None]:
    """The two caps as numbers: two rows, so they come to the driver as literals."""
    return {r["outcome"]: (float(r["cap"]) if r["cap"] is not None else None) for r in caps.collect()}


def winsorized_followon(converters: DataFrame, caps: dict[str, float | None]) -> DataFrame:
    """Per converter, follow-on count and value with the upper tail capped; only the upper tail moves."""
    f = (F.col("send_count") - 1).cast("bigint")
    v = (F.col("send_value") - F.col("first_amount")).cast("double")
    count_cap = F.lit(caps.get("count")).cast("double")
    value_cap = F.lit(caps.get("value")).cast("double")
    return converters.select(
        "profile_id",
        f.alias("followon_count"),
        F.when(f >= 0, F.least(f.cast("double"), count_cap)).alias("followon_count_w"),
        v.alias("followon_value"),
        F.when(v > 0, F.least(v, value_cap)).alias("followon_value_w"),
    )


@dataclass(frozen=True)
class Spec:
    """Terms of one model: numeric columns, whether to add a term per platform, and product terms."""

    numeric: tuple[str, ...]
    platform: bool = True
    products: tuple[tuple[str, str], ...] = ()


@dataclass(frozen=True)
class Design:
    """A design table (id, y, a double column per numeric term, the platform) with its terms and levels."""

    table: DataFrame
    terms: list[str]
    levels: Levels

    def fit(self, family: str, local_rows: int) -> Fit:
        return glm.fit(self.table, "y", self.terms, family, local_rows, levels=self.levels)


def design(df: DataFrame, y: str, spec: Spec, id_col: str = "profile_id") -> Design:
    """The design of one model.

    Rows with a null in y or any used source column are dropped first; the platform levels are
    those present in the remaining rows, of which any number will do.
    """
    used = [y, *spec.numeric] + (["platform"] if spec.platform else [])
    for a, b in spec.products:
        used += [a, b]
    rows = df.dropna(subset=list(dict.fromkeys(used)))
    columns = {"Intercept": F.lit(1.0)}
    columns |= {name: F.col(name).cast("double") for name in spec.numeric}
    columns |= {f"{a}:{b}": F.col(a).cast("double") * F.col(b).cast("double") for a, b in spec.products}
    levels = Levels()
    if spec.platform:
        levels = Levels("platform", tuple(sorted(r[0] for r in rows.select("platform").distinct().collect())[1:]))
    kept = [F.col(id_col), F.col(y).cast("double").alias("y"), *[c.alias(name) for name, c in columns.items()]]
    return Design(rows.select(*kept, *(["platform"] if spec.platform else [])), list(columns), levels)


def coefficient_rows(model: str, fit: Fit, drop_intercept: bool = False) -> list[tuple]:
    rows = []
    se = fit.std_err
    for term, b, s, p in zip(fit.terms, fit.coef, se, fit.p_values):
        if drop_intercept and term == "Intercept":
            continue
        b, s, p = float(b), float(s), float(p)
        rows.append((model, fit.family, term, b, s, math.exp(b), 100.0 * math.expm1(b), p, significance(p), int(fit.n)))
    return rows


def coefficient_table(spark: SparkSession, fits: Sequence[tuple[str, Fit]]) -> DataFrame:
    rows = [r for model, f in fits for r in coefficient_rows(model, f)]
    return spark.createDataFrame(rows, COEFFICIENT_SCHEMA)


def pct(b: float) -> float:
    return 100.0 * math.expm1(b)


def moderation_row(model: str, fit: Fit, focal: str, moderator: str) -> tuple:
    """Focal effect at moderator 0 and 1, interaction p, and which group's effect is stronger."""
    b = fit.get(focal)
    inter = fit.get(f"{focal}:{moderator}") or fit.get(f"{moderator}:{focal}")
    b_focal = b[0] if b else float("nan")
    b_int, p_int = inter if inter else (0.0, 1.0)
    at0, at1 = pct(b_focal), pct(b_focal + b_int)
    stronger = ("1" if at1 > at0 else "0") if p_int < 0.05 else "none"
    return (model, focal, moderator, at0, at1, p_int, stronger)


def long_design(model: Design, id_col: str = "profile_id") -> DataFrame:
    """Design rows as (id, term, value), with the outcome as term 'y'."""
    pairs = F.array(*[F.struct(F.lit(n).alias("term"), F.col(f"`{n}`").cast("double").alias("value")) for n in ["y", *model.terms]])
    if model.levels.values:
        levels = F.arrays_zip(F.lit(model.levels.terms).alias("term"), F.lit(list(model.levels.values)).alias("level"))
        dummies = F.transform(levels, lambda v: F.struct(v.term.alias("term"), (v.level == F.col("platform")).cast("double").alias("value")))
        pairs = F.concat(pairs, dummies)
    return model.table.select(F.col(id_col), F.explode(pairs).alias("_p")).select(id_col, "_p.term", "_p.value")


def probabilities(model: Design, fit: Fit) -> DataFrame:
    rows = glm.with_predictor(model.table, fit, model.levels)
    return rows.select("profile_id", F.col("y").cast("int").alias("converted"), (1.0 / (1.0 + F.exp(-F.col("_eta")))).alias("probability"))


def null_loglik_binary(k: float, n: float) -> float:
    if k <= 0 or k >= n:
        return 0.0
    r = k / n
    return k * math.log(r) + (n - k) * math.log(1 - r)
