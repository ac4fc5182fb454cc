"""Column expressions that read the semi-structured survey messages.

Each message is parsed once into a ``VARIANT`` and every field is taken from that value, so the JSON
text is scanned a single time per row whatever the number of fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ISO-8601 date and time: separator T or space, optional fraction, optional trailing Z.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?Z?\z"


def parse_json_object(text: Column) -> Column:
    """The message as a VARIANT when it is one valid JSON object, else null.

    The parser stops after the first value, so the text is read as the first element of an array that
    must go on with the closing mark alone: anything after the object then breaks the array's shape. The mark is
    a hash of the text, which no text can hold of itself.
    """
    mark = F.md5(text)
    v = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    alone = (F.try_variant_get(v, "$[1]", "string") == mark) & F.try_variant_get(v, "$[2]", "variant").isNull()
    first = F.try_variant_get(v, "$[0]", "variant")
    return F.when(alone & F.schema_of_variant(first).startswith("OBJECT"), first)


def _member(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def _json_text(v: Column, path: str) -> Column:
    """The member written back as JSON text: numbers bare, strings quoted, null as 'null'."""
    return F.to_json(_member(v, path))


def whole_number(v: Column, path: str) -> Column:
    """A member that is a whole number or a string of ASCII digits, as bigint; else null."""
    j = _json_text(v, path)
    d = j.try_cast("double")
    return (
        F.when(j.rlike(r'^"[0-9]+"\z'), F.regexp_extract(j, r"[0-9]+", 0).try_cast("bigint"))
        .when(j.rlike(r"^-?[0-9]+\z"), j.try_cast("bigint"))
        .when(j.rlike(r"^-?[0-9]") & (d == F.floor(d)) & (F.abs(d) < F.lit(9.2e18)), d.cast("bigint"))
    )


def rounded_int(v: Column, path: str) -> Column:
    """A numeric member as int, a fraction rounded half away from zero; strings and nulls give null."""
    j = _json_text(v, path)
    return F.when(j.rlike(r"^-?[0-9]"), F.round(j.try_cast("double")).try_cast("int"))


def text_member(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "string")


def parse_submitted(text: Column) -> Column:
    """Wall-clock time of an ISO-8601 text; a trailing Z is ignored, anything else gives null."""
    normal = F.regexp_replace(F.regexp_replace(text, r"Z\z", ""), "T", " ")
    return F.when(text.rlike(ISO_DATETIME), normal.try_cast("timestamp_ntz"))


def strip_quotes(c: Column) -> Column:
    """Remove every double quote and keep everything else, spaces included."""
    return F.replace(c, F.lit('"'), F.lit(""))


def parsed_fields(v: Column) -> dict[str, Column]:
    """Typed fields of an already parsed message VARIANT."""
    submitted_text = text_member(v, "$.submittedDate")
    return {
        "survey": text_member(v, "$.survey"),
        "profile_id": whole_number(v, "$.profileId"),
        "user_id": whole_number(v, "$.userId"),
        "submitted_text": submitted_text,
        "submitted_ts": parse_submitted(submitted_text),
        "ces_score": rounded_int(v, "$.feedback.score"),
        "ces_comment": strip_quotes(text_member(v, "$.feedback.comment")),
        "platform": text_member(v, '$.payload["client-platform"]'),
    }


def parse_messages(feedback: DataFrame) -> DataFrame:
    """Parse each landed message once into typed columns.

    Returns message_id, ingested_ts, message, is_object (the text is a JSON object) and the
    fields of ``parsed_fields``; fields are null when the message is not an object. JSON allows a member
    name to repeat; the session is set to accept that, and the last one counts.
    """
    feedback.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    with_v = feedback.select("message_id", "ingested_ts", "message", parse_json_object(F.col("message")).alias("_v"))
    fields = parsed_fields(F.col("_v"))
    return with_v.select(
        "message_id",
        "ingested_ts",
        "message",
        F.col("_v").isNotNull().alias("is_object"),
        *[c.alias(n) for n, c in fields.items()],
    )
