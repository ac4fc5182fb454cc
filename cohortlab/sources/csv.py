"""CSV export and schema-checked CSV load of the extract.

Comments are free text with commas, quotes, line breaks and edge spaces, so the writer quotes
what needs quoting, doubles inner quotes, keeps spaces, and writes null as an empty field; the
reader treats only an empty field as null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# What the reader returns for a quoted empty field, so that it stays distinct from a null; it is
# turned back into the empty string right after the read.
_EMPTY_MARK = "\u0000empty\u0000"
DATE_FORMAT = "yyyy-MM-dd"

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "encoding": "UTF-8",
}


class MissingColumn(ValueError):
    """A required column is absent from the CSV header."""


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV part files, each with a header row, keeping its row order across them."""
    df.write.mode("overwrite").options(**_OPTIONS).csv(path)


def _reader(spark: SparkSession):
    opts = dict(_OPTIONS)
    opts["multiLine"] = "true"
    opts["emptyValue"] = _EMPTY_MARK
    opts["mode"] = "FAILFAST"
    return spark.read.options(**opts)


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType, optional: Sequence[str] = ()
) -> DataFrame:
    """Load a headed CSV by column name with declared types.

    The header is read first; a missing required column raises ``MissingColumn`` naming it, a
    missing optional column loads as nulls, and extra columns are ignored. Values are parsed by
    the CSV reader with the declared types, never inferred ones.
    """
    header = _header(spark, path)
    declared = {f.name: f for f in schema.fields}
    for f in schema.fields:
        if f.name not in header and f.name not in optional:
            raise MissingColumn(f"missing required column {f.name}")
    file_schema = T.StructType(
        [declared[name] if name in declared else T.StructField(name, T.StringType()) for name in header]
    )
    df = _reader(spark).schema(file_schema).option("enforceSchema", "false").csv(path)

    def column(f: T.StructField):
        if f.name not in header:
            return F.lit(None).cast(f.dataType).alias(f.name)
        if isinstance(f.dataType, T.StringType):
            return F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        return F.col(f.name)

    return df.select(*[column(f) for f in schema.fields])


def _header(spark: SparkSession, path: str) -> list[str]:
    """Column names of the header row, read without inferring any types."""
    return spark.read.option("header", "true").option("multiLine", "true").option("escape", '"').csv(path).columns
