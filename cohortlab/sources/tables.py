"""Schema-checked reads of the raw sources."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.sources.schemas import SOURCES


class SchemaMismatch(ValueError):
    """A source lacks a declared column or stores it with another type."""


def check_schema(table: str, found: T.StructType, declared: T.StructType) -> None:
    """Raise ``SchemaMismatch`` naming the table and the first offending column."""
    present = {f.name: f.dataType for f in found.fields}
    for f in declared.fields:
        if f.name not in present:
            raise SchemaMismatch(f"{table}: missing column {f.name}")
        if present[f.name] != f.dataType:
            raise SchemaMismatch(
                f"{table}: column {f.name} has type {present[f.name].simpleString()}, "
                f"expected {f.dataType.simpleString()}"
            )


def table_path(source_dir: str, table: str) -> str:
    return os.path.join(source_dir, f"{table}.parquet")


def scan_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one raw source with its declared schema.

    The footer schema is checked first (no data is read for that), so a drifted upstream table
    fails here, by name, rather than deep inside a join.
    """
    declared = SOURCES[table]
    path = table_path(source_dir, table)
    check_schema(table, spark.read.parquet(path).schema, declared)
    return spark.read.schema(declared).parquet(path)


@dataclass(frozen=True)
class Sources:
    """The four raw sources of one study."""

    feedback_messages: DataFrame
    verification_attempts: DataFrame
    support_cases: DataFrame
    money_movements: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, source_dir: str) -> "Sources":
        return cls(**{name: scan_table(spark, source_dir, name) for name in SOURCES})

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def sources_state(spark: SparkSession, source_dir: str) -> str:
    """Changes whenever a file of the sources is added, changed or removed. Only lists the files."""
    paths = [table_path(source_dir, name) for name in SOURCES]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    known = F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")
    return str(tuple(files.agg(F.count("*"), F.sum(known)).first()))
