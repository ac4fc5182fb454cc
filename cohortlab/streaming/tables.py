"""Result tables written by micro-batches, safe to rewrite when a batch is replayed.

Structured Streaming may run a micro-batch again after a failure, with the same batch id and the
same rows. Every write here is keyed by that id, so a replay overwrites its own output instead of
adding to it:

* ``AppendTable``: each batch writes its rows to its own folder ``batch=<id>``; the table is the
  union of all folders.
* ``KeyedTable``: each batch writes only the rows that it changes, to ``d=<id>``; readers take the
  latest row per key. After so many such batches the next one writes a full version ``v=<id>``, from
  which reading starts. A folder counts once the writer's ``_SUCCESS`` marker exists, so a half-written
  one is never read.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.session import persist


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def _committed_children(spark: SparkSession, path: str, prefix: str) -> list[int]:
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return []
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(prefix) and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name[len(prefix):]))
    return sorted(ids)


class AppendTable:
    def __init__(self, path: str, schema: T.StructType):
        self.path, self.schema = path, schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        batches = _committed_children(spark, self.path, "batch=")
        if not batches:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*[f"{self.path}/batch={b}" for b in batches])


class KeyedTable:
    def __init__(self, path: str, schema: T.StructType, key: Sequence[str], merge_after: int = 8):
        """``merge_after`` is the number of batches of changes between two full versions."""
        self.path, self.schema, self.key, self.merge_after = path, schema, list(key), merge_after

    def versions(self, spark: SparkSession) -> list[int]:
        """Ids of the batches written so far."""
        return sorted({*_committed_children(spark, self.path, "v="), *_committed_children(spark, self.path, "d=")})

    def _parts(self, spark: SparkSession, before: int | None) -> tuple[int | None, list[int]]:
        """The latest full version and the changes after it, of batches older than ``before``."""
        full, changes = ([i for i in _committed_children(spark, self.path, p) if before is None or i < before] for p in ("v=", "d="))
        base = full[-1] if full else None
        return base, [i for i in changes if base is None or i > base]

    def _folder(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(f"{self.path}/{name}")

    def _replaced(self, rows: DataFrame, changed: DataFrame) -> DataFrame:
        """``rows`` with those of ``changed`` in place of the ones with their keys; a null key part is a value like others."""
        keys = changed.select(*[F.col(k).alias(f"_new_{k}") for k in self.key])
        same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in self.key])
        return rows.join(keys, same, "left_anti").unionByName(changed.select(*self.schema.names))

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The table after the latest batch, or after the latest one older than batch ``before``."""
        base, changes = self._parts(spark, before)
        rows = spark.createDataFrame([], self.schema) if base is None else self._folder(spark, f"v={base}")
        if not changes:
            return rows
        written = reduce(DataFrame.unionByName, [self._folder(spark, f"d={i}").withColumn("_batch", F.lit(i)) for i in changes])
        latest = written.groupBy(*self.key).agg(F.max_by(F.struct(*self.schema.names), "_batch").alias("_row")).select("_row.*")
        return latest if base is None else self._replaced(rows, latest)

    def upsert(self, changed: DataFrame, batch_id: int) -> None:
        """Put the rows of ``changed``, one per key, in place of those with the same keys."""
        spark = changed.sparkSession
        changed = changed.select(*self.schema.names)
        if len(self._parts(spark, batch_id)[1]) < self.merge_after:
            changed.write.mode("overwrite").parquet(f"{self.path}/d={batch_id}")
            return
        # Read twice (its keys, then its rows); kept so the batch's work runs once.
        changed = persist(changed)
        self._replaced(self.read(spark, batch_id), changed).write.mode("overwrite").parquet(f"{self.path}/v={batch_id}")
        changed.unpersist()
