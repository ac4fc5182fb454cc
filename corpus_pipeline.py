"""From raw documents to token ids: quality, near duplicates, benchmark leaks, personal data, encoding.

Each stage works on what the one before it kept, reads the tables it needs from the source folder and
returns the columns of documents; the last returns piece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.decontamination import drop_leaking
from cohortlab.llm.jobs import LEAST_QUALITY, table, vocabulary_path
from cohortlab.llm.line_quality import keep_good, train_line_model
from cohortlab.llm.linking import written
from cohortlab.llm.near_duplicates import near_duplicates
from cohortlab.llm.personal_data import redact
from cohortlab.llm.pieces import encode_texts, load_vocabulary
from cohortlab.session import new_run_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones finds good."""
    return keep_good(docs, train_line_model(docs, table(spark, source_dir, "labels")), LEAST_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates.

    Rows that repeat an id are documents of their own unless their texts are equal too. A row without id
    stays only where no document of its group has one.
    """
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return docs.join(near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti")
    # Written once, so that the generated keys stay with their rows.
    rows = written(docs.dropDuplicates(["doc_id", "text"]).withColumn("_row", F.monotonically_increasing_id()))
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return drop_leaking(docs, table(spark, source_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents with the kind of personal data in its place."""
    return redact(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Piece ids per document."""
    return encode_texts(docs, load_vocabulary(vocabulary_path()))


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's documents are written before the next reads them."""
    folder, docs = new_run_dir(spark, "corpus"), table(spark, source_dir, "documents")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, source_dir)
