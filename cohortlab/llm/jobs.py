"""Text-corpus jobs over a folder of Parquet tables; each takes (spark, source_dir) and returns a DataFrame."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import archives, chat, decontamination, embeddings, personal_data
from cohortlab.llm.language_model import fit_language_model, score_texts
from cohortlab.llm.line_quality import score_quality, train_line_model
from cohortlab.llm.mixing import cycled_weights, mix_sources
from cohortlab.llm.near_duplicates import near_duplicates
from cohortlab.llm.periodic_runs import periodic_runs
from cohortlab.llm.pieces import encode_texts, load_vocabulary
from cohortlab.llm.repeated_text import remove_repeated_text
from cohortlab.session import new_run_dir

#: Documents that score at least this are kept.
LEAST_QUALITY = 0.3


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def fold(doc_id: str, folds: int) -> Column:
    """Reproducible fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def vocabulary_path(folder: str | None = None) -> str:
    """The SentencePiece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def line_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones outside fold 0 of 5."""
    docs, labels = table(spark, source_dir, "documents"), table(spark, source_dir, "labels")
    model = train_line_model(docs, labels.where(fold("doc_id", 5) != 0))
    scored = score_quality(docs, model)
    return scored.select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted")
    )


def repeated_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of earlier documents, as sizes and a hash."""
    return remove_repeated_text(table(spark, source_dir, "documents")).drop("kept")


def piece_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, checked by decoding them."""
    return encode_texts(table(spark, source_dir, "documents"), load_vocabulary(vocabulary_path()))


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to web archives with one gzip member per record and read them back through their index."""
    folder = new_run_dir(spark, "archives")
    records = archives.page_records(table(spark, source_dir, "pages"), datetime.now(timezone.utc))
    archives.write_archives(records, f"{folder}/streams")
    normalised = archives.normalise_archives(spark, f"{folder}/streams", f"{folder}/records")
    return archives.read_archives(normalised).drop("payload", "url")


def personal_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    return personal_data.personal_data(table(spark, source_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and components of near-equal embeddings of the same label."""
    return embeddings.near_vectors(table(spark, source_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Components of near-duplicate documents."""
    return near_duplicates(table(spark, source_dir, "documents"))


def text_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-probability of every document under a language model of those outside fold 2 of 7."""
    docs = table(spark, source_dir, "documents")
    scored = score_texts(docs, fit_language_model(docs.where(fold("doc_id", 7) != 2)))
    return scored.select("doc_id", (fold("doc_id", 7) == 2).alias("held_out"), *scored.columns[1:])


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of each item they cover."""
    return decontamination.benchmark_leaks(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def chat_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training texts of the conversations that no longer logged one begins with."""
    return chat.chat_texts(table(spark, source_dir, "conversations"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often a mix takes every document: half as many words again as there are, sources weighing 5, 2, 1 in turn."""
    docs = table(spark, source_dir, "documents")
    return mix_sources(docs, cycled_weights(docs, (5, 2, 1)), share=1.5).drop("text_hash")


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Runs of every document: their number, the longest one, and hashes of the list and of the collapsed text."""
    found, longest = periodic_runs(docs), F.col("longest")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        *[longest[name].alias(name) for name in ("start", "length", "period")],
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines).cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
