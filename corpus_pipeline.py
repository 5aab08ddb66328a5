"""Corpus pipeline: language filtering, near-deduplication, decontamination, secret redaction and tokenization.

Each stage consumes the previous stage's output. All stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerflow.llm.decontamination import drop_contaminated
from tellerflow.llm.language import fit_language_filters, keep_languages
from tellerflow.llm.near_duplicates import drop_near_duplicates
from tellerflow.llm.queries import PIECE_MODEL, read_table
from tellerflow.llm.runtime import Step
from tellerflow.llm.secret_scan import redact_secrets
from tellerflow.llm.tokenizing import vocabulary_file
from tellerflow.llm.unigram import PieceModel, encode_with_round_trip_check


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus's labelled languages.

    An unlabelled corpus has no languages to match against, so only documents without letters are dropped.
    """
    filters = fit_language_filters(docs)
    return (
        keep_languages(docs, filters)
        if filters.languages
        else docs.filter(F.col("text").rlike(r"\p{L}"))
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate cluster (five-word shingles, similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` if the column is present."""
    redacted = redact_secrets(docs)
    return (
        redacted.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def encode_to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, with a round-trip decoding check."""
    return encode_with_round_trip_check(
        docs, PieceModel.load(vocabulary_file(PIECE_MODEL))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_benchmark_text),
    ("secret_scan", mask_secrets),
    ("sentencepiece", encode_to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared folder for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_step = None
    for name, stage in STAGES:
        step = Step(stage(spark, docs, sf_dir), name)
        if previous_step:
            previous_step.clear()
        docs, previous_step = step.rows, step
    return docs
