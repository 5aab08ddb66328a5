"""Queries over a corpus directory containing the Parquet tables documents, benchmark, labels and embeddings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerflow.llm.decontamination import find_contamination
from tellerflow.llm.language import fit_language_filters, identify_language
from tellerflow.llm.licenses import find_licenses
from tellerflow.llm.near_duplicates import near_duplicates
from tellerflow.llm.neighbours import nearest_neighbours
from tellerflow.llm.runtime import Step
from tellerflow.llm.secret_scan import BASE_RULES, find_secrets
from tellerflow.llm.shingles import Resemblance
from tellerflow.llm.substrings import remove_duplicate_substrings
from tellerflow.llm.token_files import read_token_files, write_token_files
from tellerflow.llm.tokenizing import vocabulary_file
from tellerflow.llm.toxicity import fit_toxicity, score_toxicity
from tellerflow.llm.unigram import PieceModel, encode_with_round_trip_check
from tellerflow.sources.scratch import create_run_folder

# Default vocabulary files, located in TOKENIZER_DIR.
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep from each group."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"), Resemblance(threshold)
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, window: int = 10
) -> DataFrame:
    """Return each document's benchmark overlap, the number of matched items and a digest of their ids."""
    docs_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs_df, benchmark_df, window).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_file_checksums(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, length and checksum."""
    output_dir = create_run_folder(spark, "tokens")
    tokenizer = vocabulary_file(BYTE_LEVEL_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer, end_id
    )
    return read_token_files(output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 13
) -> DataFrame:
    """Remove passages seen in earlier documents; return the removed word counts and a digest of the remaining text."""
    deduped_df = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), window
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    model = PieceModel.load(vocabulary_file(PIECE_MODEL, tokenizer_dir))
    return encode_with_round_trip_check(read_table(spark, data_dir, "documents"), model)


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Fit a toxicity model on the labelled training split and score every document."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels_df = (
        read_table(spark, data_dir, "labels")
        .filter(~_is_held_out())
        .select("doc_id", "toxic")
    )
    train_labels = Step(labels_df.distinct(), "labels")
    candidates_df, _ = train_labels.screen(docs_df, F.col("doc_id"))
    model = fit_toxicity(candidates_df.join(train_labels.lookup, "doc_id"))
    train_labels.clear()
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return score_toxicity(docs_df, model).select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known license texts and license notices in each document."""
    return find_licenses(read_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the base rule matches."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, every: int = 100
) -> DataFrame:
    """Search all embeddings for the ``k`` nearest neighbours of each one whose id is divisible by ``every``."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    neighbours_df = nearest_neighbours(
        embeddings_df, embeddings_df.filter(F.col("vec_id") % every == 0), k
    )
    return neighbours_df.withColumnRenamed("distance", "score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language classifier on the training split and predict every document's language."""
    docs_df = read_table(spark, data_dir, "documents")
    pred_df = identify_language(
        docs_df.select("doc_id", "text"),
        fit_language_filters(docs_df.filter(~_is_held_out())),
    )
    return pred_df.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def _is_held_out() -> Column:
    """Flag a deterministic third of the documents as held out from training, for model evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


QUERIES = {
    query.__name__: query
    for query in (
        near_duplicate_groups,
        benchmark_contamination,
        token_file_checksums,
        repeated_passages,
        sentence_pieces,
        toxicity_scores,
        document_licenses,
        secret_spans,
        nearest_embeddings,
        document_languages,
    )
}
