"""Tests for the corpus queries (against DuckDB and on empty tables) and the end-to-end pipeline."""

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tellerflow.catalog import load_sql
from tellerflow.llm import queries, runtime
from tellerflow.llm.tokenizing import vocabulary_file
from tellerflow.llm.unigram import PieceModel, decode_pieces
from tests.compare import assert_matches_sql
from tests.failures import simulate_executor_loss
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.rows import values

TABLES = ("documents", "benchmark", "labels", "embeddings")


def write_corpus(path: Path, schema_dir: str, **tables: list[dict]) -> str:
    for name in TABLES:
        schema = pq.read_schema(f"{schema_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema), path / f"{name}.parquet"
        )
    return str(path)


@pytest.mark.parametrize(
    "name", ["near_duplicate_groups", "benchmark_contamination", "repeated_passages"]
)
def test_matches_sql(spark, data_dir, name):
    assert_matches_sql(queries.QUERIES[name](spark, data_dir), data_dir, load_sql(name))


def test_pipeline_and_queries_handle_empty_tables(spark, data_dir, tmp_path):
    path = write_corpus(tmp_path, data_dir)
    jobs = [corpus_pipeline.run, *queries.QUERIES.values()]
    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(lambda job: job(spark, path).collect(), jobs)) == [[]] * 11


def test_stage_outputs_are_correct_with_executor_loss_after_every_step(
    spark, data_dir, tmp_path, monkeypatch
):
    rng = random.Random(1)
    vocabulary = generate_words(rng, 300)
    clean, duplicate, contaminated, sensitive = (
        " ".join(rng.choices(vocabulary, k=200)) for _ in range(4)
    )
    # The password is a dummy test value.
    texts = [
        clean,
        duplicate,
        duplicate,
        f"{duplicate} more",
        contaminated,
        f"{sensitive} password=made-up",
        "1 2 3",
        "",
        None,
    ]
    rows = [
        {"doc_id": doc_id, "text": text, "lang": "xx"}
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[0], {"doc_id": None, "text": vocabulary[0]}]
    benchmark_items = [{"item_id": 1, "text": " ".join(contaminated.split()[50:60])}]
    path = write_corpus(tmp_path, data_dir, documents=rows, benchmark=benchmark_items)

    original_init = runtime.Step.__init__

    def init_with_executor_loss(*args) -> None:
        original_init(*args)
        simulate_executor_loss(spark)

    monkeypatch.setattr(runtime.Step, "__init__", init_with_executor_loss)
    docs_df = with_conflicting_columns(queries.read_table(spark, path, "documents"))
    ids_by_stage = {}
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage_input_df = docs_df
        docs_df = runtime.Step(stage(spark, docs_df, path), name).rows
        ids_by_stage[name] = values(docs_df, "doc_id")
    assert ids_by_stage == {
        "language_id": [None, 0, 0, 1, 2, 3, 4, 5],
        "near_dedup": [None, 0, 1, 4, 5],
        **dict.fromkeys(
            ["decontamination", "secret_scan", "sentencepiece"], [None, 0, 1, 5]
        ),
    }
    expected = {
        None: vocabulary[0],
        0: clean,
        1: duplicate,
        5: f"{sensitive} password=[REDACTED]",
    }
    assert collect_by_id(stage_input_df, "n_chars") == {
        doc_id: len(text) for doc_id, text in expected.items()
    }
    assert (
        collect_by_id(
            decode_pieces(
                docs_df, PieceModel.load(vocabulary_file(queries.PIECE_MODEL))
            ),
            "text",
        )
        == expected
    )


def test_language_filter_on_unlabelled_corpus_drops_only_texts_without_letters(
    spark, data_dir
):
    docs_df = documents(spark, EDGE_CASE_TEXTS).selectExpr(
        "*", "CAST(NULL AS STRING) AS lang"
    )
    assert values(
        corpus_pipeline.keep_known_languages(spark, docs_df, data_dir), "doc_id"
    ) == [3, 5, 6, 7]
