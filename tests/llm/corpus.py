"""Helpers for building small synthetic corpora."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.rows import make_df

# Null, empty, whitespace-only, short, non-ASCII and control-character texts, plus one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "1 2 3",
    "É é ß 漢字 \U0001f600",
    "a\x00b c d",
    "z" * 30_000,
]

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "bucket",
    "count",
    "row",
    "node",
    "component",
    "digest",
    "score",
    "start",
    "words",
    "shard",
    "a.b",
]


def generate_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnoprstuvé"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(count)]


def documents(spark, rows) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text) pairs, or from texts with IDs assigned from 0."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return make_df(spark, "doc_id long, text string", pairs).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.create_map(F.lit("extra"), F.lit(None).cast("int"))
            for name in CONFLICTING_COLUMNS
        }
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Map each ``doc_id`` to its column value, or to a tuple for multiple columns. IDs must be unique."""
    rows = df.select("doc_id", *columns).collect()
    result = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(result) == len(rows)
    return result
