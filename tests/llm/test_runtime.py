"""Tests for word splitting, hashing, packet serialization and the broadcast size check."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tellerflow.llm import runtime
from tellerflow.llm.packets import MAX_FAN_OUT, Buckets, Entries
from tellerflow.llm.runtime import Step, semi_join, anti_join, with_computed_columns
from tellerflow.llm.words import ALPHANUMERIC, NOT_SPACE, Words
from tellerflow.session import default_settings
from tests.compare import explain_plan
from tests.llm.corpus import documents, generate_words, with_conflicting_columns
from tests.rows import values

HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.none() | st.text("aZ9é漢 \t\n\x0b\x00\x1f ._", max_size=20),
        min_size=1,
        max_size=5,
    )
)
def test_word_splitting_matches_regex(texts):
    for table, pattern in (
        (NOT_SPACE, r"[^\x20\x09-\x0D]+"),
        (ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ):
        words = Words.split(pa.array(texts, pa.string()), table, lower=True)
        expected = [
            re.findall(pattern, (text or "").replace("Z", "z")) for text in texts
        ]
        assert words.counts.tolist() == [len(matches) for matches in expected]
        assert words.take(np.arange(words.offsets[-1])).cast(
            pa.string()
        ).to_pylist() == sum(expected, [])


def test_word_hash_depends_on_every_byte():
    distinct_words = {
        *generate_words(random.Random(0), 50_000),
        *("a" + "\0" * size for size in range(20)),
    }
    distinct_words |= {"x" * pos + "y" + "x" * (40 - pos) for pos in range(40)}
    hashes = Words.split(pa.array([" ".join(distinct_words)] * 2), NOT_SPACE).hashes
    assert set(Counter(hashes.tolist()).values()) == {2}


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(
            st.tuples(*[st.integers(-(2**63), 2**63 - 1)] * 4), min_size=1, max_size=9
        ),
        max_size=4,
    )
)
def test_packets_round_trip_int64_values_in_batch_and_individually(groups):
    entries = Entries(*np.array(sum(groups, []), np.int64).reshape(-1, 4).T)
    packets = entries.pack(
        np.array([len(rows) for rows in groups], np.int64)
    ).to_pylist()
    assert np.array_equal(Entries.unpack(packets), entries)
    assert [list(zip(*Entries.unpack([packet]))) for packet in packets] == groups


def test_fan_out_is_bounded_for_any_bucket_count():
    for count, rounds in (
        (1, 1),
        (2, 1),
        (1025, 1),
        (8192, 1),
        (8193, 2),
        (25_000_000, 2),
        (10**9, 3),
    ):
        buckets = Buckets.at_least(count)
        assert (
            count <= buckets.count < 1.1 * count
            and buckets.fan_out <= MAX_FAN_OUT
            and buckets.rounds == rounds
        )


def test_broadcasts_only_when_measured_size_is_below_threshold(spark, monkeypatch):
    step = Step(
        spark.range(10).withColumn("note", F.lit("x" * 1000)), "test", F.length("note")
    )
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in explain_plan(spark.range(5).join(step.lookup, "id"))
        monkeypatch.setattr(runtime, "BROADCAST_BYTES", 10_000)
        assert "Broadcast" not in explain_plan(spark.range(5).join(step.lookup, "id"))


@pytest.mark.parametrize(
    "broadcast_bytes, most_shuffled", [(10_000, 1050), (1100, 2600), (500, 10_003)]
)
def test_prefilters_rows_when_join_keys_exceed_broadcast_threshold(
    spark, monkeypatch, nothing_is_small, broadcast_bytes, most_shuffled
):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", broadcast_bytes)
    ids = [None, 0, 0, 1, *range(1, 10_000)]
    keys = Step(spark.range(0, 10_000, 10), "test")
    int_ids_df = documents(spark, [(doc_id, "a") for doc_id in ids]).selectExpr(
        "CAST(doc_id AS INT)", "text AS key"
    )
    docs_df = with_conflicting_columns(int_ids_df)
    join_key = F.col("doc_id")
    candidate_count, pruned_count = (
        df.count() for df in keys.screen(docs_df, join_key)
    )
    assert candidate_count <= most_shuffled and candidate_count + pruned_count == len(
        ids
    )
    assert values(semi_join(docs_df, join_key, keys), "doc_id") == [
        doc_id for doc_id in ids[1:] if doc_id % 10 == 0
    ]
    unmatched_df = anti_join(docs_df, join_key, keys)
    assert unmatched_df.columns == docs_df.columns
    assert values(unmatched_df, "doc_id") == [
        None,
        *(doc_id for doc_id in ids[1:] if doc_id % 10),
    ]


def test_udf_is_evaluated_once_for_multiple_column_references(spark):
    df = with_computed_columns(
        documents(spark, ["a"]),
        ["text"],
        lambda texts: [texts, texts],
        "one string, two string",
    )
    assert (
        explain_plan(df.filter("one = two").select("two"), "simple").count("compute(")
        == 1
    )
