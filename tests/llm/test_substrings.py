"""Tests for substring deduplication against a reference that keeps each word n-gram only in its first document."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tellerflow.llm import packets, substrings
from tellerflow.llm.packets import Buckets, Entries
from tellerflow.llm.substrings import remove_duplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.rows import values


def reference_removal(rows: list[tuple], window: int) -> dict:
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        ngrams = [
            tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)
        ]
        removed = {
            pos + offset
            for pos, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        seen.update(ngrams)
        starts = sorted(pos for pos in removed if pos - 1 not in removed)
        ends = sorted(pos + 1 for pos in removed if pos + 1 not in removed)
        deduplicated_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        results[doc_id] = (
            len(words),
            len(removed),
            list(zip(starts, ends)),
            deduplicated_text,
        )
    return results


def assert_matches_reference_removal(spark, texts: list, window: int) -> None:
    rng = random.Random(0)
    rows = [(rng.randrange(-(2**63), 2**63), text) for text in texts]
    result_df = remove_duplicate_substrings(
        with_conflicting_columns(documents(spark, rows)), window
    )
    assert collect_by_id(
        result_df, "n_words", "n_removed", "repeats", "text"
    ) == reference_removal(rows, window)


def test_deduplicates_passages_of_varying_length_and_alignment(spark):
    rng, texts = random.Random(1), EDGE_CASE_TEXTS * 2
    for length in (7, 12, 13, 14, 20, 60):
        for offset in range(15):
            passage = generate_words(rng, length)
            for prefix_length in (offset, rng.randrange(9)):
                words = (
                    generate_words(rng, prefix_length)
                    + passage
                    + generate_words(rng, rng.randrange(3))
                )
                texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    boilerplate = " ".join(generate_words(rng, 30))
    long_doc = generate_words(rng, 100_000)
    texts += [
        f"{word} {boilerplate} {word} {boilerplate}"
        for word in generate_words(rng, 300)
    ] + [boilerplate.upper()]
    texts += [
        " ".join(long_doc),
        " ".join(long_doc[50_000:]),
        "own " * 40,
        "was " * 5000,
        "was " * 13,
    ]
    assert_matches_reference_removal(spark, texts, 13)


@pytest.mark.parametrize("window", [1, 8, 13])
def test_deduplicates_repetitive_text_across_multiple_shuffle_rounds(
    spark, monkeypatch, nothing_is_small, window
):
    monkeypatch.setattr(substrings, "BUCKET_BYTES", 1000)
    monkeypatch.setattr(packets, "MAX_FAN_OUT", 3)
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices(rng.choice(["ab", "abc"]), k=rng.randrange(60)))
        for _ in range(300)
    ]
    assert_matches_reference_removal(spark, texts, window)


def test_single_repeated_word_does_not_skew_buckets():
    search = substrings._DuplicateSearch(13, Buckets.at_least(50))
    batch = pa.record_batch({"doc_id": range(100), "text": ["was " * 500] * 100})
    _, sent_packets = search.buckets.send(
        search.probes(batch), substrings._match_blocks
    )
    sizes = [len(Entries.unpack([packet]).key) for packet in sent_packets.to_pylist()]
    assert len(sizes) == 50 and max(sizes) < 1.2 * np.mean(sizes)


def test_retried_task_emits_same_packets_regardless_of_input_order():
    search = substrings._DuplicateSearch(13, Buckets(1, 1))
    batches = [
        pa.record_batch({"doc_id": [doc_id], "text": [" ".join("abcdefghijklmnop")]})
        for doc_id in range(5)
    ]
    sent_packets = [
        search.buckets.send(search.probes(batch))[1][0].as_py() for batch in batches
    ]
    first_attempt, second_attempt = (
        Buckets(3, 1).send(
            packets._unpack_packets(pa.record_batch({"packet": received})),
            substrings._match_blocks,
        )[1]
        for received in (sent_packets, sent_packets[::-1])
    )
    assert first_attempt == second_attempt


def test_handles_null_and_duplicate_ids(spark):
    text = " ".join("abcdefghijklm")
    result_df = remove_duplicate_substrings(
        documents(spark, [(None, text), (1, text), (1, text), (2, None), (2, text)])
    )
    assert values(result_df, "doc_id", "n_removed", "text") == [
        (None, 0, text),
        (1, 0, text),
        (2, 13, ""),
    ]
