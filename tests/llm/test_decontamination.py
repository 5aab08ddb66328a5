"""Test benchmark contamination detection against a brute-force n-gram search."""

import random
import re

import pyarrow as pa
import pytest

from tellerflow.llm import decontamination
from tellerflow.llm.decontamination import drop_contaminated, find_contamination, winnow
from tellerflow.llm.words import ALPHANUMERIC, Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.rows import make_df, values

ITEM_SCHEMA = "item_id long, text string"


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_search(text: str | None, items: list[tuple], window: int) -> tuple:
    item_ids_by_ngram = {}
    for item_id, item in items:
        item = tokenize_words(item)
        for i in range(max(len(item) - window + 1, bool(item))):
            item_ids_by_ngram.setdefault(item[i : i + window], set()).add(item_id)
    words = tokenize_words(text)
    hits = set()
    matched_ids = set()
    for length in {len(ngram) for ngram in item_ids_by_ngram}:
        for i in range(len(words) - length + 1):
            if words[i : i + length] in item_ids_by_ngram:
                hits.update(range(i, i + length))
                matched_ids |= item_ids_by_ngram[words[i : i + length]]
    spans = zip(
        sorted(i for i in hits if i - 1 not in hits),
        sorted(i + 1 for i in hits if i + 1 not in hits),
    )
    return len(words), len(hits), sorted(matched_ids - {None}), list(spans)


def assert_matches_reference_search(
    spark, texts: list, items: list[tuple], window: int
) -> None:
    docs, benchmark = (
        with_conflicting_columns(df)
        for df in (documents(spark, texts), make_df(spark, ITEM_SCHEMA, items))
    )
    actual = collect_by_id(
        find_contamination(docs, benchmark, window),
        "n_words",
        "n_hit",
        "item_ids",
        "spans",
    )
    assert actual == {
        doc_id: reference_search(text, items, window)
        for doc_id, text in enumerate(texts)
    }


def test_detects_injected_passages_of_varying_length(spark):
    rng = random.Random(1)
    passages = [generate_words(rng, size) for size in [*range(1, 13), 40, 40]]
    items = [(item_id, " ".join(words)) for item_id, words in enumerate(passages)]
    items += [
        items[-1],
        (99, items[-1][1]),
        (0, "Other, words"),
        (None, "no id"),
        (50, None),
        (51, " ... "),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "No ID",
        "other_WORDS",
        " ".join(generate_words(rng, 200_000) + passages[-1]),
    ]
    for words in passages * 12:
        start = rng.choice([0, rng.randrange(len(words))])
        padding = [generate_words(rng, rng.randrange(9)) for _ in range(2)]
        excerpt = words[start : start + rng.randint(8, 12)]
        texts.append(
            rng.choice([" ", ",\n", "-"]).join(padding[0] + excerpt + padding[1])
        )
    assert_matches_reference_search(spark, texts, items, 10)


@pytest.mark.parametrize("window", [7, 10])
def test_repetitive_text_with_saturated_prefilter(
    spark, monkeypatch, nothing_is_small, window
):
    monkeypatch.setattr(decontamination, "MAX_SCREEN_BITS", 64)
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(80))) for _ in range(200)] + [
        "a " * 50_000
    ]
    items = [
        (item_id, " ".join(rng.choices("ab", k=rng.randint(6, 20))))
        for item_id in range(12)
    ] + [(12, "a " * 30)]
    assert_matches_reference_search(spark, texts, items, window)


def test_winnowing_keeps_two_in_seven_positions():
    words = Words.split(
        pa.array([" ".join(generate_words(random.Random(2), 70_000))]), ALPHANUMERIC
    )
    assert len(winnow(words, 10)["fingerprint"]) == pytest.approx(20_000, rel=0.02)


def test_rows_with_duplicate_or_null_ids_are_checked_independently(spark):
    rows = [
        (1, "leak"),
        (1, "leak"),
        (1, "clean"),
        (None, "a leak"),
        (None, "clean"),
        (2, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    benchmark = make_df(spark, ITEM_SCHEMA, [(7, "Leak!")])
    assert values(find_contamination(docs, benchmark), "n_hit") == [0, 0, 0, 1, 1, 1]
    clean = drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and values(clean, "doc_id", "text") == [
        (None, "clean"),
        (1, "clean"),
        (2, None),
    ]


def test_empty_benchmark_produces_no_matches(spark):
    assert_matches_reference_search(spark, EDGE_CASE_TEXTS, [], 10)


def test_shared_preamble_does_not_cause_join_explosion(spark):
    rng = random.Random(3)
    preamble = " ".join(generate_words(rng, 29))
    questions = [" ".join(generate_words(rng, 12)) for _ in range(400)]
    texts = [f"{preamble} {i} {question}" for i, question in enumerate(questions)]
    items = make_df(spark, ITEM_SCHEMA, list(enumerate(texts)))
    docs = documents(
        spark,
        [f"{i} {preamble}" for i in range(300)] + [texts[7], questions[7], "clean"],
    )
    index = decontamination._BenchmarkIndex.of(items, 10)
    assert index.occurrences(index.scan(docs)).count() == 300 * 20 + 33 + 3
    all_item_ids = list(range(400))
    expected = {
        **dict.fromkeys(range(300), (29, all_item_ids)),
        300: (42, all_item_ids),
        301: (12, [7]),
        302: (0, []),
    }
    assert (
        collect_by_id(find_contamination(docs, items), "n_hit", "item_ids") == expected
    )
