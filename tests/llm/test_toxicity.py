"""Tests for held-out toxicity accuracy and for the Kneser-Ney models against the formula. All insults are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tellerflow.llm.kneser_ney import DISCOUNT, fit_kneser_ney
from tellerflow.llm.queries import read_table, toxicity_scores
from tellerflow.llm.spelling import WordCodePoints
from tellerflow.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.rows import make_df, values

LETTERS = "abcdefghié"
VOCABULARY = generate_words(random.Random(0), 2000, LETTERS)
LABELLED_SCHEMA = "text string, toxic int"


def generate_text(rng: random.Random, toxic: bool, length: int = 80) -> str:
    insults = [
        "grux" + "".join(rng.choices(LETTERS, k=3))
        for _ in range((2 + length // 50) * toxic)
    ]
    return " ".join(rng.choices(VOCABULARY, k=length) + insults)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a toxicity model where a third of the training examples are one toxic text with a random word appended."""
    rng = random.Random(1)
    examples = [(generate_text(rng, i % 8 == 0), int(i % 8 == 0)) for i in range(800)]
    examples += [(f"{examples[0][0]} {rng.choice(VOCABULARY)}", 1) for _ in range(400)]
    examples += [(text, 0) for text in EDGE_CASE_TEXTS] + [("unlabelled", None)]
    return fit_toxicity(
        with_conflicting_columns(make_df(spark, LABELLED_SCHEMA, examples))
    )


def test_detects_unseen_insult_variants_at_any_text_length(spark, model):
    rng = random.Random(2)
    cases = [
        (toxic, length)
        for toxic in (False, True)
        for length in [*range(5, 300, 5), 200_000]
    ]
    texts = [generate_text(rng, *case) for case in cases] + EDGE_CASE_TEXTS
    scores = collect_by_id(
        score_toxicity(with_conflicting_columns(documents(spark, texts)), model),
        "score",
    )
    assert all(0 <= score <= 1 for score in scores.values())
    assert [scores[doc_id] >= 0.7 for doc_id in range(len(texts))] == [
        t for t, _ in cases
    ] + [False] * len(EDGE_CASE_TEXTS)


@pytest.mark.parametrize("start", ["a", "g", "gr", "gru", "gruxab", "abcdefgh", "漢"])
def test_next_character_probabilities_sum_to_one_for_both_classes(model, start):
    def char_probs(character: str) -> np.ndarray:
        return np.exp(
            model.classes.log_probabilities(
                WordCodePoints.of(pa.array([start + character]))
            )[:, len(start) + 1]
        )

    seen = set(LETTERS + "grux zß漢字")
    assert sum(map(char_probs, seen)) + (0x110000 - len(seen)) * char_probs(
        "ω"
    ) == pytest.approx([1, 1])


def test_both_models_match_interpolated_kneser_ney_without_discriminative_ngrams(spark):
    words = generate_words(random.Random(3), 300, "abc")
    counts = Counter(
        f" {word} "[max(end - 3, 0) : end]
        for word in words
        for end in range(2, len(word) + 3)
    )
    counts += Counter(
        suffix[1:]
        for suffix in {ngram[pos:] for ngram in counts for pos in range(len(ngram) - 1)}
    )

    def ngram_prob(ngram: str) -> float:
        backoff = ngram_prob(ngram[1:]) if len(ngram) > 1 else 1 / 0x110000
        context_counts = [
            count for other, count in counts.items() if other[:-1] == ngram[:-1]
        ]
        return (
            (
                max(counts[ngram] - DISCOUNT, 0)
                + DISCOUNT * len(context_counts) * backoff
            )
            / sum(context_counts)
            if context_counts
            else backoff
        )

    rows = [(word, i % 2 == 0, 1.0) for i, word in enumerate(words)]
    train_df = make_df(spark, "text string, toxic boolean, weight double", rows)
    actual = (
        fit_kneser_ney(train_df, 3, 1000)
        .log_probabilities(WordCodePoints.of(pa.array(["Cabxca!"])))
        .sum(axis=1)
    )
    assert actual == pytest.approx(
        [
            sum(
                math.log(ngram_prob(" cabxca "[max(end - 3, 0) : end]))
                for end in range(2, 9)
            )
        ]
        * 2
    )
    assert 0 < np.count_nonzero(fit_kneser_ney(train_df, 3, 25).shares[0]) <= 25


@pytest.mark.parametrize(
    "labels, low, high", [([], 0.5, 0.5), ([0] * 9, 0, 0.1), ([1] * 9, 0.9, 1)]
)
def test_score_is_constant_when_training_data_lacks_a_class(spark, labels, low, high):
    degenerate_model = fit_toxicity(
        make_df(spark, LABELLED_SCHEMA, zip(VOCABULARY, labels))
    )
    (score,) = set(
        values(
            score_toxicity(documents(spark, EDGE_CASE_TEXTS * 2), degenerate_model),
            "score",
        )
    )
    assert low <= score <= high


def test_held_out_recall_and_precision_on_sample_corpus(spark, data_root):
    path = str(data_root / "sf0.1")
    held_out_df = (
        toxicity_scores(spark, path)
        .filter("held_out")
        .join(read_table(spark, path, "labels"), "doc_id")
    )
    confusion_matrix = Counter(values(held_out_df, "toxic", "predicted"))
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
