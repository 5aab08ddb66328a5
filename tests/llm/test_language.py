"""Test held-out language identification accuracy on the sample corpus and on synthetic languages."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tellerflow.llm.language import (
    NUM_HASHES,
    UNDETERMINED,
    LanguageFilters,
    fit_language_filters,
    identify_language,
    keep_languages,
)
from tellerflow.llm.queries import document_languages, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_conflicting_columns,
)
from tests.rows import make_df, values

# More languages than fit in one byte of a slot. All but the last two share an alphabet.
ALPHABETS = {f"l{i}": "abcdefghiklmnoprstu" for i in range(9)}
ALPHABETS |= {"greek": "αβγδεζηθ", "han": "山川日月木火土水"}
EXAMPLE_SCHEMA = "doc_id long, text string, lang string"


def generate_sentence(rng: random.Random, language: str, num_words: int) -> str:
    language_rng = random.Random(language)
    syllables = [
        "".join(language_rng.choices(ALPHABETS[language], k=2)) for _ in range(12)
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def filters(spark) -> LanguageFilters:
    """Fit filters on imbalanced data with label noise: every twentieth example gets the majority label."""
    rng = random.Random(1)
    languages = [*ALPHABETS] * 30 + ["l0"] * 600
    rows = [
        (i, generate_sentence(rng, lang, 60), lang if i % 20 else "l0")
        for i, lang in enumerate(languages)
    ]
    rows += [(None, text, "l1") for text in EDGE_CASE_TEXTS[:5]] + [
        (0, "unlabelled", None)
    ]
    return fit_language_filters(
        with_conflicting_columns(make_df(spark, EXAMPLE_SCHEMA, rows)),
        documents_per_language=200,
    )


def test_identifies_language_of_short_and_very_long_texts(spark, filters):
    rng = random.Random(2)
    cases = [(lang, 6) for lang in ALPHABETS for _ in range(10)] + [("l8", 300_000)]
    docs = with_conflicting_columns(
        documents(spark, [generate_sentence(rng, *case).upper() for case in cases])
    )
    predictions = collect_by_id(identify_language(docs, filters), "lang_pred", "score")
    assert [predictions[doc_id][0] for doc_id in range(len(cases))] == [
        lang for lang, _ in cases
    ]
    assert all(0.6 < score <= 1 for _, score in predictions.values())


def test_only_texts_without_letters_are_undetermined(filters):
    labels, scores = filters.identify(
        pa.array([None, "", " 12 … \U0001f600 ́", "ж", "ж"])
    )
    assert (
        list(labels) == [*[UNDETERMINED] * 3, labels[3], labels[3]]
        and labels[3] in ALPHABETS
    )
    assert list(scores) == [0] * 5


def test_prediction_corrects_for_false_positive_rate(filters):
    noise = np.random.default_rng(0).random(len(filters.slots)) < 0.9
    slots = filters.slots.copy()
    rates = filters.false_rates.copy()
    slots[:, 0] |= noise
    rates[0] = (slots[:, 0] & 1).mean() ** NUM_HASHES
    rng = random.Random(3)
    mixed_text = pa.array(
        [generate_sentence(rng, "l3", 300) + " " + generate_sentence(rng, "han", 200)]
    )
    assert (
        LanguageFilters(filters.languages, slots, rates).identify(mixed_text)[0][0]
        == "l3"
    )
    assert (
        LanguageFilters(filters.languages, slots, rates * 0).identify(mixed_text)[0][0]
        == filters.languages[0]
    )


def test_filtering_preserves_columns_and_matching_rows(spark, filters):
    rng = random.Random(4)
    greek = generate_sentence(rng, "greek", 9)
    han = generate_sentence(rng, "han", 9)
    docs = with_conflicting_columns(
        documents(spark, [(None, greek), (1, han), (1, han), (2, "жжж яя"), (3, None)])
    )
    assert keep_languages(docs, filters).columns == docs.columns
    assert values(keep_languages(docs, filters), "doc_id") == [None, 1, 1]
    assert values(keep_languages(docs, filters, ["greek"]), "doc_id") == [None]


def test_language_is_undetermined_without_training_examples(spark):
    empty_filters = fit_language_filters(make_df(spark, EXAMPLE_SCHEMA, []))
    assert values(
        identify_language(documents(spark, ["text"]), empty_filters),
        "lang_pred",
        "score",
    ) == [(UNDETERMINED, 0)]


def test_held_out_accuracy_on_sample_corpus(spark, data_dir):
    predictions = document_languages(spark, data_dir).join(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    assert (
        np.mean(
            [
                label == pred
                for label, pred in values(
                    predictions.filter("held_out"), "lang", "lang_pred"
                )
            ]
        )
        >= 0.99
    )
