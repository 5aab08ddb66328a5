"""Test near-duplicate groups against an all-pairs comparison, and check the sketches' statistical guarantees."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tellerflow.llm import components, setsketch
from tellerflow.llm import near_duplicates as module
from tellerflow.llm.near_duplicates import drop_near_duplicates, near_duplicates
from tellerflow.llm.setsketch import JointEstimate
from tellerflow.llm.shingles import Resemblance
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.rows import make_df, values


def brute_force_groups(texts: list, threshold_pct: int) -> dict:
    shingle_sets = []
    for text in texts:
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}
        )
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return {
        doc_id: (len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    }


def generate_near_duplicate_corpus(seed: int) -> list:
    """Generate near-threshold clusters, a transitive chain, many edits of one text, and short texts sharing a passage."""
    rng = random.Random(seed)

    def mutate(words: list[str], num_edits: int) -> list[str]:
        positions = rng.sample(range(len(words)), num_edits)
        return [
            rng.choice("pq") if i in positions else word for i, word in enumerate(words)
        ]

    originals = [generate_words(rng, rng.randint(40, 120)) for _ in range(25)]
    word_lists = [
        mutate(words, rng.randint(0, 3)) for words in originals for _ in range(5)
    ]
    template, passage, chain, long_doc = (
        generate_words(rng, size) for size in (100, 60, 400, 60_000)
    )
    word_lists += [mutate(template, rng.randint(1, 3)) for _ in range(150)]
    word_lists += [
        passage + generate_words(rng, rng.randint(1, 25)) for _ in range(150)
    ]
    word_lists += [chain[i : i + 104] for i in range(0, 300, 8)] + [
        long_doc,
        mutate(long_doc, 500),
    ]
    texts = (
        [" ".join(words) for words in word_lists]
        + EDGE_CASE_TEXTS * 2
        + ["X", "1\t2\n3 ", "1 2", "3 2 1", "é É ß 漢字"]
    )
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force(spark):
    texts = generate_near_duplicate_corpus(1)
    actual = near_duplicates(
        with_conflicting_columns(documents(spark, texts)), Resemblance(0.85)
    )
    assert collect_by_id(
        actual, "n_shingles", "component_id", "kept"
    ) == brute_force_groups(texts, 85)


def test_groups_match_brute_force_when_split_across_tasks(
    spark, monkeypatch, nothing_is_small
):
    monkeypatch.setattr(module, "CROWD", 3)
    monkeypatch.setattr(module, "PART_DOCUMENTS", 25)
    texts = generate_near_duplicate_corpus(2)
    actual = near_duplicates(documents(spark, texts))
    assert collect_by_id(
        actual, "n_shingles", "component_id", "kept"
    ) == brute_force_groups(texts, 80)


def test_applies_exact_threshold_and_handles_edge_case_ids(spark):
    at_threshold, below_threshold = (
        generate_words(random.Random(seed), 1004) for seed in (1, 2)
    )
    texts = [
        " ".join(words)
        for words in (
            at_threshold,
            at_threshold[:854],
            below_threshold,
            below_threshold[:853],
        )
    ]
    rows = [
        *zip((-(2**63), 2**63 - 1, 3, 4), texts),
        (None, "same"),
        (5, "same"),
        (5, "same"),
        (5, None),
        (6, "same"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated = drop_near_duplicates(docs, Resemblance(0.85))
    assert deduplicated.columns == docs.columns and values(deduplicated, "doc_id") == [
        None,
        -(2**63),
        3,
        4,
        5,
    ]


def test_shared_passage_alone_produces_no_rare_shingle_buckets(spark):
    rng = random.Random(3)
    passage = generate_words(rng, 104)
    texts = [" ".join(passage + generate_words(rng, 12)) for _ in range(500)]
    docs = documents(spark, texts).withColumns(
        {"n_shingles": F.lit(112), "component": F.col("doc_id")}
    )
    assert module._bucket_by_rare_shingles(docs, Resemblance(0.85)).count == 0


@pytest.mark.parametrize("task_links", [1000, 150])
def test_connected_components_of_shuffled_chain(spark, monkeypatch, task_links):
    monkeypatch.setattr(components, "TASK_LINKS", task_links)
    chain = random.Random(4).sample(range(5, 205), 200)
    edges = make_df(spark, "src long, dst long", [*zip(chain, chain[1:]), (2, 1)])
    actual = components.label_components(edges, 200).rows
    assert values(actual, "node", "component") == [
        (1, 1),
        (2, 1),
        *((node, 5) for node in range(5, 205)),
    ]


def random_sets(count: int, size: int) -> np.ndarray:
    return np.random.default_rng(size).integers(0, 2**64, (count, size), np.uint64)


def compute_sketches(sets: np.ndarray) -> np.ndarray:
    return setsketch.sketch(sets.flatten(), np.full(len(sets), sets.shape[1]), 252)


@pytest.mark.parametrize("size", [3, 300, 30_000])
def test_merged_sketches_equal_sketch_of_union(size):
    union = random_sets(5, size)
    merged = setsketch.merge(
        compute_sketches(union[:, : 2 * size // 3]),
        compute_sketches(union[:, size // 3 :]),
    )
    assert np.array_equal(merged, compute_sketches(union))


@pytest.mark.parametrize(
    "left_only, right_only, is_linked", [(10, 5, True), (0, 15, True), (25, 25, False)]
)
def test_joint_estimates_and_lsh_bands_track_jaccard_similarity(
    left_only, right_only, is_linked
):
    union = random_sets(2000, 100)
    similarity = 1 - (left_only + right_only) / 100
    left = compute_sketches(union[:, : 100 - right_only])
    right = compute_sketches(union[:, left_only:])
    estimate = JointEstimate.of(
        left, right, np.full(2000, 100 - right_only), np.full(2000, 100 - left_only)
    )
    assert estimate.similarity().mean() == pytest.approx(similarity, abs=0.005)
    assert estimate.similarity().std() < 1.05 * (left == right).mean(axis=1).std()
    assert set(estimate.may_reach(0.85, 1e-8)) == {is_linked}
    num_bands, band_size = Resemblance(0.85).banding
    assert (left == right).reshape(-1, band_size).all(axis=1).mean() == pytest.approx(
        similarity**band_size, abs=0.01
    )
    assert (1 - 0.85**band_size) ** num_bands <= 1e-6
