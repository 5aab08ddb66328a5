"""Tests for approximate nearest-neighbour search, using brute-force search as the reference."""

import math
from collections import Counter
from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tellerflow.llm import neighbours
from tellerflow.llm.multiprobe import LshConfig, HashTables
from tellerflow.llm.neighbours import nearest_neighbours
from tellerflow.llm.queries import nearest_embeddings
from tests.llm.corpus import with_conflicting_columns
from tests.rows import make_df, values

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def exact_nearest_neighbours(vectors: np.ndarray, query: int) -> list[int]:
    order = np.linalg.norm(vectors - vectors[query], axis=1).argsort(kind="stable")
    return order[order != query][:10].tolist()


def recall(result_df, vectors: np.ndarray, queries: range) -> float:
    """Check the ranks and distances, then return recall@10. Row ``i`` of ``vectors`` has ID ``i``."""
    rows = sorted(result_df.collect())
    assert [row[:2] for row in rows] == [
        (query, rank) for query in queries for rank in range(1, 11)
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], row[3], row[2]))
    assert [row[3] for row in rows] == pytest.approx(
        [math.dist(vectors[r[0]], vectors[r[2]]) for r in rows], rel=1e-12
    )
    expected = {
        (query, neighbour)
        for query in queries
        for neighbour in exact_nearest_neighbours(vectors, query)
    }
    return len(expected & {(row[0], row[2]) for row in rows}) / len(expected)


def test_recall_on_sample_embeddings(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    assert (
        recall(
            nearest_embeddings(spark, str(data_root / "sf0.1")),
            vectors,
            range(0, len(vectors), 100),
        )
        >= 0.95
    )


def test_recall_with_skew_mixed_scales_and_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART_COMPONENTS", 64 * 200)
    rng = np.random.default_rng(1)
    vectors = (
        (rng.standard_normal((3000, 8)) * 10.0 ** rng.integers(-3, 4, (3000, 1)))
        .astype("f4")
        .astype(float)
    )
    vectors[::3] = vectors[0]
    vectors_df = with_conflicting_columns(
        make_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    )
    result_df = nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 10 = 0"))
    assert recall(result_df, vectors, range(0, 3000, 10)) >= 0.95


def test_clustered_vectors_reach_high_recall_with_few_comparisons(spark, monkeypatch):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((200, 32)).repeat(
        100, axis=0
    ) + 0.3 * rng.standard_normal((20_000, 32))
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(20_000), "embedding": list(vectors)})
    )
    original_rerank = neighbours._rerank
    comparisons = spark.sparkContext.accumulator(0)

    def counting_rerank(k: int, tile: pa.RecordBatch):
        indexed, probed = (
            tile.filter(pc.field("asks") == is_query)["keys"].flatten().to_pylist()
            for is_query in (False, True)
        )
        bucket_sizes = Counter(indexed)
        comparisons.add(sum(bucket_sizes[key] for key in probed))
        return original_rerank(k, tile)

    monkeypatch.setattr(neighbours, "_rerank", counting_rerank)
    queries = range(0, 20_000, 200)
    fit_comparisons = LshConfig().sample_rows * len(vectors)
    assert (
        recall(
            nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 200 = 0")),
            vectors,
            queries,
        )
        >= 0.95
    )
    assert 0 < comparisons.value - fit_comparisons < 0.02 * len(queries) * len(vectors)


def make_tile(
    vectors: np.ndarray, keys: list[list[int]], radii: dict[int, float | None]
) -> pa.RecordBatch:
    """Build a tile where vector ``i`` has ID ``i``. IDs in ``radii`` are also queries that probe their own buckets."""
    ids = [*radii, *reversed(range(len(vectors)))]
    return pa.record_batch(
        {
            "vec_id": ids,
            "embedding": list(vectors[ids]),
            "radius": pa.array([*radii.values(), *[None] * len(vectors)], pa.float64()),
            "asks": np.arange(len(ids)) < len(radii),
            "keys": [keys[i] for i in ids],
        }
    )


VECTOR_TRANSFORMS = {
    "plain": lambda vectors: vectors.astype("f4"),
    "copies": lambda vectors: vectors[np.arange(len(vectors)) % 5],
    "near copies": lambda vectors: vectors[0] + 1e-8 * vectors,
    "ties": np.sign,
    "far from the origin": lambda vectors: vectors + 1e7,
    "mixed scales": lambda vectors: vectors * 10 ** (5 * vectors[:, :1]),
    "underflowing": lambda vectors: vectors * 1e-162,
    "overflowing": lambda vectors: vectors * 3e153,
}


@pytest.mark.parametrize("buckets", [1, 15])
@pytest.mark.parametrize("shape", VECTOR_TRANSFORMS)
@np.errstate(over="ignore", invalid="ignore")
def test_rerank_matches_brute_force_over_candidates(shape, buckets):
    vectors = VECTOR_TRANSFORMS[shape](
        np.random.default_rng(4).standard_normal((1500, 8))
    )
    k = 3
    keys = [[i % buckets, buckets + i % buckets] for i in range(len(vectors))]
    radii = {}
    expected = []
    for query in range(0, 100, 7):
        distances = np.sqrt(
            np.square(vectors.astype(float) - vectors[query]).sum(axis=1)
        )
        ranked = sorted(
            (distances[i], i)
            for i in range(len(vectors))
            if i != query and keys[i] == keys[query]
        )
        radius = radii[query] = ranked[1][0] if query % 2 else None
        expected += [
            (query, i, distance)
            for distance, i in ranked[:k]
            if radius is None or distance <= radius
        ]
    assert (
        list(zip(*neighbours._rerank(k, make_tile(vectors, keys, radii)))) == expected
    )


@pytest.mark.parametrize("shape", ["plain", "copies"])
def test_rerank_computes_few_exact_distances_in_large_bucket(shape):
    vectors = VECTOR_TRANSFORMS[shape](
        np.random.default_rng(5).standard_normal((5000, 16))
    )
    queries = range(20)
    with patch.object(np, "sqrt", wraps=np.sqrt) as sqrt_spy:
        _, ids, _ = neighbours._rerank(
            10, make_tile(vectors, [[0]] * len(vectors), dict.fromkeys(queries))
        )
    assert len(ids) == 10 * len(queries)
    assert (
        len(ids)
        <= sum(len(call.args[0]) for call in sqrt_spy.call_args_list)
        < 0.02 * len(queries) * len(vectors)
    )


@pytest.mark.parametrize("radius", [0.5, 1.0, 1.5])
def test_estimated_miss_probability_matches_observed_rate(radius):
    rng = np.random.default_rng(3)
    tables = HashTables(LshConfig(), 0, 1.0, 1)
    estimated, observed = [], []
    for trial in range(40):
        tables = replace(tables, number=trial)
        query = rng.standard_normal(64)
        offsets = rng.standard_normal((200, 64))
        points = query + radius * offsets / np.linalg.norm(
            offsets, axis=1, keepdims=True
        )
        (home_keys,), (keys, miss_probs) = tables.home_keys(
            pa.array(list(points))
        ), tables.probe_order(query, radius)
        hits = (
            np.isin(home_keys.flatten().flatten(), keys[:100])
            .reshape(len(points), -1)
            .any(axis=1)
        )
        estimated.append(miss_probs[99])
        observed.append(1 - hits.mean())
    assert np.mean(observed) == pytest.approx(np.mean(estimated), abs=0.03)


def test_query_fan_out_is_bounded_regardless_of_tile_count():
    config = LshConfig()
    query = pa.array([[0.3] * 64])
    (probe_keys,) = HashTables(config, 0, 1.0, 10**6).probe_keys(
        query, pa.array([100.0]), pa.array([1.0])
    )
    assert len(probe_keys[0]) <= config.tables * config.probes


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (2, [1.0, -2.0]),
        (2, [0.5, 0.0]),
        (4, [1.0, 0.0, 0.0]),
    ]
    vectors_df = make_df(
        spark,
        VECTOR_SCHEMA,
        [*rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)],
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id IS NULL OR vec_id NOT IN (2, 3)")
    )
    assert values(result_df, *result_df.columns) == [(1, 1, 2, 2.0), (1, 2, 3, 2.0)]


def test_empty_inputs_return_no_rows(spark):
    empty_df = make_df(spark, VECTOR_SCHEMA, [])
    assert nearest_neighbours(empty_df, empty_df).collect() == []
