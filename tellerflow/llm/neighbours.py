"""Approximate nearest neighbour search with multiprobe LSH, reranked by exact Euclidean distance.

Buckets are partitioned into tiles of bounded size. Each indexed row is shuffled to the tiles of its own buckets,
and each query only to the tiles of the buckets it probes. The top ``k`` results from each tile are then merged.

Hash tables are built a few per pass, so only a few copies of the vectors are on disk at once. Each pass refines a
query's search radius, and the query continues only if its miss probability at that radius is still too high.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerflow.llm.arrays import (
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
)
from tellerflow.llm.multiprobe import LshConfig, HashTables, to_matrix
from tellerflow.llm.runtime import (
    Columns,
    Step,
    clear,
    map_groups,
    deduplicate_by_key,
    with_computed_columns,
)
from tellerflow.operators.keyed import top_n_per_key, union_all

# Vector components per part of a tile's indexed rows, or per block of its queries: 32 MB as doubles.
# Low-dimensional vectors are counted at a minimum size, to leave memory for their results.
PART_COMPONENTS = 1 << 22
MIN_ROW_COMPONENTS = 64
MIN_TILES = 16

_KEYS_SCHEMA = "keys array<array<long>>"
_QUERY_BLOCK_COMPONENTS = 1 << 14

# Pruning is only worthwhile if it can eliminate most candidates.
_MIN_ROWS_PER_NEIGHBOUR = 8
# A dot product costs about a tenth as much in a matrix multiplication as when its row must be copied out first.
_MIN_MATMUL_DENSITY = 0.1
_FLOAT64_INFO = np.finfo(float)

_DotProductFn = Callable[[np.ndarray], np.ndarray]


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    hashing: LshConfig = LshConfig(),
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Both inputs need an integer ``vec_id`` and an ``embedding``. The result has ``query_id``, ``rank`` (1-based),
    ``vec_id`` and ``distance``.

    Every vector is indexed. A query's candidates are the vectors with the same dimension and a different id; if
    there are ``k`` or fewer, all are returned. Queries too far from every vector for probing to succeed fall back
    to a brute-force scan. Distances are exact, in double precision, and ties go to the smaller id.

    Rows are skipped if their id is null, or their vector is null, empty, all zeros, or has a null or non-finite
    component. Rows are deduplicated by id, keeping the vector that sorts last. Other columns are ignored, and the
    result is empty if either input is empty.
    """
    vectors = _select_valid_vectors(vectors)
    initial_state = {"radius": F.lit(None).cast("double"), "missed": F.lit(1.0)}
    total_cost = vectors.agg(F.sum(_row_cost())).first()[0] or 0
    # Size tiles to be half full on average, so that few need splitting.
    num_tiles = max(2 * hashing.tables * total_cost // PART_COMPONENTS, MIN_TILES)
    radius = _estimate_radius(
        vectors, _sample_vectors(vectors, hashing).withColumns(initial_state), k
    )

    pending = Step(_select_valid_vectors(queries).withColumns(initial_state), "queries")
    previous_results = []
    for pass_index in range(hashing.passes):
        tables = HashTables(hashing, pass_index, radius, num_tiles)
        indexed = with_computed_columns(
            vectors, ["embedding"], tables.home_keys, _KEYS_SCHEMA
        )
        state_cols = ["embedding", "radius", "missed"]
        probes = Step(
            with_computed_columns(
                pending.rows,
                state_cols,
                tables.probe_keys,
                _KEYS_SCHEMA,
                _QUERY_BLOCK_COMPONENTS,
            ),
            "probes",
        )
        neighbours = _search(indexed, probes.rows, num_tiles, k, *previous_results)
        unresolved = _find_unresolved_queries(probes.rows, neighbours.rows, tables, k)
        clear(pending, probes, *previous_results)
        pending = unresolved
        previous_results = [neighbours]
        if not pending.count:
            break
        radius = _median_radius(
            _sample_vectors(pending.rows, hashing),
            F.coalesce("radius", F.lit(hashing.width * radius)),
        )
    else:
        neighbours = _scan(vectors, pending.rows, k, *previous_results)
        clear(*previous_results)
    pending.clear()
    return neighbours.rows.select(
        "query_id", F.col("place").alias("rank"), "vec_id", "distance"
    )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    # NaN sorts above infinity, so one comparison excludes both.
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return deduplicate_by_key(
        df.select(F.col("vec_id").cast("long"), "embedding").filter(is_valid),
        "vec_id",
        "embedding",
    )


def _row_cost() -> Column:
    return F.greatest(F.size("embedding"), F.lit(MIN_ROW_COMPONENTS))


def _sample_vectors(df: DataFrame, hashing: LshConfig) -> DataFrame:
    return df.orderBy(F.xxhash64("vec_id")).limit(hashing.sample_rows)


def _median_radius(sample: DataFrame, radius: Column) -> float:
    return (
        sample.filter((radius > 0) & (radius < float("inf")))
        .agg(F.median(radius))
        .first()[0]
        or 1.0
    )


def _estimate_radius(vectors: DataFrame, sample: DataFrame, k: int) -> float:
    """Estimate the median distance to the ``k``-th nearest neighbour from ``sample``."""
    neighbours = _scan(vectors, sample, k)
    radius = _median_radius(
        neighbours.rows.filter(F.col("place") == k), F.col("distance")
    )
    neighbours.clear()
    return radius


def _find_unresolved_queries(
    queries: DataFrame, neighbours: DataFrame, tables: HashTables, k: int
) -> Step:
    """Return the queries whose miss probability at the distance of their ``k``-th result still exceeds the target."""
    radii = (
        neighbours.filter(F.col("place") == k)
        .select("query_id", "distance")
        .toDF("vec_id", "radius")
    )
    with_radius = queries.drop("radius").join(radii, "vec_id", "left")
    probe_count = F.size(F.flatten("keys"))
    with_miss_prob = with_computed_columns(
        with_radius,
        ["embedding", "radius", probe_count],
        tables.miss_chances,
        "chance double",
    )
    updated = with_miss_prob.select(
        "vec_id",
        "embedding",
        "radius",
        (F.col("missed") * F.col("chance")).alias("missed"),
    )
    return Step(updated.filter(F.col("missed") > 1 - tables.hashing.success), "queries")


def _scan(vectors: DataFrame, queries: DataFrame, k: int, *earlier: Step) -> Step:
    """Run an exact brute-force search by assigning all rows to a single bucket."""
    single_bucket = F.array(F.array(F.lit(0).cast("long")))
    return _search(
        vectors.withColumn("keys", single_bucket),
        queries.withColumn("keys", single_bucket),
        1,
        k,
        *earlier,
    )


def _search(
    indexed: DataFrame, queries: DataFrame, num_tiles: int, k: int, *earlier: Step
) -> Step:
    """Return each query's top ``k`` among the rows that share one of its ``keys`` and its ``earlier`` results.

    An oversized tile is split into parts of indexed rows and blocks of queries, and every part is paired with
    every block.
    """
    is_query = F.col("asks")
    combined = union_all(
        [
            indexed.withColumn("asks", F.lit(False)),
            queries.withColumn("asks", F.lit(True)),
        ]
    )
    exploded = combined.select(
        "vec_id", "embedding", "radius", "asks", F.explode("keys").alias("keys")
    )
    tiled = exploded.withColumn("tile", F.pmod(F.col("keys")[0], F.lit(num_tiles)))

    def count_splits(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, _row_cost() + F.size("keys"))) / PART_COMPONENTS
        )

    def assign_splits(count_col: str, replicate: Column) -> Column:
        hashed_split = F.array(F.pmod(F.xxhash64("vec_id"), count_col))
        return F.explode(
            F.when(replicate, F.sequence(F.lit(0), F.col(count_col) - 1)).otherwise(
                hashed_split
            )
        )

    split_counts = tiled.groupBy("tile").agg(
        count_splits(~is_query).alias("parts"), count_splits(is_query).alias("blocks")
    )
    split_plan = Step(split_counts.dropna(), "tiles")
    with_parts = tiled.join(split_plan.lookup, "tile").withColumn(
        "part", assign_splits("parts", is_query)
    )
    with_blocks = with_parts.withColumn(
        "block", assign_splits("blocks", ~is_query)
    ).withColumn("length", F.size("embedding"))
    schema = "query_id long, vec_id long, distance double"
    tile_results = map_groups(
        with_blocks.drop("parts", "blocks"),
        ["tile", "part", "block", "length"],
        partial(_rerank, k),
        schema,
    )
    merged = union_all([tile_results, *(step.rows for step in earlier)]).groupBy(
        "query_id", "vec_id"
    )
    deduplicated = merged.agg(F.min("distance").alias("distance"))
    neighbours = Step(
        top_n_per_key(deduplicated, ["query_id"], ["distance", "vec_id"], k),
        "neighbours",
    )
    split_plan.clear()
    return neighbours


def _rerank(k: int, tile: pa.RecordBatch) -> Columns:
    """For each query in a tile, return the ``k`` nearest rows in its probed buckets that are within its radius.

    Candidates that are provably too far are pruned using dot products; exact distances are computed for the rest.
    """
    entries = tile.drop_columns("embedding").append_column(
        "row", pa.array(np.arange(len(tile)))
    )
    query_entries = entries.filter(tile["asks"])
    index_entries = entries.filter(pc.invert(tile["asks"])).sort_by("vec_id")
    if not len(query_entries) or not len(index_entries):
        return [], [], []
    vectors, queries = (
        to_matrix(tile["embedding"], side["row"].to_numpy())
        for side in (index_entries, query_entries)
    )
    keys, probe_keys = (
        side["keys"].flatten().to_numpy() for side in (index_entries, query_entries)
    )
    ids = index_entries["vec_id"].to_numpy()
    key_counts = index_entries["keys"].value_lengths().to_numpy()
    # Duplicate vectors tie on distance, so only their k smallest ids, excluding the query's own, can be results.
    keys, members = _bucket_members(
        keys, segment_ids(key_counts), vectors, copies=k + 1
    )
    starts, ends = (
        np.searchsorted(keys, probe_keys, side) for side in ("left", "right")
    )
    sq_norms = np.einsum("nd,nd->n", vectors, vectors)
    # Allow for a self-match, and for each row appearing once per bucket it has in this tile.
    shortlist_size = (k + 1) * int(key_counts.max())

    def find_top_k(
        query_id: int,
        query: np.ndarray,
        radius: float,
        probe_range: tuple[int, int],
        dot_product_fn: _DotProductFn,
    ) -> tuple[np.ndarray, np.ndarray]:
        bucket_starts = starts[slice(*probe_range)]
        bucket_ends = ends[slice(*probe_range)]
        candidates = members[concat_ranges(bucket_starts, bucket_ends - bucket_starts)]
        if len(candidates) > _MIN_ROWS_PER_NEIGHBOUR * shortlist_size:
            candidates = candidates[
                _candidate_mask(
                    sq_norms[candidates] + query @ query,
                    dot_product_fn(candidates),
                    len(query),
                    radius,
                    shortlist_size,
                )
            ]
        candidates = np.unique(candidates)
        distances = _distances(vectors, candidates, query)
        in_radius = np.flatnonzero(
            (distances <= radius) & (ids[candidates] != query_id)
        )
        top_k = in_radius[distances[in_radius].argsort(kind="stable")[:k]]
        return ids[candidates[top_k]], distances[top_k]

    query_ids = query_entries["vec_id"].to_numpy()
    radii = query_entries["radius"].fill_null(np.inf).to_numpy()
    probe_ranges = pairwise(
        sizes_to_offsets(query_entries["keys"].value_lengths().to_numpy()).tolist()
    )
    dot_product_fns = _dot_products(queries, vectors, pairs=(ends - starts).sum())
    neighbour_ids, distances = zip(
        *map(find_top_k, query_ids, queries, radii, probe_ranges, dot_product_fns)
    )
    return (
        np.repeat(query_ids, [len(chunk) for chunk in neighbour_ids]),
        np.concatenate(neighbour_ids),
        np.concatenate(distances),
    )


def _bucket_members(
    keys: np.ndarray, row_indices: np.ndarray, vectors: np.ndarray, copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort ``keys`` with their ``row_indices``, dropping duplicate vectors beyond the first ``copies`` per bucket."""
    # Sorting by any fixed projection groups duplicate vectors together.
    projections = np.einsum("nd,d->n", vectors, np.cos(np.arange(vectors.shape[1])))[
        row_indices
    ]
    order = np.lexsort((projections, keys))
    keys, row_indices, keep_mask = (
        keys[order],
        row_indices[order],
        np.ones(len(row_indices), bool),
    )
    starts, sizes = find_runs(keys, projections[order])
    for start, size in zip(starts[sizes > copies], sizes[sizes > copies]):
        is_duplicate = (
            vectors[row_indices[start : start + size]] == vectors[row_indices[start]]
        ).all(axis=1)
        keep_mask[start + np.flatnonzero(is_duplicate)[copies:]] = False
    return keys[keep_mask], row_indices[keep_mask]


def _dot_products(
    queries: np.ndarray, vectors: np.ndarray, pairs: int
) -> Iterator[_DotProductFn]:
    """Yield one function per query that maps row indices to the query's dot products with those ``vectors``.

    If the candidate ``pairs`` are dense enough, batches of queries are multiplied by the full matrix. Each batch's
    result takes a quarter of the memory of ``vectors``.
    """
    if pairs < _MIN_MATMUL_DENSITY * len(queries) * len(vectors):
        for query in queries:
            yield lambda row_indices, query=query: vectors.take(
                row_indices, axis=0
            ) @ query
    else:
        batch_size = max(vectors.shape[1] // 4, 1)
        for start in range(0, len(queries), batch_size):
            for dot_products in queries[start : start + batch_size] @ vectors.T:
                yield dot_products.take


def _candidate_mask(
    sq_norm_sums: np.ndarray,
    dot_products: np.ndarray,
    length: int,
    radius: float,
    shortlist_size: int,
) -> np.ndarray:
    """Return a mask of the rows that may be within ``radius`` and among the ``shortlist_size`` nearest.

    ``sq_norm_sums`` holds ``|x|^2 + |q|^2``, so the squared distance is ``sq_norm_sums - 2 * dot_products``. The
    margin is twice the worst-case rounding error against the exact computation for vectors of this ``length``, so
    no neighbour or tie is lost. Rows that overflow are kept.
    """
    margin = 4 * (length + 5) * _FLOAT64_INFO.eps * sq_norm_sums + _FLOAT64_INFO.tiny
    lower_bounds = sq_norm_sums - margin - 2 * dot_products
    upper_bounds = sq_norm_sums + margin - 2 * dot_products
    threshold = np.fmin(
        np.partition(upper_bounds, shortlist_size - 1)[shortlist_size - 1], radius**2
    )
    return (lower_bounds <= threshold) | ~np.isfinite(lower_bounds)


def _distances(
    vectors: np.ndarray, row_indices: np.ndarray, query: np.ndarray
) -> np.ndarray:
    differences = vectors.take(row_indices, axis=0)
    differences -= query
    return np.sqrt(np.square(differences, out=differences).sum(axis=1))
