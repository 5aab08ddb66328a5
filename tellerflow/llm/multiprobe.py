"""Bucket keys for multiprobe p-stable LSH (Datar et al., 2004; Lv et al., 2007).

Each hash projects a vector onto a Gaussian direction and quantizes the result into slots. A neighbour at distance
``r`` is offset from the query by a normal variable with standard deviation ``r``, so its probability of falling in
any given bucket is known. A query probes the buckets of all tables in descending order of that probability, until
it reaches the target success probability.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tellerflow.llm.arrays import list_array, sizes_to_offsets, segment_ids, find_runs
from tellerflow.llm.runtime import Columns

_DEVIATES = np.linspace(0, 8, 1601)
_NORMAL_TAIL = np.array(
    [math.erfc(deviate / math.sqrt(2)) / 2 for deviate in _DEVIATES]
)
_EPSILON = 1e-30


@dataclass(frozen=True)
class LshConfig:
    """Parameters for a multiprobe LSH search.

    A search runs up to ``passes`` passes of ``tables`` hash tables each. Every table combines ``hashes`` hash
    functions into a key, and a query probes up to ``probes`` of its buckets.

    The slot width is ``width`` times the typical distance to the k-th neighbour, estimated from a sample of
    ``sample_rows`` rows. A search stops once a row at the distance of its k-th result would have been found with
    probability ``success``. Nearer rows are found with higher probability.
    """

    tables: int = 3
    passes: int = 4
    hashes: int = 12
    probes: int = 256
    width: float = 3.0
    success: float = 0.98
    sample_rows: int = 32
    seed: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.hashes <= 20 or not 0 < self.success < 1:
            raise ValueError(
                f"need 1 to 20 hashes and a chance of success below 1, not {self}"
            )


@dataclass(frozen=True)
class HashTables:
    """The hash tables for pass ``number``, tuned for neighbours at distance ``radius``.

    Buckets are partitioned into tiles by ``key % tiles``. A vector's keys are returned as one list per tile,
    omitting tiles where it has none.
    """

    hashing: LshConfig
    number: int
    radius: float
    tiles: int

    def home_keys(self, vectors: pa.ListArray) -> Columns:
        """Return the key of the bucket that each vector hashes to in every table."""
        dims = vectors.value_lengths().to_numpy()
        keys = np.empty((len(vectors), self.hashing.tables), np.int64)
        for dim in np.unique(dims):
            keys[dims == dim], _ = self._place(to_matrix(vectors.filter(dims == dim)))
        return [self._by_tile(keys.ravel(), np.full(len(vectors), self.hashing.tables))]

    def probe_keys(
        self, queries: pa.ListArray, radii: pa.Array, prior_miss_probs: pa.Array
    ) -> Columns:
        """Return the bucket keys to probe to reduce each query's miss probability at its radius to the target."""
        selected_keys = []
        for query, radius, prior in zip(
            queries,
            radii.fill_null(self.radius).to_numpy(),
            prior_miss_probs.to_numpy(),
        ):
            keys, miss_probs = self.probe_order(query.values.to_numpy(), radius)
            selected_keys.append(
                keys[
                    : np.count_nonzero(prior * miss_probs > 1 - self.hashing.success)
                    + 1
                ]
            )
        return [
            self._by_tile(
                np.concatenate(selected_keys),
                np.array([len(keys) for keys in selected_keys]),
            )
        ]

    def miss_chances(
        self, queries: pa.ListArray, radii: pa.Array, probe_counts: pa.Array
    ) -> Columns:
        """Return the probability that each query's first ``probe_counts`` probes miss a row at its radius."""
        query_states = zip(
            queries, radii.fill_null(math.inf).to_numpy(), probe_counts.to_numpy()
        )
        return [
            [
                self.probe_order(query.values.to_numpy(), radius)[1][count - 1]
                for query, radius, count in query_states
            ]
        ]

    def probe_order(
        self, query: np.ndarray, radius: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return bucket keys, most probable first, and the miss probability at ``radius`` after each probe.

        The order depends on ``self.radius`` rather than ``radius``, so the same probe sequence can be re-evaluated
        once the actual radius is known.
        """
        (base_keys,), (slot_offsets,) = self._place(query[None].astype(float))
        factors = _build_hash_family(self.hashing, self.number, len(query)).factors
        boundary_dists = np.minimum(slot_offsets, 1 - slot_offsets)
        key_deltas = np.where(slot_offsets < 0.5, -factors, factors)
        hash_order = boundary_dists.argsort(axis=1)
        boundary_dists = np.take_along_axis(boundary_dists, hash_order, 1)
        key_deltas = np.take_along_axis(key_deltas, hash_order, 1)
        keys = base_keys[:, None] + key_deltas @ _perturbations(self.hashing)
        order = np.argsort(
            -self._chances(boundary_dists, self.radius), axis=None, kind="stable"
        )
        # Buckets within a table are mutually exclusive, and misses are independent across tables.
        table_mask = order // keys.shape[1] == np.arange(len(keys))[:, None]
        hit_probs = (
            self._chances(boundary_dists, radius).ravel()[order] * table_mask
        ).cumsum(axis=1)
        return keys.ravel()[order], np.maximum(1 - hit_probs, 0).prod(axis=0)

    def _chances(self, boundary_dists: np.ndarray, radius: float) -> np.ndarray:
        """Return, per table and perturbation, the probability that the bucket holds a given row at ``radius``."""
        sigma = max(radius / self.radius / self.hashing.width, _EPSILON)

        def tail_prob(offsets: np.ndarray) -> np.ndarray:
            return np.interp(offsets / sigma, _DEVIATES, _NORMAL_TAIL)

        log_p_same = np.log(
            np.maximum(
                1 - tail_prob(boundary_dists) - tail_prob(1 - boundary_dists), _EPSILON
            )
        )
        log_p_adjacent = np.log(
            np.maximum(
                tail_prob(boundary_dists) - tail_prob(1 + boundary_dists), _EPSILON
            )
        )
        return np.exp(
            log_p_same.sum(axis=1)[:, None]
            + (log_p_adjacent - log_p_same) @ _perturbations(self.hashing)
        )

    def _place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's bucket key per table and its fractional offset within each slot."""
        family = _build_hash_family(self.hashing, self.number, vectors.shape[1])
        # Unlike matmul, einsum rounds a row identically in any batch, so task retries produce the same keys.
        projected = np.einsum("nd,thd->nth", vectors, family.directions)
        positions = np.nan_to_num(
            projected / (self.hashing.width * self.radius) + family.shifts
        )
        slots = np.floor(positions).clip(-(2**62), 2**62).astype(np.int64)
        return (slots * family.factors).sum(axis=2) + family.salts, positions % 1

    def _by_tile(self, keys: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
        row_indices = segment_ids(sizes)
        keys = keys[np.lexsort((keys % self.tiles, row_indices))]
        starts, counts = find_runs(row_indices, keys % self.tiles)
        return list_array(
            sizes_to_offsets(np.bincount(row_indices[starts])),
            list_array(sizes_to_offsets(counts), keys),
        )


def to_matrix(
    vectors: pa.ListArray, selection: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """Convert equal-length vectors, or a ``selection`` of them, to a float64 matrix with one row per vector."""
    return (
        vectors.flatten()
        .to_numpy()
        .reshape(len(vectors), -1)[selection]
        .astype(float, copy=False)
    )


class _HashFamily(NamedTuple):
    """Random parameters of the hash functions for one pass.

    A key is a random linear combination of slot indices, so moving by one slot adds or subtracts that hash's factor.
    """

    directions: np.ndarray
    shifts: np.ndarray
    factors: np.ndarray
    salts: np.ndarray


@lru_cache(maxsize=16)
def _build_hash_family(hashing: LshConfig, number: int, length: int) -> _HashFamily:
    rng = np.random.default_rng([hashing.seed, number])
    shape = (hashing.tables, hashing.hashes)
    factors, salts = (
        rng.integers(-(2**63), 2**63, size) for size in (shape, hashing.tables)
    )
    return _HashFamily(
        rng.standard_normal((*shape, length)), rng.random(shape), factors, salts
    )


@cache
def _perturbations(hashing: LshConfig) -> np.ndarray:
    """Return the most probable perturbation vectors as the columns of a 0/1 matrix.

    Rows are hashes ranked by distance to a slot boundary. A 1 moves that hash to its nearer adjacent slot.
    """
    subsets = np.arange(2**hashing.hashes) >> np.arange(hashing.hashes)[:, None] & 1
    ranks = np.arange(1, hashing.hashes + 1)
    # Each rank's cost is proportional to its expected squared distance to the slot boundary.
    costs = (ranks * (ranks + 1)) @ subsets
    return subsets[:, costs.argsort(kind="stable")[: hashing.probes]]
