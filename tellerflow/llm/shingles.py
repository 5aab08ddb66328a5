"""Near-duplicate criteria, with kernels to sketch texts and to prefilter and verify candidate pairs."""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tellerflow.llm import setsketch
from tellerflow.llm.arrays import (
    binary_array,
    list_array,
    sizes_to_offsets,
    segment_ids,
    find_runs,
    segment_sums,
)
from tellerflow.llm.runtime import Columns
from tellerflow.llm.setsketch import JointEstimate
from tellerflow.llm.words import NOT_SPACE, Words, text_bytes

MAX_REGISTERS = 288


@dataclass(frozen=True)
class Resemblance:
    """Texts are near duplicates if the Jaccard similarity of their shingle sets is at least ``threshold``.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A shingle is ``shingle_words``
    consecutive words, or the entire text if it is shorter. Sketches are sized for a false negative rate of
    ``miss_chance`` for pairs exactly at the threshold; the rate is far lower for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if (
            not 0.1 <= self.threshold <= 1
            or not 0 < self.miss_chance < 1
            or self.shingle_words < 1
        ):
            raise ValueError(
                f"need a threshold from 0.1 to 1, a chance and at least one word, not {self}"
            )

    @cached_property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, to avoid rounding errors for pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    @cached_property
    def banding(self) -> tuple[int, int]:
        """LSH band count and registers per band: the longest bands that meet ``miss_chance`` in ``MAX_REGISTERS``."""
        for band_size in range(16, 0, -1):
            band_miss_prob = max(1 - self.threshold**band_size, self.miss_chance)
            num_bands = math.ceil(math.log(self.miss_chance) / math.log(band_miss_prob))
            if num_bands * band_size <= MAX_REGISTERS:
                break
        return num_bands, band_size

    def holds(self, intersection_size, left_size, right_size):
        """Check whether the given set and intersection sizes meet the threshold. Accepts numbers or columns."""
        numerator, denominator = self.ratio
        return (
            intersection_size * denominator
            >= (left_size + right_size - intersection_size) * numerator
        )

    def shingle_set(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the unhashed shingles, for exact comparisons unaffected by hash collisions."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes in one flat array, and the count per text."""
        words = Words.split(texts, NOT_SPACE, lower=True)
        starts, counts = words.windows(self.shingle_words)
        hashes = words.run_hashes(self.shingle_words)[starts]
        short_ids = np.flatnonzero((counts == 0) & (words.counts > 0))
        short_hashes = b"".join(
            _digest(words.hashes[words.offsets[i] : words.offsets[i + 1]])[:8]
            for i in short_ids
        )
        hashes = np.insert(
            hashes,
            sizes_to_offsets(counts)[short_ids],
            np.frombuffer(short_hashes, np.uint64),
        )
        counts[short_ids] = 1
        for start, end in pairwise(sizes_to_offsets(counts).tolist()):
            hashes[start:end].sort()
        text_ids = segment_ids(counts)
        distinct_indices, _ = find_runs(text_ids, hashes)
        return hashes[distinct_indices], np.bincount(
            text_ids[distinct_indices], minlength=len(texts)
        )

    def hash_lists(self, texts: pa.Array) -> Columns:
        hashes, sizes = self.hashed_sets(texts)
        return [list_array(sizes_to_offsets(sizes), hashes.view(np.int64))]

    def sketch(self, texts: pa.Array) -> Columns:
        """Return each text's shingle count, shingle set digest and sketch registers."""
        hashes, sizes = self.hashed_sets(texts)
        digests = [
            _digest(hashes[start:end])
            for start, end in pairwise(sizes_to_offsets(sizes).tolist())
        ]
        registers = setsketch.sketch(hashes, sizes, math.prod(self.banding))
        return (
            sizes,
            digests,
            binary_array(np.arange(len(texts) + 1) * registers[0].nbytes, registers),
        )

    def screen(
        self,
        left: pa.Array,
        right: pa.Array,
        left_sizes: pa.Array,
        right_sizes: pa.Array,
    ) -> Columns:
        """Flag the pairs of sketches that may meet the threshold."""
        return [
            self._plausible(
                _decode_registers(left),
                _decode_registers(right),
                left_sizes.to_numpy(),
                right_sizes.to_numpy(),
            )
        ]

    def verify(self, left: pa.Array, right: pa.Array) -> Columns:
        """Flag the pairs of texts that meet the threshold. Consecutive identical right texts are shingled once."""
        results, cached_text, right_set = [], None, set()
        for left_text, right_text in zip(text_bytes(left), text_bytes(right)):
            if right_text != cached_text:
                cached_text = right_text
                right_set = self.shingle_set(right_text)
            left_set = self.shingle_set(left_text)
            results.append(
                self.holds(len(left_set & right_set), len(left_set), len(right_set))
            )
        return [results]

    def spanning_links(self, batch: pa.RecordBatch) -> Columns:
        """Return a minimal set of edges that merges the components connected by near duplicates in ``batch``."""
        doc_ids = batch["doc_id"].to_numpy()
        sizes = batch["n_shingles"].to_numpy()
        registers = _decode_registers(batch["registers"])
        component = batch["component"].to_numpy().copy()
        shingle_ids: dict[tuple[bytes, ...], int] = {}
        shingle_sets = [
            np.array(
                [
                    shingle_ids.setdefault(shingle, len(shingle_ids))
                    for shingle in self.shingle_set(text)
                ]
            )
            for text in text_bytes(batch["text"])
        ]
        # Skip the largest component: every cross-component pair has an endpoint outside it.
        labels, component_sizes = np.unique(component, return_counts=True)
        unvisited = np.ones(len(doc_ids), bool)
        last_seen_row = np.full(len(shingle_ids), -1)
        edges = []
        for row in np.flatnonzero(component != labels[component_sizes.argmax()]):
            unvisited[row] = False
            candidates = np.flatnonzero(unvisited & (component != component[row]))
            candidates = candidates[
                self._plausible(
                    registers[row], registers[candidates], sizes[row], sizes[candidates]
                )
            ]
            if not len(candidates):
                continue
            last_seen_row[shingle_sets[row]] = row
            candidate_sets = [shingle_sets[candidate] for candidate in candidates]
            offsets = sizes_to_offsets([len(shingles) for shingles in candidate_sets])
            intersection_sizes = segment_sums(
                last_seen_row[np.concatenate(candidate_sets)] == row, offsets
            )
            for matched_row in candidates[
                self.holds(intersection_sizes, len(shingle_sets[row]), np.diff(offsets))
            ]:
                if component[matched_row] != component[row]:
                    component[component == component[matched_row]] = component[row]
                    edges.append((doc_ids[row], doc_ids[matched_row]))
        return list(np.array(edges, np.int64).reshape(-1, 2).T)

    def _plausible(self, left, right, left_sizes, right_sizes) -> np.ndarray:
        # LSH banding uses nearly all of the false negative budget.
        return JointEstimate.of(left, right, left_sizes, right_sizes).may_reach(
            self.threshold, self.miss_chance / 100
        )


def _digest(hashes: np.ndarray) -> bytes:
    return hashlib.sha256(hashes).digest()[:16]


def _decode_registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(
        b"".join(text_bytes(column)), setsketch.REGISTER_DTYPE
    ).reshape(len(column), -1)
