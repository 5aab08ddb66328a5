"""SetSketch (Ertl, 2021): registers that hold truncated logarithms of exponentially distributed minima.

The sketch of a union is the element-wise maximum of the sketches. The probability that two sets collide in a
register is at least their Jaccard similarity, so bands of registers are locality-sensitive hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tellerflow.llm.arrays import GOLDEN_RATIO_64, mix64, segment_ids

# With this base and rate, 16-bit registers cover cardinalities from 1 to 10^18.
BASE = 1.001
RATE = 20.0
REGISTER_DTYPE = np.dtype("<u2")

_SLOT_BITS = 20


def sketch(elements: np.ndarray, sizes: np.ndarray, num_registers: int) -> np.ndarray:
    """Compute one row of ``num_registers`` registers per set. ``elements`` concatenates the sets' 64-bit values.

    Each element seeds an ascending sequence of exponentially spaced points and assigns them to random registers,
    which keep their minimum. An element stops sampling once its points exceed all minima of its set, so the
    elements of a large set draw about one point each, regardless of the number of registers.
    """
    minima = np.full((len(sizes), num_registers), np.inf)
    set_ids = segment_ids(sizes)
    last_points = np.zeros(len(elements))
    n_drawn = 0
    while len(elements):
        draws = np.arange(n_drawn, n_drawn + n_drawn // 2 + 1, dtype=np.uint64)
        bits = mix64(elements + (draws * GOLDEN_RATIO_64)[:, None])
        spacings = -np.log(((bits >> _SLOT_BITS) + 0.5) / 2.0 ** (64 - _SLOT_BITS))
        points = last_points + spacings.cumsum(axis=0)
        slots = ((bits & (2**_SLOT_BITS - 1)) * num_registers >> _SLOT_BITS).view(
            np.int64
        )
        np.minimum.at(
            minima.reshape(-1),
            (set_ids * num_registers + slots).ravel(),
            points.ravel(),
        )
        active = points[-1] < minima.max(axis=1)[set_ids]
        elements = elements[active]
        set_ids = set_ids[active]
        last_points = points[-1][active]
        n_drawn = n_drawn + len(draws)
    levels = np.floor(1 - np.log(minima / (num_registers * RATE)) / np.log(BASE))
    return levels.clip(0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of their sets' union."""
    return np.maximum(left, right)


@dataclass(frozen=True)
class JointEstimate:
    """Per-pair counts of left registers that are ``above``, ``below`` and ``equal`` to the right registers.

    ``left_share`` is the left set's size divided by the sum of both sizes.
    """

    above: np.ndarray
    below: np.ndarray
    equal: np.ndarray
    left_share: np.ndarray

    @classmethod
    def of(
        cls,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> JointEstimate:
        above = np.count_nonzero(left > right, axis=-1)
        below = np.count_nonzero(left < right, axis=-1)
        return cls(
            above,
            below,
            right.shape[-1] - above - below,
            left_sizes / (left_sizes + right_sizes),
        )

    @property
    def ceiling(self) -> np.ndarray:
        """Upper bound on the Jaccard similarity, given the set sizes."""
        min_share = np.minimum(self.left_share, 1 - self.left_share)
        return min_share / (1 - min_share)

    def log_likelihood(self, similarity: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of the register counts, given the Jaccard ``similarity``."""
        left_share = self.left_share
        right_share = 1 - self.left_share
        p_above, p_below = (
            -np.log1p(
                -np.maximum(share - other_share * similarity, 1e-12) * (BASE - 1) / BASE
            )
            / np.log(BASE)
            for share, other_share in (
                (left_share, right_share),
                (right_share, left_share),
            )
        )
        return (
            self.above * np.log(p_above)
            + self.below * np.log(p_below)
            + self.equal * np.log1p(-p_above - p_below)
        )

    def similarity(self) -> np.ndarray:
        """Return the maximum-likelihood Jaccard estimate. The likelihood is concave, so grid refinement finds it."""
        estimate = self.ceiling / 2
        step = self.ceiling / 8
        for _ in range(5):
            grid = (estimate + step * np.arange(-4, 5)[:, None]).clip(0, self.ceiling)
            estimate = np.choose(self.log_likelihood(grid).argmax(axis=0), grid)
            step = step / 4
        return estimate

    def may_reach(self, threshold: float, miss_rate: float) -> np.ndarray:
        """Return False where a likelihood-ratio test rules out ``threshold``. ``miss_rate`` bounds false negatives."""
        estimate = self.similarity()
        log_ratio = self.log_likelihood(estimate) - self.log_likelihood(
            np.minimum(threshold, self.ceiling)
        )
        return (self.ceiling >= threshold - 1e-9) & (
            (estimate >= threshold) | (log_ratio <= -np.log(miss_rate))
        )
