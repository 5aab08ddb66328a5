"""Two class-conditional, interpolated Kneser-Ney models of character n-grams in words (Chen and Goodman, 1998).

Each class has its own counts at the highest order. The lower orders use continuation counts shared by both
classes. The classes are usually very imbalanced, so sampling noise alone would make every rare n-gram look
discriminative. An n-gram therefore keeps its per-class counts only if they differ significantly; the other n-grams
with the same context split the remaining probability mass according to their pooled counts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerflow.llm.runtime import Columns, Step, clear, map_blocks
from tellerflow.llm.spelling import CODE_POINT_BLOCK_BYTES, WordCodePoints, ngram_keys

CLASSES = ("ordinary", "toxic")
DISCOUNT = 0.75

# Counts differ significantly if the G-test statistic exceeds MIN_EVIDENCE (p of about 1e-4)
# and one class's rate is more than MIN_RATIO times the other's.
MIN_EVIDENCE = 15.0
MIN_RATIO = 4.0

# The lowest order backs off to a uniform distribution over all code points.
_UNIFORM_PROBABILITY = 1 / 0x110000


@dataclass(frozen=True)
class KneserNeyPair:
    """A pair of interpolated Kneser-Ney models, one per class.

    For each class, ``P(gram) = share(gram) + backoff(context) * P(gram[1:])``.

    ``shares`` (discounted probabilities) and ``backoffs`` (backoff weights) have one row per class and one column
    per entry in ``keys``, plus a final column for out-of-vocabulary n-grams.
    """

    order: int
    keys: np.ndarray
    shares: np.ndarray
    backoffs: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)

    def log_probabilities(self, code_points: WordCodePoints) -> np.ndarray:
        """Return the log probability of each code point given the preceding ones in its word.

        The result has one row per class and is 0 at positions outside words.
        """
        probabilities = np.full(
            (len(CLASSES), len(code_points.codes)), _UNIFORM_PROBABILITY
        )
        context_ids = self._index.get_indexer(np.zeros(1, np.uint64))
        for order, keys in code_points.grams(self.order):
            within_word = (code_points.depth >= order) | (order == 1)
            ngram_ids = np.full(len(keys), -1)
            ngram_ids[within_word] = self._index.get_indexer(keys[within_word])
            probabilities *= self.backoffs.take(
                np.where(within_word, context_ids, -1), axis=1
            )
            probabilities += self.shares.take(ngram_ids, axis=1)
            context_ids = np.roll(ngram_ids, 1)
        return np.log(probabilities) * (code_points.depth > 0)


def fit_kneser_ney(examples: DataFrame, order: int, max_grams: int) -> KneserNeyPair:
    """Fit both models on ``examples``, which has ``text``, boolean ``toxic`` and ``weight`` columns.

    Counts are computed over all examples, with each distinct word counted once per example. The models are then
    pruned to at most ``max_grams`` n-grams, preferring discriminative and then frequent ones. The probability mass
    of pruned n-grams goes to the backoff weights.
    """
    ddl = "gram string, ordinary double, toxic double"
    partial_counts_df = map_blocks(
        examples, partial(_count_ngrams, order), ddl, CODE_POINT_BLOCK_BYTES
    )
    # Round so that floating-point summation order does not affect the counts.
    counts = Step(
        partial_counts_df.groupBy("gram").agg(
            *(F.round(F.sum(c), 6).alias(c) for c in CLASSES)
        ),
        "grams",
    )
    estimates = Step(
        _estimate_highest_order(counts.rows).unionByName(
            _estimate_lower_orders(counts.rows)
        ),
        "shares",
    )
    retained = (
        estimates.rows.where(
            F.col("tier") > _highest_pruned_tier(estimates.rows, max_grams)
        )
        .toArrow()
        .sort_by("gram")
    )
    clear(counts, estimates)

    keys, key_ids = np.unique(
        np.append(ngram_keys(retained["gram"]), ngram_keys(retained["context"])),
        return_inverse=True,
    )
    probabilities, context_mass = (
        np.array(
            [
                np.bincount(ids, retained[name].to_numpy(), len(keys) + 1)
                for name in CLASSES
            ],
            float,
        )
        for ids in np.split(key_ids, 2)
    )
    return KneserNeyPair(
        order, keys, probabilities, np.maximum(1 - context_mass, 1e-12)
    )


def _count_ngrams(order: int, examples: pa.RecordBatch) -> Columns:
    """Compute weighted per-class counts of the longest n-gram ending at each code point.

    That n-gram is shorter than ``order`` only at the start of a word.
    """
    code_points = WordCodePoints.of(examples["text"])
    lengths = np.minimum(code_points.depth, order)
    longest_keys = np.zeros(len(code_points.codes), np.uint64)
    for size, keys in code_points.grams(order):
        np.copyto(longest_keys, keys, where=lengths == size)
    ends = np.flatnonzero(lengths)
    ngram_ids, unique_keys = pd.factorize(longest_keys[ends])
    sample_ends = np.empty(len(unique_keys), np.int64)
    sample_ends[ngram_ids] = ends
    positions = (sample_ends - lengths[sample_ends] + 1)[:, None] + np.arange(order)
    ngram_codes = (
        code_points.codes.take(positions, mode="clip")
        * (positions <= sample_ends[:, None])
    ).astype(np.uint32)

    weight = examples["weight"].to_numpy()
    toxic = examples["toxic"].to_numpy(zero_copy_only=False)
    counts = (
        np.bincount(
            ngram_ids, code_points.per_code(weight * mask)[ends], len(sample_ends)
        )
        for mask in (~toxic, toxic)
    )
    return ngram_codes.view(f"U{order}").ravel(), *counts


def _with_context(ngrams_df: DataFrame) -> DataFrame:
    return ngrams_df.withColumn("context", F.left("gram", F.length("gram") - 1))


def _over_context(value: Column | str) -> Column:
    """Sum ``value`` over each context. Window partitions are bounded, with at most one row per character."""
    return F.sum(value).over(Window.partitionBy("context"))


def _discounted_probability(count: Column, total: Column) -> Column:
    return F.coalesce(
        F.try_divide(F.greatest(count - DISCOUNT, F.lit(0.0)), total), F.lit(0.0)
    )


def _count_tier(count: Column) -> Column:
    return F.floor(4 * F.log2(count + 1))


def _estimate_highest_order(counts_df: DataFrame) -> DataFrame:
    ordinary = F.col("ordinary")
    toxic = F.col("toxic")
    is_significant = F.col("telling")
    totals_df = _with_context(counts_df).withColumns(
        {f"all_{name}": _over_context(name) for name in CLASSES}
    )
    flagged_df = totals_df.withColumn(
        "telling",
        _rates_differ(ordinary, F.col("all_ordinary"), toxic, F.col("all_toxic")),
    )
    residuals_df = flagged_df.withColumns(
        {
            f"rest_{c}": _over_context(F.when(is_significant, 0.0).otherwise(F.col(c)))
            for c in CLASSES
        }
    )
    pooled = _discounted_probability(
        ordinary + toxic, F.col("rest_ordinary") + F.col("rest_toxic")
    )

    def estimate_probability(name: str) -> Column:
        residual_mass = F.coalesce(
            F.try_divide(f"rest_{name}", f"all_{name}"), F.lit(1.0)
        )
        return (
            F.when(
                is_significant,
                _discounted_probability(F.col(name), F.col(f"all_{name}")),
            )
            .otherwise(pooled * residual_mass)
            .alias(name)
        )

    tier = _count_tier(ordinary + toxic) + F.when(is_significant, 1000).otherwise(0)
    return residuals_df.select(
        "gram", "context", *map(estimate_probability, CLASSES), tier.alias("tier")
    )


def _rates_differ(
    left: Column, left_total: Column, right: Column, right_total: Column
) -> Column:
    def log_likelihood(count: Column, total: Column) -> Column:
        return sum(
            F.when(n > 0, n * F.log(F.try_divide(n, total))).otherwise(0.0)
            for n in (count, total - count)
        )

    unpooled_log_likelihood = log_likelihood(left, left_total) + log_likelihood(
        right, right_total
    )
    g_statistic = 2 * (
        unpooled_log_likelihood - log_likelihood(left + right, left_total + right_total)
    )
    rates = left * right_total, right * left_total
    return (g_statistic > MIN_EVIDENCE) & (
        F.greatest(*rates) > MIN_RATIO * F.least(*rates)
    )


def _estimate_lower_orders(counts_df: DataFrame) -> DataFrame:
    """Estimate lower-order probabilities from continuation counts (the number of distinct preceding characters)."""
    suffixes = F.transform(
        F.sequence(F.lit(1), F.length("gram") - 1),
        lambda start: F.substr("gram", start),
    )
    suffixes_df = counts_df.select(F.explode(suffixes).alias("longer")).distinct()
    continuations_df = _with_context(
        suffixes_df.groupBy(F.substr("longer", F.lit(2)).alias("gram")).count()
    )
    probability = _discounted_probability(F.col("count"), _over_context("count"))
    return continuations_df.select(
        "gram",
        "context",
        *map(probability.alias, CLASSES),
        _count_tier(F.col("count")).alias("tier"),
    )


def _highest_pruned_tier(estimates_df: DataFrame, max_grams: int) -> int:
    remaining = max_grams
    for tier, count in sorted(
        estimates_df.groupBy("tier").count().collect(), reverse=True
    ):
        remaining -= count
        if remaining < 0:
            return tier
    return -1
