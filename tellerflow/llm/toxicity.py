"""Toxicity scoring based on a text's likelihood under toxic and non-toxic (ordinary) Kneser-Ney models."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerflow.llm.arrays import mix64, segment_ids, segment_sums
from tellerflow.llm.kneser_ney import KneserNeyPair, fit_kneser_ney
from tellerflow.llm.runtime import Columns, Step, clear, with_computed_columns
from tellerflow.llm.spelling import CODE_POINT_BLOCK_BYTES, WordCodePoints
from tellerflow.llm.words import NOT_SPACE, Words

# Smoothing term added to each text's character count, so that one unusual word cannot dominate a very short text.
PRIOR_LENGTH = 200

# Mixture weight: a toxic text draws this fraction of its words from the toxic model and the rest from the
# ordinary one, which limits how much harmless words can offset a toxic one.
MARKED_SHARE = 0.1

_SCORES_SCHEMA = (
    "ordinary_log_likelihood double, toxic_log_likelihood double, score double"
)

# Bin width and clipping bound for the log-likelihood margins used in calibration.
_MARGIN_STEP = 1e-4
_MARGIN_BOUND = 1.0
_RIDGE = 0.01
_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier whose log odds are ``intercept`` plus ``slope`` times the log-likelihood difference."""

    classes: KneserNeyPair
    intercept: float = 0.0
    slope: float = 0.0

    def score(self, texts: pa.Array) -> Columns:
        code_points = WordCodePoints.of(texts)
        smoothed_length = code_points.per_text(code_points.depth > 0) + PRIOR_LENGTH
        ordinary_ll, raw_toxic_ll = (
            segment_sums(row, code_points.offsets)
            for row in self.classes.log_probabilities(code_points)
        )
        toxic_ll = np.logaddexp(
            ordinary_ll + np.log1p(-MARKED_SHARE), raw_toxic_ll + np.log(MARKED_SHARE)
        )
        ordinary_ll = code_points.over_uses(ordinary_ll) / smoothed_length
        toxic_ll = code_points.over_uses(toxic_ll) / smoothed_length
        return (
            ordinary_ll,
            toxic_ll,
            _logistic(self.intercept + self.slope * (toxic_ll - ordinary_ll)),
        )


def fit_toxicity(
    examples: DataFrame, order: int = 6, max_grams: int = 300_000
) -> ToxicityModel:
    """Fit a model on the full ``text`` and the ``toxic`` label (boolean or 0/1) of all ``examples``.

    ``order`` is the character n-gram length, and ``max_grams`` limits the size of the model that tasks load. Exact
    duplicates and most near-duplicates share the weight of one example, so a heavily duplicated text cannot dominate
    its class. Unlabelled rows are ignored. If only one class is present, every text gets that class's score; with no
    labelled rows, every text scores 0.5.
    """
    labelled = examples.select(
        F.col("text").cast("string"), F.col("toxic").cast("boolean")
    ).dropna(subset="toxic")
    hashed = Step(
        with_computed_columns(labelled, ["text"], _compute_minhash_keys, "family long"),
        "examples",
    )
    duplicate_counts = Step(
        hashed.rows.groupBy("family", "toxic").count().filter(F.col("count") > 1),
        "families",
    )
    with_counts = hashed.rows.join(duplicate_counts.lookup, ["family", "toxic"], "left")
    weighted = with_counts.select(
        "text", "toxic", (1 / F.coalesce("count", F.lit(1))).alias("weight")
    )

    class_models = fit_kneser_ney(weighted, order, max_grams)
    margin = F.col("toxic_log_likelihood") - F.col("ordinary_log_likelihood")
    margin_bin = F.round(
        F.greatest(F.least(margin, F.lit(_MARGIN_BOUND)), F.lit(-_MARGIN_BOUND))
        / _MARGIN_STEP
    )
    scored = score_toxicity(weighted, ToxicityModel(class_models))
    histogram = scored.groupBy(
        margin_bin * _MARGIN_STEP, F.col("toxic").cast("double")
    ).agg(F.round(F.sum("weight"), 6))
    bins = np.array(sorted(histogram.collect())).reshape(-1, 3)
    clear(hashed, duplicate_counts)
    return ToxicityModel(class_models, *_calibrate(*bins.T))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``ordinary_log_likelihood``, ``toxic_log_likelihood`` and ``score``, computed from the full ``text`` only.

    The log-likelihoods are per character, and ``score`` is the calibrated probability of toxicity. A text that is
    null or has no letters is equally likely under both classes and is scored with a margin of zero. Rows are scored
    independently, so identical texts get the same score, and duplicate rows and empty input need no special
    handling. Existing columns with the output names are replaced.
    """
    return with_computed_columns(
        docs,
        [F.col("text").cast("string")],
        model.score,
        _SCORES_SCHEMA,
        CODE_POINT_BLOCK_BYTES,
    )


def _compute_minhash_keys(texts: pa.Array) -> Columns:
    """Return each text's minimum shingle hash, which near-duplicates tend to share.

    Texts shorter than one shingle fall back to a hash of all their words.
    """
    words = Words.split(texts, NOT_SPACE, lower=True)
    starts, counts = words.windows(_SHINGLE_WORDS)
    min_hashes = np.full(len(texts), np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(
        min_hashes, segment_ids(counts), words.run_hashes(_SHINGLE_WORDS)[starts]
    )
    return [
        np.where(
            counts,
            min_hashes,
            mix64(segment_sums(words.hashes.view(np.int64), words.offsets)),
        ).view(np.int64)
    ]


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _calibrate(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression with Newton's method and return its intercept and slope.

    A small ridge penalty keeps the coefficients finite when the classes are perfectly separable.
    """
    if not len(margins):
        return 0.0, 0.0
    scale = np.sqrt(np.average(margins**2, weights=weights)) or 1.0
    features = np.stack([np.ones_like(margins), margins / scale])
    coefficients = np.zeros(2)
    for _ in range(200):
        probabilities = _logistic(coefficients @ features)
        gradient = (
            features @ (weights * (probabilities - labels)) + _RIDGE * coefficients
        )
        hessian = features * (
            weights * probabilities * (1 - probabilities)
        ) @ features.T + _RIDGE * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(np.abs(step).max(), 1)
    return float(coefficients[0]), float(coefficients[1] / scale)
