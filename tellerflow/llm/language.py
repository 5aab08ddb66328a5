"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share hash functions and each slot stores one bit per
language, so ANDing an n-gram's slots gives a bitmask of the languages that contain it. The predicted language is
the one with the highest hit rate, corrected for its filter's false positive rate.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerflow.llm.arrays import mix64
from tellerflow.llm.runtime import (
    Columns,
    Step,
    collect_bitmap,
    map_blocks,
    temp_column_name,
    with_computed_columns,
)
from tellerflow.llm.spelling import CODE_POINT_BLOCK_BYTES, WordCodePoints

UNDETERMINED = "und"
NGRAM_ORDERS = (2, 3, 4, 5)

# The filters take 2 MB for every eight languages.
SLOT_BITS = 21
NUM_HASHES = 2
MAX_LANGUAGES = 256

# An n-gram must meet both thresholds to enter a language's filter. The minimum frequency bounds the load factor.
# The minimum ratio to its highest frequency in any language excludes quotations and mislabelled documents.
MIN_FREQUENCY = 2e-6
MIN_RELATIVE_FREQUENCY = 0.25


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language.

    Bit ``i`` of each row of ``slots`` belongs to ``languages[i]``, whose false positive rate is ``false_rates[i]``.
    """

    languages: tuple[str, ...]
    slots: np.ndarray
    false_rates: np.ndarray

    def identify(self, texts: pa.Array) -> Columns:
        code_points = WordCodePoints.of(texts)
        masks = [
            self._masks(hashes) * is_valid[:, None]
            for hashes, is_valid in _hash_ngrams(code_points)
        ]
        ngram_counts = np.maximum(
            code_points.per_text(
                sum(code_points.depth >= order for order in NGRAM_ORDERS)
            ),
            1,
        )
        best_scores = np.full(len(texts), -np.inf)
        predictions = np.full(len(texts), UNDETERMINED, object)
        has_letter = code_points.per_text(code_points.is_letter) > 0
        for language_index, (language, false_positive_rate) in enumerate(
            zip(self.languages, self.false_rates)
        ):
            hits = code_points.per_text(
                sum(_get_bit(mask, language_index) for mask in masks)
            )
            scores = (hits / ngram_counts - false_positive_rate) / (
                1 - false_positive_rate
            )
            is_better = has_letter & (scores > best_scores)
            best_scores[is_better], predictions[is_better] = scores[is_better], language
        return predictions, best_scores.clip(0, 1)

    def _masks(self, hashes: np.ndarray) -> np.ndarray:
        """Return the bitmask of matching languages for each n-gram hash."""
        slot_indices = (
            (hashes >> SLOT_BITS * i) & (2**SLOT_BITS - 1) for i in range(NUM_HASHES)
        )
        return np.bitwise_and.reduce(
            [self.slots.take(slot, axis=0) for slot in slot_indices]
        )


def fit_language_filters(
    examples: DataFrame, documents_per_language: int = 5000
) -> LanguageFilters:
    """Fit one Bloom filter per language from the full ``text`` and the ``lang`` label of ``examples``.

    Languages with more than ``documents_per_language`` examples are downsampled to about that many, using a hash
    of ``doc_id`` and text. Each word counts once per document. Rows with a null text or language are ignored; if
    no rows remain, the result has no languages.
    """
    labelled = examples.select("doc_id", "text", F.col("lang").cast("string")).dropna(
        subset=["text", "lang"]
    )
    doc_counts = sorted(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"the examples have more than {MAX_LANGUAGES} languages")
    languages = tuple(language for language, _ in doc_counts)
    bytes_per_slot = max(-(-len(doc_counts) // 8), 1)

    language_index = (
        F.array_position(
            F.lit(list(languages)).cast("array<string>"), F.col("lang")
        ).cast("int")
        - 1
    )
    doc_count = F.get(
        F.lit([count for _, count in doc_counts]).cast("array<long>"), language_index
    )
    sample = labelled.filter(
        F.pmod(F.xxhash64("doc_id", "text"), doc_count) < documents_per_language
    )
    partial_counts = map_blocks(
        sample.select("text", language_index.alias("language")),
        _count_ngrams,
        "gram long, language int, uses long",
        CODE_POINT_BLOCK_BYTES,
    )
    counts = Step(
        partial_counts.groupBy("gram", "language").agg(F.sum("uses").alias("uses")),
        "grams",
    )
    bits = _filter_bits(counts.rows, len(languages), 8 * bytes_per_slot)
    slots = collect_bitmap(bits, "bit", 8 * bytes_per_slot << SLOT_BITS).reshape(
        -1, bytes_per_slot
    )
    counts.clear()
    return LanguageFilters(
        languages,
        slots,
        np.array(
            [_get_bit(slots, i).mean() ** NUM_HASHES for i in range(len(languages))]
        ),
    )


def identify_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns to ``docs``, based only on each row's full ``text``.

    ``score`` is the fraction of the text's n-grams found in the language, corrected for false positives, from 0
    to 1. Null texts and texts without letters are ``UNDETERMINED`` with score 0, as is every text if ``filters``
    has no languages. Ties go to the language that sorts first. Rows are scored independently, so duplicates and
    empty input need no special handling. Existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    text = F.col("text").cast("string")
    return with_computed_columns(
        docs,
        [text],
        filters.identify,
        "lang_pred string, score double",
        CODE_POINT_BLOCK_BYTES,
    )


def keep_languages(
    docs: DataFrame,
    filters: LanguageFilters,
    languages: Sequence[str] | None = None,
    min_score: float = 0.2,
) -> DataFrame:
    """Filter ``docs`` to rows whose predicted language is in ``languages`` (default: all fitted languages).

    Texts without letters, or whose best language scores below ``min_score``, are dropped. The remaining rows are
    returned unchanged.
    """
    match_col = temp_column_name()
    match_fn = partial(
        _match_languages,
        filters,
        list(filters.languages if languages is None else languages),
        min_score,
    )
    flagged = with_computed_columns(
        docs,
        [F.col("text").cast("string")],
        match_fn,
        f"{match_col} boolean",
        CODE_POINT_BLOCK_BYTES,
    )
    return flagged.filter(match_col).drop(match_col)


def _match_languages(
    filters: LanguageFilters, languages: list[str], min_score: float, texts: pa.Array
) -> Columns:
    predictions, scores = filters.identify(texts)
    return [np.isin(predictions, languages) & (scores >= min_score)]


def _get_bit(masks: np.ndarray, bit_index: int) -> np.ndarray:
    return masks[:, bit_index >> 3] >> (bit_index & 7) & 1


def _hash_ngrams(
    code_points: WordCodePoints,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the hashes of the n-grams ending at each code point, and a validity mask."""
    for order, keys in code_points.grams(max(NGRAM_ORDERS)):
        if order in NGRAM_ORDERS:
            yield mix64(keys).view(np.int64), code_points.depth >= order


def _count_ngrams(examples: pa.RecordBatch) -> Columns:
    code_points = WordCodePoints.of(examples["text"])
    labels = examples["language"].to_numpy()
    ngrams = list(_hash_ngrams(code_points))
    chunks = []
    for language in np.unique(labels):
        occurrences = code_points.per_code(labels == language).astype(np.int64)
        for hashes, is_valid in ngrams:
            mask = is_valid & (occurrences > 0)
            totals = pa.table(
                {"gram": hashes[mask], "uses": occurrences[mask]}
            ).group_by("gram", use_threads=False)
            totals = totals.aggregate([("uses", "sum")])
            chunks.append(
                (totals["gram"], np.full(len(totals), language), totals["uses_sum"])
            )
    return [np.concatenate(column) for column in zip(*chunks)]


def _filter_bits(counts: DataFrame, languages: int, bits_per_slot: int) -> DataFrame:
    totals = dict(counts.groupBy("language").sum("uses").collect())
    total = F.get(
        F.lit([totals.get(i, 1) for i in range(languages)]).cast("array<long>"),
        "language",
    )
    frequencies = counts.withColumn("share", F.col("uses") / total).filter(
        F.col("share") >= MIN_FREQUENCY
    )
    with_max_frequency = frequencies.withColumn(
        "greatest", F.max("share").over(Window.partitionBy("gram"))
    )
    selected = with_max_frequency.filter(
        F.col("share") >= MIN_RELATIVE_FREQUENCY * F.col("greatest")
    )
    slot_indices = (
        F.shiftright("gram", SLOT_BITS * i).bitwiseAND(2**SLOT_BITS - 1)
        for i in range(NUM_HASHES)
    )
    return selected.select(
        F.explode(
            F.array(
                *(slot * bits_per_slot + F.col("language") for slot in slot_indices)
            )
        ).alias("bit")
    )
