"""Character n-grams for a block of texts, computed once per distinct word."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tellerflow.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    segment_ids,
    find_runs,
    segment_sums,
)
from tellerflow.llm.words import ALPHABETIC, Words, text_bytes

SPACE = ord(" ")

# Larger blocks contain more repeated words, so they benefit more from dictionary encoding.
CODE_POINT_BLOCK_BYTES = 2 << 20


@dataclass(frozen=True)
class WordCodePoints:
    """Dictionary-encoded words, stored as lowercase code points with a space before and after each word.

    Word ``w`` is ``codes[offsets[w]:offsets[w + 1]]``, including its trailing space. Characters other than letters
    and combining marks are treated as spaces. The word ids of text ``t`` are
    ``uses[use_offsets[t]:use_offsets[t + 1]]``.
    """

    codes: np.ndarray
    is_letter: np.ndarray
    offsets: np.ndarray
    uses: np.ndarray
    use_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordCodePoints:
        words = Words.split(texts, ALPHABETIC, lower=True)
        encoded = words.take(np.arange(words.offsets[-1])).dictionary_encode()
        vocab_text = (
            b" ".join([b"", *text_bytes(encoded.dictionary), b""])
            .decode(errors="replace")
            .lower()
        )
        codes = np.frombuffer(vocab_text.encode("utf-32-le"), "<u4").astype(np.int64)
        category_lookup = np.zeros(codes.max() + 1, np.uint8)
        distinct_codes = np.flatnonzero(np.bincount(codes))
        category_lookup[distinct_codes] = [
            ord(unicodedata.category(chr(code))[0]) for code in distinct_codes.tolist()
        ]
        categories = category_lookup[codes]
        is_letter = categories == ord("L")
        cleaned = np.where(is_letter | (categories == ord("M")), codes, SPACE)
        return cls(
            cleaned,
            is_letter,
            np.flatnonzero(codes == SPACE) + 1,
            encoded.indices.to_numpy(),
            words.offsets,
        )

    @cached_property
    def depth(self) -> np.ndarray:
        """Length of the longest n-gram ending at each position, including the word's leading space; 0 outside words."""
        positions = np.arange(len(self.codes))
        is_space = self.codes == SPACE
        max_lengths = (
            positions[1:] + 1 - np.maximum.accumulate(positions * is_space)[:-1]
        )
        return np.append(0, max_lengths * ~(is_space[1:] & is_space[:-1]))

    def grams(self, max_order: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each order from 1 with the hash of the n-gram ending at each position, valid only up to ``depth``."""
        char_hashes = mix64(self.codes)
        hashes = char_hashes
        for order in range(1, max_order + 1):
            yield order, hashes
            hashes = np.roll(hashes, 1) * GOLDEN_RATIO_64 + char_hashes

    def per_text(self, code_values: np.ndarray) -> np.ndarray:
        """Sum per-code-point values over all word occurrences in each text."""
        return self.over_uses(segment_sums(code_values, self.offsets))

    def over_uses(self, word_values: np.ndarray) -> np.ndarray:
        """Sum values, given per distinct word, over all word occurrences in each text."""
        return segment_sums(word_values[self.uses], self.use_offsets)

    def per_code(self, text_weights: np.ndarray) -> np.ndarray:
        """For each code point, sum the weights of the texts that contain its word, counting each text once."""
        text_ids, word_ids = self._distinct_uses
        word_weights = np.bincount(
            word_ids, text_weights[text_ids], len(self.offsets) - 1
        )
        return np.append(0.0, np.repeat(word_weights, np.diff(self.offsets)))

    @cached_property
    def _distinct_uses(self) -> tuple[np.ndarray, np.ndarray]:
        pairs = np.sort(segment_ids(np.diff(self.use_offsets)) << 32 | self.uses)
        pairs = pairs[find_runs(pairs)[0]]
        return pairs >> 32, pairs & 0xFFFFFFFF


def ngram_keys(ngrams: pa.Array) -> np.ndarray:
    """Hash n-gram strings to the same keys as ``WordCodePoints.grams``. The empty string hashes to 0."""
    padded = np.array(ngrams.to_pylist(), str)
    hashes = np.zeros(len(padded), np.uint64)
    for codes in padded.view(np.uint32).reshape(len(padded), padded.itemsize // 4).T:
        hashes = np.where(
            codes, hashes * GOLDEN_RATIO_64 + mix64(codes.astype(np.int64)), hashes
        )
    return hashes
