"""Vectorized word splitting and n-gram hashing for batches of texts."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tellerflow.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table with 1 for each byte that ``pattern`` matches.

    Tables passed to ``Words.split`` must not match line feeds, which it uses to separate texts.
    """
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
ALPHABETIC = byte_class(rb"[A-Za-z\x80-\xFF]")

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def text_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return [
        text or b"" for text in texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    ]


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored in a single buffer.

    Word ``i`` is ``data[edges[2 * i]:edges[2 * i + 1]]``. The words of text ``t`` start at index ``offsets[t]``.
    """

    data: bytes
    edges: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, word_bytes: bytes, lower: bool = False) -> Words:
        """Split each text into maximal runs of ``word_bytes``. ``lower`` lowercases ASCII letters only."""
        encoded_texts = text_bytes(texts)
        # Pad the end so that hashing can read eight bytes from the start of any word.
        data = b"\n".join([b"", *encoded_texts, b"\n" * 8])
        data = data.lower() if lower else data
        is_word_byte = np.frombuffer(data.translate(word_bytes), bool)
        edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        separator_offsets = sizes_to_offsets([len(text) + 1 for text in encoded_texts])
        return cls(data, edges, np.searchsorted(edges, separator_offsets, "right") // 2)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all of its bytes in eight-byte chunks."""
        uint64_view = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        starts = self.edges[::2]
        sizes = self.edges[1::2] - self.edges[::2]
        hashes = mix64(
            uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        ) + sizes.view(np.uint64)
        long_word_indices = np.flatnonzero(sizes > 8)
        n_tail_chunks = (sizes[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, n_tail_chunks)
        byte_offsets = concat_ranges(1, n_tail_chunks) * 8
        tail_chunks = (
            uint64_view[starts[word_indices] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[word_indices] - byte_offsets, 8)]
        )
        np.add.at(
            hashes,
            word_indices,
            mix64(tail_chunks + byte_offsets.view(np.uint64) * GOLDEN_RATIO_64),
        )
        return mix64(hashes)

    def run_hashes(
        self, length: int, multiplier: np.uint64 = GOLDEN_RATIO_64
    ) -> np.ndarray:
        """Hash the n-gram of ``length`` words starting at each word.

        Only the hashes at the start indices returned by ``windows`` are valid; the rest cross text boundaries.
        """
        count = max(len(self.hashes) - length + 1, 0)
        combined = np.full(count, length, np.uint64)
        for step in range(length):
            combined *= multiplier
            combined += self.hashes[step : step + count]
        return mix64(combined)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every sliding window of ``length`` words within a text, and the count per text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), counts

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as a binary array."""
        return binary_array(np.append(self.edges, len(self.data)), self.data).take(
            indices * 2
        )
