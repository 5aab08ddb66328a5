"""Cached tokenization. Words repeat heavily in a corpus, so each distinct part of a batch is encoded only once."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tellerflow.llm.arrays import binary_array, list_array, sizes_to_offsets
from tellerflow.llm.words import byte_class, text_bytes

# Number of parts whose token ids each worker caches (about 130 MB).
CACHED_PARTS = 1_000_000

_SPACE = byte_class(rb"[\x20\x09-\x0D]")
_VISIBLE = byte_class(rb"[\x21-\x7E]")
_LETTER = byte_class(rb"[A-Za-z]")
_PUNCTUATION = byte_class(rb"[.,;:!?]")
# Lead bytes of the two-byte UTF-8 characters from U+00C0 onward, none of which is whitespace.
_VISIBLE_LEAD = byte_class(rb"[\xC3-\xDF]")

_TOKEN_ID_DTYPE = np.dtype(np.int32)
_PARTS_PER_CALL = 128


def vocabulary_file(name: str, folder: str | None = None) -> Path:
    """Return the path of ``name`` in ``folder``, which defaults to $TOKENIZER_DIR. Executors never read the file."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def encode_by_parts(
    texts: Sequence[bytes],
    find_split_points: Callable[[bytes], np.ndarray],
    encode: Callable[[list[bytes]], pa.ListArray],
) -> pa.ListArray:
    """Return the token ids of each text, splitting the texts into parts and encoding each distinct part once.

    ``find_split_points`` returns a mask of the bytes before which a text can be split without changing its ids.
    """
    data = b"".join(texts)
    offsets = sizes_to_offsets([len(text) for text in texts])
    is_split_point = np.append(find_split_points(data), True)
    is_split_point[offsets] = True
    split_points = np.flatnonzero(is_split_point)
    parts = binary_array(split_points, data).dictionary_encode()
    ids = encode(text_bytes(parts.dictionary)).take(parts.indices)
    return list_array(
        ids.offsets.to_numpy()[np.searchsorted(split_points, offsets)], ids.values
    )


class CachingTokenizer:
    """Caching wrapper for ``tokenizers`` that returns the same ids as ``encode(text, add_special_tokens=False)``.

    Plain byte-level BPE never merges a word with the whitespace or punctuation after it, so texts are split at those
    boundaries and only cache misses are passed to the library. Any other tokenizer receives full texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_parts = _is_plain_byte_level(json.loads(definition))
        self._known: dict[bytes, bytes] = {}
        vocabulary = self._tokenizer.get_vocab()
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._by_parts:
            return encode_by_parts(
                text_bytes(texts), _byte_level_split_points, self._recalled
            )
        return pa.array(
            [self._ids(text) for text in text_bytes(texts)], pa.list_(pa.int32())
        )

    def _ids(self, text: bytes) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )[0].ids

    def _recalled(self, parts: list[bytes]) -> pa.ListArray:
        if len(self._known) > CACHED_PARTS:
            self._known.clear()
        self._learn([part for part in parts if part not in self._known])
        packed = pa.array(list(map(self._known.get, parts)), pa.binary())
        _, offsets, data = packed.buffers()
        return list_array(
            np.frombuffer(offsets, np.int32, len(parts) + 1)
            // _TOKEN_ID_DTYPE.itemsize,
            np.frombuffer(data, _TOKEN_ID_DTYPE),
        )

    def _learn(self, parts: list[bytes]) -> None:
        """Tokenize ``parts`` and cache their ids.

        Tokenizer calls are expensive, so adjacent parts are concatenated when their boundary is a valid split point.
        """
        data = b"".join(parts)
        offsets = sizes_to_offsets([len(part) for part in parts])
        is_batch_start = ~_byte_level_split_points(data)[offsets[:-1]]
        is_batch_start[::_PARTS_PER_CALL] = True
        batch_ranges = pairwise([*offsets[:-1][is_batch_start].tolist(), len(data)])
        ids = np.fromiter(
            chain.from_iterable(
                self._ids(data[start:end]) for start, end in batch_ranges
            ),
            _TOKEN_ID_DTYPE,
        )
        bounds = (
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
            * _TOKEN_ID_DTYPE.itemsize
        )
        packed = ids.tobytes()
        self._known.update(
            zip(parts, (packed[start:end] for start, end in pairwise(bounds.tolist())))
        )


@lru_cache(maxsize=1)
def worker_tokenizer(definition: str) -> CachingTokenizer:
    """Return the tokenizer shared by all tasks on this worker.

    Spark allocates one core to the worker, so the library's multithreading is disabled by default.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingTokenizer(definition)


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            re.fullmatch(r"[<|>\[\]/\w-]+", token["content"], re.ASCII)
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in definition["added_tokens"]
        )
    )


def _byte_level_split_points(data: bytes) -> np.ndarray:
    padded = b"\0\0" + data

    def is_in(table: bytes, lookback: int) -> np.ndarray:
        return np.frombuffer(padded.translate(table), bool)[
            2 - lookback : len(padded) - lookback
        ]

    return is_in(_SPACE, 0) & (is_in(_VISIBLE, 1) | is_in(_VISIBLE_LEAD, 2)) | is_in(
        _PUNCTUATION, 0
    ) & is_in(_LETTER, 1)
