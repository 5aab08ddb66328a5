"""SentencePiece encoding and decoding: unigram Viterbi (Kudo, 2018) over a double-array trie of pieces."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import pairwise, starmap
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tellerflow.llm.arrays import list_array, sizes_to_offsets
from tellerflow.llm.double_array import DoubleArrayTrie
from tellerflow.llm.runtime import Columns, select_id_and_text, with_computed_columns
from tellerflow.llm.tokenizing import encode_by_parts
from tellerflow.llm.words import text_bytes

# SentencePiece conventions: the whitespace marker, the surface form of the unknown piece, and the penalty
# for an out-of-vocabulary character relative to the lowest-scoring piece.
MARKER = "\u2581"
UNKNOWN_SURFACE = " \u2047 "
FALLBACK_PENALTY = 10.0

# Scores are fixed-point multiples of this unit, so a path's total does not depend on where in a text it starts.
SCORE_UNIT = 2.0**-20

# Never occurs in UTF-8, so no piece contains it.
_SEPARATOR = b"\xff"
_LENGTH_BITS = 10
_LENGTH_MASK = 2**_LENGTH_BITS - 1
_LATTICE_BYTES = 1 << 16
_BLOCK_BYTES = 2 << 20


def encode_pieces(
    docs: DataFrame, model: PieceModel, output: str = "piece_ids"
) -> DataFrame:
    """Add an ``output`` column with the piece ids of the best-scoring segmentation of each full ``text``.

    Texts are not normalised, and one whitespace marker is prepended. Out-of-vocabulary characters and literal
    markers fall back to byte pieces, so decoding is always lossless. Ties are broken in favour of the path with
    the longer last piece. An empty text yields no ids, and null stays null. Rows are encoded independently, so
    duplicate rows and empty input need no special handling. An existing ``output`` column is replaced.
    """
    return with_computed_columns(
        docs,
        [F.col("text").cast("string")],
        model.encode,
        f"`{output}` array<int>",
        _BLOCK_BYTES,
    )


def decode_pieces(
    df: DataFrame, model: PieceModel, ids: str = "piece_ids", output: str = "text"
) -> DataFrame:
    """Decode the ``ids`` column into text in the ``output`` column, which is replaced if present.

    Markers become spaces, except for the leading one added by encoding. Control pieces produce no text. Null,
    unknown and out-of-range ids decode to ``UNKNOWN_SURFACE``, and invalid UTF-8 is replaced with U+FFFD. An empty
    array yields the empty string, and null stays null.
    """
    decoded = with_computed_columns(
        df, [F.col(ids).cast("array<int>")], model.decode, f"`{output}` binary"
    )
    return decoded.withColumn(
        output, F.make_valid_utf8(F.col(f"`{output}`").cast("string"))
    )


def encode_with_round_trip_check(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return ``doc_id``, ``piece_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the input text).

    Equivalent to ``encode_pieces`` followed by ``decode_pieces``, but uses one Python worker per task instead of two.
    """
    schema = "piece_ids array<int>, n_tokens long, round_trip boolean"
    return with_computed_columns(
        select_id_and_text(docs), ["text"], model.encode_and_check, schema, _BLOCK_BYTES
    ).drop("text")


@dataclass(frozen=True)
class PieceModel:
    """A ``trie`` of pieces, with their log ``scores`` (in units of ``SCORE_UNIT``) and ``surfaces`` indexed by id."""

    trie: DoubleArrayTrie
    scores: np.ndarray
    surfaces: pa.Array
    opens_word: np.ndarray
    byte_ids: np.ndarray
    unknown_id: int
    longest_piece: int
    spans_words: bool

    @classmethod
    def load(cls, model_file: str | Path) -> PieceModel:
        """Load the vocabulary of a SentencePiece model with byte fallback.

        A unigram model's scores are log probabilities and are used unchanged. A BPE model stores merge ranks
        instead, which are converted to log probabilities using Zipf's law. The resulting ids are valid and decode
        exactly, but may differ from BPE's own output when several segmentations exist.
        """
        processor = SentencePieceProcessor(model_file=str(model_file))
        piece_ids = range(processor.get_piece_size())
        byte_ids = np.array(
            [processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)],
            np.int32,
        )
        if processor.unk_id() in byte_ids:
            raise ValueError(f"{model_file} has no byte fallback")
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        ]
        pieces = {
            processor.id_to_piece(piece_id).replace(MARKER, " ").encode(): piece_id
            for piece_id in normal_ids
        }

        log_scores = np.array(
            [processor.get_score(piece_id) for piece_id in normal_ids]
        )
        if (log_scores == log_scores.round()).all():
            weights = 1 / np.arange(1, len(normal_ids) + 1)
            log_scores = np.log(weights / weights.sum())
        scores = np.zeros(len(piece_ids))
        scores[normal_ids] = log_scores
        # Apply the fallback penalty once per character, on its first byte.
        scores[byte_ids[np.arange(256) >> 6 != 2]] = log_scores.min() - FALLBACK_PENALTY

        surfaces = {piece_id: surface for surface, piece_id in pieces.items()}
        opens_word = np.array(
            [surfaces.get(piece_id, b"").startswith(b" ") for piece_id in piece_ids]
        )
        surfaces |= {
            piece_id: bytes([value]) for value, piece_id in enumerate(byte_ids.tolist())
        }
        surfaces[processor.unk_id()] = UNKNOWN_SURFACE.encode()
        return cls(
            trie=DoubleArrayTrie.build(pieces),
            scores=(scores / SCORE_UNIT).round().astype(np.int64),
            surfaces=pa.array([surfaces.get(piece_id, b"") for piece_id in piece_ids]),
            opens_word=opens_word,
            byte_ids=byte_ids,
            unknown_id=processor.unk_id(),
            longest_piece=max(map(len, pieces)),
            spans_words=any(re.search(rb"[^ ] ", piece) for piece in pieces),
        )

    def encode(self, texts: pa.Array) -> Columns:
        prefixed_texts = [b" " + text if text else text for text in text_bytes(texts)]
        ids = encode_by_parts(prefixed_texts, self._word_starts, self._segment)
        return [pa.ListArray.from_arrays(ids.offsets, ids.values, mask=texts.is_null())]

    def decode(self, id_lists: pa.ListArray) -> Columns:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        sizes = id_lists.value_lengths().fill_null(0).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.scores)), ids, self.unknown_id)
        offsets = sizes_to_offsets(sizes)
        decoded = pc.binary_join(list_array(offsets, self.surfaces.take(ids)), b"")
        has_prefix = np.zeros(len(id_lists), bool)
        has_prefix[sizes > 0] = self.opens_word[ids[offsets[:-1][sizes > 0]]]
        has_prefix = pa.array(
            has_prefix, mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )
        return [
            pc.if_else(has_prefix, pc.binary_replace_slice(decoded, 0, 1, b""), decoded)
        ]

    def encode_and_check(self, texts: pa.Array) -> Columns:
        (ids,) = self.encode(texts)
        (decoded,) = self.decode(ids)
        return (
            ids,
            ids.value_lengths().fill_null(0),
            pc.equal(decoded, texts.cast(pa.binary())).fill_null(True),
        )

    def _word_starts(self, data: bytes) -> np.ndarray:
        is_space = np.frombuffer(b" " + data, np.uint8) == ord(" ")
        return is_space[1:] & ~is_space[:-1] & (not self.spans_words)

    def _segment(self, words: list[bytes]) -> pa.ListArray:
        """Segment ``words`` into piece ids, building the lattice in chunks to limit memory use on very long words."""
        data = _SEPARATOR.join([*words, b""])
        viterbi = _ViterbiTable(len(data))
        for chunk_start in range(0, len(data), _LATTICE_BYTES):
            chunk_end = min(chunk_start + _LATTICE_BYTES, len(data))
            context_start = max(chunk_start - self.longest_piece, 0)
            context = np.frombuffer(
                data[context_start : chunk_end + self.longest_piece] + _SEPARATOR,
                np.uint8,
            )
            starts, lengths, ids = self._lattice(context)
            viterbi.advance(
                chunk_start,
                chunk_end,
                starts + context_start,
                lengths,
                ids,
                self.scores[ids],
            )
        ends = viterbi.piece_ends()
        ends = ends[np.frombuffer(data, np.uint8)[ends - 1] != _SEPARATOR[0]]
        return list_array(
            np.searchsorted(ends, sizes_to_offsets([len(word) + 1 for word in words])),
            viterbi.last_piece[ends],
        )

    def _lattice(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, length and id of every piece in ``data``.

        A byte fallback piece is added wherever no single-byte piece matches.
        """
        matches = list(self.trie.matches(data))
        fallback_starts = np.delete(np.arange(len(data), dtype=np.int32), matches[0][1])
        matches.append((1, fallback_starts, self.byte_ids[data[fallback_starts]]))
        lengths, starts, ids = zip(*matches)
        return (
            np.concatenate(starts),
            np.repeat(lengths, [len(group) for group in ids]),
            np.concatenate(ids),
        )


class _ViterbiTable:
    """Viterbi table holding the score and last piece of the best path to each byte position.

    The lattice splits into independent segments at positions that no piece crosses, and all segments advance in
    lockstep, one byte at a time. A score's low bits store the last piece's length, so the maximum also breaks ties.
    """

    def __init__(self, size: int) -> None:
        self.last_piece = np.zeros(size + 1, np.int32)
        self._best = np.full(size + 1, np.iinfo(np.int64).min)
        self._is_uncrossed = np.zeros(size + 1, bool)
        self._best[0], self._is_uncrossed[0] = 0, True

    def advance(self, first: int, last: int, starts, lengths, ids, scores) -> None:
        """Run the forward pass over positions ``(first, last]``, given all pieces that end at or cross them."""
        ends = starts + lengths
        positions = np.arange(first + 1, last + 1)
        max_ends = np.zeros(len(positions) + 1, np.int64)
        np.maximum.at(max_ends, (starts - first).clip(0, len(positions)), ends)
        self._is_uncrossed[positions] = (
            np.maximum.accumulate(max_ends[:-1]) == positions
        )
        segment_starts = np.maximum.accumulate(
            np.where(self._is_uncrossed[first:last], positions - 1, first)
        )

        edges = np.flatnonzero((ends > first) & (ends <= last))
        steps = (positions - segment_starts)[ends[edges] - first - 1]
        edges = edges[
            steps.astype(np.min_scalar_type(steps.max())).argsort(kind="stable")
        ]
        # Every segment starts from the empty path, which is stored at position 0.
        sources = np.where(self._is_uncrossed[starts[edges]], 0, starts[edges])
        targets = ends[edges]
        best_scores = self._best
        edge_scores = scores[edges] << _LENGTH_BITS | lengths[edges]
        for step in starmap(slice, pairwise(np.bincount(steps).cumsum().tolist())):
            np.maximum.at(
                best_scores,
                targets[step],
                (best_scores[sources[step]] & ~_LENGTH_MASK) + edge_scores[step],
            )
        is_best_edge = (
            best_scores[sources] & ~_LENGTH_MASK
        ) + edge_scores == best_scores[targets]
        self.last_piece[targets[is_best_edge]] = ids[edges[is_best_edge]]

    def piece_ends(self) -> np.ndarray:
        """Return the end position of each piece on the best path, backtracking from the end of every segment."""
        is_piece_end = np.zeros(len(self._best), bool)
        positions = np.flatnonzero(self._is_uncrossed)[1:]
        while len(positions):
            is_piece_end[positions] = True
            positions = positions - (self._best[positions] & _LENGTH_MASK)
            positions = positions[~self._is_uncrossed[positions]]
        return np.flatnonzero(is_piece_end)
