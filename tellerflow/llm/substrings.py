"""Exact substring deduplication across documents, using fixed-size blocks as anchors.

Each document is split into non-overlapping blocks of half a window, so any duplicate window contains a complete
block of the earlier document that it duplicates.

1. Probe. Index the blocks and probe the index with every sliding n-gram of the same length. Short hashes are
   enough, since a false positive only adds a little work to the next step.
2. Extend. On both sides of a match, expand the anchor into every window that contains it. A probe window is a
   duplicate if it equals a window around the block. Windows are grouped rather than compared pairwise, so an
   anchor shared by a million documents costs only a million entries.
3. Cut. Merge overlapping windows into maximal duplicate spans and remove them from the text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerflow.llm.arrays import (
    list_array,
    mix64,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
    segment_sums,
)
from tellerflow.llm.packets import PACKET_SCHEMA, Buckets, Combiner, Entries
from tellerflow.llm.runtime import (
    Columns,
    Step,
    select_id_and_text,
    map_blocks,
    deduplicate_by_key,
)
from tellerflow.llm.words import NOT_SPACE, Words

# Approximate amount of input text per bucket, regardless of corpus size.
BUCKET_BYTES = 4 << 20

# Hot-key threshold: an n-gram seen more often than this in one task is treated as a match without an index lookup.
CROWD = 8

# An entry's ``place`` is encoded as (position of its first word) * 4 + one of these states.
_PROBE, _BLOCK, _FOUND = range(3)

# An odd number unrelated to the default multiplier, for a second hash of each window.
_SECOND_MULTIPLIER = np.uint64(0xD1342543DE82EF95)

_SPANS_SCHEMA = "doc_id long, firsts array<int>, sizes array<int>"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, repeats array<struct<start: long, end: long>>, text string"


def remove_duplicate_substrings(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove duplicate passages and return ``doc_id``, ``n_words``, ``n_removed``, ``repeats`` and ``text``.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it is part of a
    sequence of ``window`` words that also occurs in the input text of a document with a smaller id. ``repeats``
    lists the maximal spans of removed words, from word ``start`` (inclusive) to ``end`` (exclusive). The remaining
    words are joined by single spaces. Windows are compared by 64-bit hashes within buckets of bounded size, so the
    false positive rate is about one in 10^13, regardless of corpus size.

    Texts are not truncated. A null or blank text has no words and yields the empty string. Rows with a null id
    are excluded from matching. Rows that share an id are deduplicated, keeping the text that sorts last.
    Other columns are ignored, and empty input gives empty output.
    """
    corpus = deduplicate_by_key(select_id_and_text(docs), "doc_id", "text")
    total_bytes = corpus.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    search = _DuplicateSearch(window, Buckets.at_least(total_bytes // BUCKET_BYTES + 1))
    candidates = search.run(
        corpus.dropna(), search.probes, _match_blocks, reach=window - search.block
    )
    duplicates = search.run(
        corpus.join(candidates.lookup, "doc_id"),
        search.extensions,
        _match_windows,
        reach=0,
    )
    candidates.clear()
    return map_blocks(
        corpus.join(duplicates.lookup, "doc_id", "left"), search.cut, _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _DuplicateSearch:
    window: int
    buckets: Buckets

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def run(
        self,
        docs: DataFrame,
        entries: Callable[[pa.RecordBatch], Entries],
        match: Combiner,
        reach: int,
    ) -> Step:
        """Return each document's spans of positions found by ``match``, extended backward by ``reach``."""

        def route_matches(bucket: Entries) -> Columns:
            matched, _ = match(bucket)
            return self.buckets.send(
                matched._replace(
                    bucket=self.buckets.of(mix64(matched.doc)), key=matched.key & 0
                )
            )

        # An entry's routing depends on its batch, so sort to ensure that a retried task builds the same batches.
        sorted_docs = docs.sortWithinPartitions("doc_id")
        requests = map_blocks(
            sorted_docs,
            lambda batch: self.buckets.send(entries(batch), match),
            PACKET_SCHEMA,
            BUCKET_BYTES,
        )
        responses = self.buckets.receive(requests, route_matches, PACKET_SCHEMA, match)
        spans = self.buckets.receive(
            responses, lambda matched: _build_spans(matched, reach), _SPANS_SCHEMA
        )
        return Step(spans, "stretches", 40 + 8 * F.size("firsts"))

    def probes(self, docs: pa.RecordBatch) -> Entries:
        """Build an entry per block-length n-gram. Those aligned to a block boundary also form the index."""
        words = Words.split(docs["text"], NOT_SPACE)
        starts, counts = words.windows(self.block)
        hashes = words.run_hashes(self.block)[starts]
        positions = concat_ranges(0, counts)
        tagged_positions = positions * 4 + np.where(
            positions % self.block, _PROBE, _BLOCK
        )
        doc_ids = np.repeat(docs["doc_id"].to_numpy(), counts)
        return Entries(
            self.buckets.of(hashes >> 32),
            (hashes & 0xFFFFFFFF).view(np.int64),
            doc_ids,
            tagged_positions,
        )

    def extensions(self, docs: pa.RecordBatch) -> Entries:
        """Build an entry for each window that contains a matched anchor."""
        words = Words.split(docs["text"], NOT_SPACE)
        doc_indices, positions = self._listed_windows(docs, words)
        starts = words.offsets[doc_indices] + positions
        bucket_ids = self.buckets.of(
            words.run_hashes(self.window, _SECOND_MULTIPLIER)[starts]
        )
        keys = words.run_hashes(self.window)[starts].view(np.int64)
        return Entries(
            bucket_ids,
            keys,
            docs["doc_id"].to_numpy()[doc_indices],
            positions * 4 + _PROBE,
        )

    def cut(self, docs: pa.RecordBatch) -> Columns:
        words = Words.split(docs["text"], NOT_SPACE)
        is_removed = self._covered(docs, words)
        doc_indices = segment_ids(words.counts)
        n_removed = segment_sums(is_removed, words.offsets)
        remaining_words = list_array(
            sizes_to_offsets(words.counts - n_removed),
            words.take(np.flatnonzero(~is_removed)),
        )

        run_starts, run_sizes = find_runs(doc_indices, is_removed)
        run_starts, run_sizes = (
            run_starts[is_removed[run_starts]],
            run_sizes[is_removed[run_starts]],
        )
        span_starts = run_starts - words.offsets[doc_indices[run_starts]]
        spans = pa.record_batch(
            {"start": span_starts, "end": span_starts + run_sizes}
        ).to_struct_array()
        repeats = list_array(np.searchsorted(run_starts, words.offsets), spans)
        return (
            docs["doc_id"],
            words.counts,
            n_removed,
            repeats,
            pc.binary_join(remaining_words, b" ").view(pa.string()),
        )

    def _covered(self, docs: pa.RecordBatch, words: Words) -> np.ndarray:
        """Return a mask of the words in duplicate windows.

        Windows are matched by hash, since one that occurs twice in a document may be listed only once.
        """
        doc_indices, positions = self._listed_windows(docs, words)
        starts, counts = words.windows(self.window)
        hashes = words.run_hashes(self.window).view(np.int64)
        duplicate_keys = pa.array(
            hashes[words.offsets[doc_indices] + positions] + doc_indices
        )
        duplicate_starts = starts[
            pc.is_in(hashes[starts] + segment_ids(counts), duplicate_keys).to_numpy(
                zero_copy_only=False
            )
        ]
        is_covered = np.zeros(words.offsets[-1], bool)
        for shift in range(self.window):
            is_covered[duplicate_starts + shift] = True
        return is_covered

    def _listed_windows(
        self, docs: pa.RecordBatch, words: Words
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the document index and word position of each complete window that starts within a span."""
        span_starts, span_sizes = (
            docs[name].flatten().to_numpy() for name in ("firsts", "sizes")
        )
        doc_indices = np.repeat(
            segment_ids(docs["firsts"].value_lengths().fill_null(0).to_numpy()),
            span_sizes,
        )
        positions = concat_ranges(span_starts, span_sizes)
        in_bounds = (positions >= 0) & (
            positions + self.window <= words.counts[doc_indices]
        )
        return doc_indices[in_bounds], positions[in_bounds]


def _with_state(entries: Entries, state: np.ndarray | int) -> Entries:
    return entries._replace(place=entries.place & ~3 | state)


def _split_matched_and_pending(entries: Entries) -> tuple[Entries, Entries]:
    is_matched = entries.place & 3 == _FOUND
    return entries.take(is_matched), entries.take(~is_matched)


def _match_blocks(entries: Entries) -> tuple[Entries, Entries]:
    """Match groups that contain an index block and span multiple documents, or have more than ``CROWD`` entries.

    Return the matched and pending entries. One representative of each matched group stays pending.
    """
    already_matched, entries = _split_matched_and_pending(entries)
    entries, starts, sizes = entries.grouped()
    state = np.maximum.reduceat(entries.place & 3, starts)
    has_multiple_docs = np.minimum.reduceat(entries.doc, starts) < np.maximum.reduceat(
        entries.doc, starts
    )
    is_group_matched = has_multiple_docs & (state == _BLOCK) | (sizes > CROWD)
    is_matched = np.repeat(is_group_matched, sizes)
    representatives = _with_state(
        entries.take(starts[is_group_matched]), state[is_group_matched]
    )
    matched = Entries.concat(
        [already_matched, _with_state(entries.take(is_matched), _FOUND)]
    )
    return matched, Entries.concat([entries.take(~is_matched), representatives])


def _match_windows(entries: Entries) -> tuple[Entries, Entries]:
    """Mark a window as a duplicate in every document of its group except the one with the smallest id.

    Return the matched and pending entries. One entry of that document stays pending.
    """
    already_matched, entries = _split_matched_and_pending(entries)
    entries, starts, sizes = entries.grouped()
    is_duplicate = entries.doc > np.repeat(
        np.minimum.reduceat(entries.doc, starts), sizes
    )
    canonical_indices = np.flatnonzero(~is_duplicate)
    matched = Entries.concat(
        [already_matched, _with_state(entries.take(is_duplicate), _FOUND)]
    )
    return matched, entries.take(
        canonical_indices[np.searchsorted(canonical_indices, starts)]
    )


def _build_spans(matched: Entries, reach: int) -> Columns:
    encoded_doc_ids = pa.array(matched.doc).dictionary_encode()
    packed_positions = np.sort(
        encoded_doc_ids.indices.to_numpy().astype(np.int64) << 32 | matched.place >> 2
    )
    starts, sizes = find_runs(
        np.cumsum(np.diff(packed_positions, prepend=packed_positions[:1]) > reach + 1)
    )
    first = packed_positions[starts]
    last = packed_positions[starts + sizes - 1]
    offsets = sizes_to_offsets(np.bincount(first >> 32))
    span_starts = (first & 0xFFFFFFFF) - reach
    sizes = last - first + reach + 1
    return (
        encoded_doc_ids.dictionary,
        list_array(offsets, span_starts),
        list_array(offsets, sizes),
    )
