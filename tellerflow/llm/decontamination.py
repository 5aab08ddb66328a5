"""Detect benchmark contamination in training text by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A window's fingerprint is the minimum hash of its k-grams, where k is half its length. Adjacent windows usually
select the same k-gram, so a text has few fingerprints, but texts that share a window always share a fingerprint.
Documents and benchmark items are joined on fingerprint; each match is then expanded to the windows that selected
it, and those are compared word by word. Both joins use a key that is unique on the benchmark side, so a phrase
common to many items and documents does not cause a many-to-many join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerflow.llm.arrays import (
    list_array,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
)
from tellerflow.llm.runtime import (
    Columns,
    Step,
    clear,
    collect_bitmap,
    select_id_and_text,
    anti_join,
    row_key,
    with_computed_columns,
)
from tellerflow.llm.words import ALPHANUMERIC, Words

# Size limits of the bitmap that prefilters fingerprints during the scan: 1 MB and 32 MB.
# A benchmark that saturates it only lets more false positives through to the join.
MIN_PREFILTER_BITS = 1 << 23
MAX_SCREEN_BITS = 1 << 28

_MAX_SPAN_LENGTH = 256
_WINNOWED_SCHEMA = "n_words long, picks array<struct<fingerprint: long, length: int, first: long, words: array<string>>>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``text_hash`` for each row of ``docs``.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A to Z lowercased. An item's windows are its runs of ``window`` words, or the entire item if it
    is shorter. ``spans`` are the maximal word ranges ``[start, end)`` covered by matching windows. ``n_hit`` counts
    the words in those spans, and ``item_ids`` lists the matched items in ascending order.

    Texts are never truncated, and a null or blank text has no words. Every input row produces one output row,
    including duplicates and rows with a null id. Items that share an id are listed once; an item with a null id
    still matches but is not listed. An empty benchmark matches nothing. Other columns are ignored.
    """
    index = _BenchmarkIndex.of(benchmark, window)
    scanned = index.scan(docs)
    row_bytes = 128 + 32 * F.size("spans") + 56 * F.size("rosters")
    matches = Step(
        _aggregate_per_document(index.occurrences(scanned)), "contamination", row_bytes
    )
    item_lists = Step(
        index.item_lists(matches.rows), "item-lists", 64 + 32 * F.size("item_ids")
    )
    clear(*index)

    spans = F.coalesce("spans", F.array())
    item_ids = F.coalesce("item_ids", F.array())
    n_hit = F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    joined_df = scanned.rows.join(matches.lookup, "row", "left").join(
        item_lists.lookup, "item_list", "left"
    )
    return joined_df.select(
        "row.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        item_ids.alias("item_ids"),
        spans.alias("spans"),
        "row.text_hash",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows of ``docs`` in which ``find_contamination`` finds no match, preserving all columns."""
    index = _BenchmarkIndex.of(benchmark, window)
    scanned = index.scan(docs)
    contaminated = Step(
        index.occurrences(scanned).select("row").distinct(), "contaminated", 24
    )
    clear(*index, scanned)
    return anti_join(docs, row_key(), contaminated)


class _BenchmarkIndex(NamedTuple):
    """A benchmark's ``fingerprints``, its distinct ``windows``, and the window-to-item mapping (``holders``).

    The ``roster`` column is a 128-bit hash of the set of items that contain a window. All windows of a preamble
    shared by thousands of items have the same hash. To limit join fan-out, documents are joined to these hashes,
    and only each distinct set of hashes is joined to the items.
    """

    fingerprints: Step
    windows: Step
    holders: Step

    @classmethod
    def of(cls, benchmark: DataFrame, window: int) -> _BenchmarkIndex:
        items = Step(
            _with_fingerprints(
                benchmark.select("item_id", "text"), partial(_winnow_items, window)
            ),
            "items",
        )
        winnowed_df = items.rows.select("item_id", F.inline("picks"))
        fingerprints = Step(
            winnowed_df.select("fingerprint", "length").distinct(), "fingerprints"
        )
        window_items = Step(
            _expand_to_windows(winnowed_df, "item_id")
            .select("phrase", "item_id")
            .distinct(),
            "holders",
        )
        item_set_hash = F.concat_ws(
            ":", *(F.bit_xor(F.xxhash64(F.lit(seed), "item_id")) for seed in range(2))
        )
        windows_df = window_items.rows.groupBy("phrase").agg(
            item_set_hash.alias("roster")
        )
        items.clear()
        return cls(
            fingerprints,
            Step(windows_df, "windows", F.octet_length("phrase") + F.length("roster")),
            window_items,
        )

    def scan(self, docs: DataFrame) -> Step:
        """Return each document's ``row`` key, ``n_words`` and the fingerprints that pass the prefilter (``picks``)."""
        lengths = sorted(
            row.length
            for row in self.fingerprints.rows.select("length").distinct().collect()
        )
        keyed_df = select_id_and_text(docs).select(row_key().alias("row"), "text")
        return Step(
            _with_fingerprints(
                keyed_df,
                partial(
                    _winnow_documents, lengths, _build_prefilter(self.fingerprints)
                ),
            ),
            "winnowed",
        )

    def occurrences(self, scanned: Step) -> DataFrame:
        """Return one row per occurrence of a benchmark window in a document, however many items contain it."""
        probes_df = scanned.rows.select("row", F.inline("picks"))
        candidates_df = probes_df.join(
            self.fingerprints.lookup, ["fingerprint", "length"], "left_semi"
        )
        return _expand_to_windows(candidates_df, "row").join(
            self.windows.lookup, "phrase"
        )

    def item_lists(self, matches_df: DataFrame) -> DataFrame:
        """Resolve each distinct ``item_list`` to its ``item_ids``.

        Windows with the same ``roster`` belong to the same items, so one representative window is enough.
        """
        representatives_df = self.windows.rows.groupBy("roster").agg(
            F.min("phrase").alias("phrase")
        )
        item_sets_df = matches_df.select(
            "item_list", F.explode("rosters").alias("roster")
        ).distinct()
        members_df = item_sets_df.join(
            representatives_df.join(self.holders.rows, "phrase"), "roster"
        )
        return members_df.groupBy("item_list").agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids")
        )


def _with_fingerprints(df: DataFrame, kernel) -> DataFrame:
    return with_computed_columns(
        df, [F.col("text").cast("string")], kernel, _WINNOWED_SCHEMA
    ).drop("text")


def _build_prefilter(fingerprints: Step) -> np.ndarray:
    num_bits = min(
        max(1 << (256 * fingerprints.count).bit_length(), MIN_PREFILTER_BITS),
        MAX_SCREEN_BITS,
    )
    return collect_bitmap(
        fingerprints.rows.withColumn(
            "bit", F.col("fingerprint").bitwiseAND(num_bits - 1)
        ),
        "bit",
        num_bits,
    )


def _expand_to_windows(winnowed_df: DataFrame, owner: str) -> DataFrame:
    """Explode each fingerprint's span into windows, each a ``phrase`` covering the word range ``[start, end)``."""
    shifts = F.sequence(F.lit(0), F.size("words") - F.col("length"))
    phrases = F.transform(
        shifts,
        lambda shift: F.array_join(F.slice("words", shift + 1, F.col("length")), " "),
    )
    windows_df = winnowed_df.select(
        owner, "first", "length", F.posexplode(phrases).alias("shift", "phrase")
    )
    start = F.col("first") + F.col("shift")
    return windows_df.select(
        owner, "phrase", start.alias("start"), (start + F.col("length")).alias("end")
    )


def _aggregate_per_document(occurrences_df: DataFrame) -> DataFrame:
    """Collect each document's item set hashes and merge its overlapping or adjacent matches into spans.

    Starts and ends are sorted independently, so a span ends wherever the next start exceeds the previous end.
    """
    grouped_df = occurrences_df.groupBy("row").agg(
        F.sort_array(F.collect_set("roster")).alias("rosters"),
        F.collect_set(F.struct("start", "end")).alias("hits"),
    )
    bounds_df = grouped_df.withColumns(
        {"starts": F.sort_array("hits.start"), "ends": F.sort_array("hits.end")}
    )
    starts = F.filter(
        "starts", lambda start, i: F.coalesce(start > F.get("ends", i - 1), F.lit(True))
    )
    ends = F.filter(
        "ends", lambda end, i: F.coalesce(F.get("starts", i + 1) > end, F.lit(True))
    )
    spans = F.arrays_zip(starts.alias("start"), ends.alias("end"))
    item_list_key = F.sha2(F.array_join("rosters", ","), 256)
    return bounds_df.select(
        "row", "rosters", item_list_key.alias("item_list"), spans.alias("spans")
    )


def winnow(words: Words, length: int) -> dict[str, np.ndarray]:
    """Fingerprint all windows of ``length`` words, returning each fingerprint with the span its windows cover."""
    k = (length + 1) // 2
    kgram_hashes = words.run_hashes(k)
    min_hashes = kgram_hashes[: max(len(kgram_hashes) - (length - k), 0)].copy()
    for shift in range(1, length - k + 1):
        np.minimum(
            min_hashes, kgram_hashes[shift : shift + len(min_hashes)], out=min_hashes
        )
    starts, counts = words.windows(length)
    text_ids = segment_ids(counts)
    fingerprints = min_hashes[starts].view(np.int64)
    # Repetitive text selects the same fingerprint throughout, so also split at fixed offsets to bound span length.
    run_starts, run_lengths = find_runs(
        text_ids, fingerprints, starts // _MAX_SPAN_LENGTH
    )
    return {
        "text": text_ids[run_starts],
        "fingerprint": fingerprints[run_starts],
        "length": np.full(len(run_starts), length, np.int32),
        "word": starts[run_starts],
        "size": run_lengths + length - 1,
    }


def _winnow_items(window: int, texts: pa.Array) -> Columns:
    words = Words.split(texts, ALPHANUMERIC, lower=True)
    window_lengths = np.minimum(words.counts, window)
    winnowed = _winnow_all(
        words, np.unique(window_lengths[window_lengths > 0]).tolist()
    )
    return _to_fingerprint_columns(
        words, winnowed, winnowed["length"] == window_lengths[winnowed["text"]]
    )


def _winnow_documents(
    lengths: Sequence[int], screen: np.ndarray, texts: pa.Array
) -> Columns:
    words = Words.split(texts, ALPHANUMERIC, lower=True)
    winnowed = _winnow_all(words, lengths)
    bit_indices = winnowed["fingerprint"] & (8 * len(screen) - 1)
    return _to_fingerprint_columns(
        words, winnowed, screen[bit_indices >> 3] >> (bit_indices & 7) & 1
    )


def _winnow_all(words: Words, lengths: Sequence[int]) -> dict[str, np.ndarray]:
    parts = [winnow(words, length) for length in lengths or [1]]
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def _to_fingerprint_columns(
    words: Words, winnowed: dict[str, np.ndarray], mask: np.ndarray
) -> Columns:
    indices = np.flatnonzero(mask)
    indices = indices[winnowed["text"][indices].argsort(kind="stable")]
    text_ids, fingerprints, lengths, starts, sizes = (
        column[indices] for column in winnowed.values()
    )
    span_words = list_array(
        sizes_to_offsets(sizes),
        words.take(concat_ranges(starts, sizes)).view(pa.string()),
    )
    fields = {
        "fingerprint": fingerprints,
        "length": lengths,
        "first": starts - words.offsets[text_ids],
        "words": span_words,
    }
    counts_per_text = np.bincount(text_ids, minlength=len(words.counts))
    return words.counts, list_array(
        sizes_to_offsets(counts_per_text), pa.record_batch(fields).to_struct_array()
    )
