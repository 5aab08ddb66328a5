"""Compact shuffle that groups one entry per corpus word by key, using a few bytes per entry.

One Spark row per word would be several times larger than the text itself. Entries are therefore serialized into
packets, one row per text block and key bucket, and Spark shuffles the packets. When there are too many buckets
for packets to stay large, the shuffle runs in multiple rounds, like the passes of a radix sort.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerflow.llm.arrays import (
    binary_array,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
)
from tellerflow.llm.runtime import Columns, map_groups
from tellerflow.llm.words import text_bytes

PACKET_SCHEMA = "address long, packet binary"

# Maximum number of packets per block of entries. At this fan-out, two rounds cover 67 million buckets.
MAX_FAN_OUT = 8192

_HEADER = np.dtype([("count", "<i4"), ("least", "<i8", 4), ("width", "u1", 4)])
_PLANE_UNITS = 256 ** np.arange(8, dtype=np.uint64)


class Entries(NamedTuple):
    """A columnar batch of 64-bit integers. ``bucket`` and ``key`` form the composite grouping key."""

    bucket: np.ndarray
    key: np.ndarray
    doc: np.ndarray
    place: np.ndarray

    @classmethod
    def concat(cls, batches: Iterable[Entries]) -> Entries:
        return cls(*map(np.concatenate, zip(*batches)))

    def take(self, selection: np.ndarray | slice) -> Entries:
        return Entries(*(column[selection] for column in self))

    def grouped(self) -> tuple[Entries, np.ndarray, np.ndarray]:
        """Return the entries sorted into contiguous groups, along with each group's start and size."""
        group_keys = self.key ^ mix64(self.bucket).view(np.int64)
        order = group_keys.argsort()
        return self.take(order), *find_runs(group_keys[order])

    def pack(self, sizes: np.ndarray) -> pa.Array:
        """Serialize consecutive runs of entries, with lengths ``sizes``, into one packet each.

        Columns use frame-of-reference encoding: the minimum value, plus as many byte planes as the deltas need.
        """
        starts = sizes_to_offsets(sizes)[:-1]
        headers = np.zeros(len(sizes), _HEADER)
        deltas = []
        headers["count"] = sizes
        for col_idx, column in enumerate(self):
            headers["least"][:, col_idx] = min_values = np.minimum.reduceat(
                column, starts
            )
            deltas.append((column - np.repeat(min_values, sizes)).astype("<u8"))
            max_deltas = np.maximum.reduceat(deltas[-1], starts)
            headers["width"][:, col_idx] = np.searchsorted(
                _PLANE_UNITS, max_deltas, "right"
            )
        offsets = sizes_to_offsets(
            _HEADER.itemsize + sizes * headers["width"].sum(axis=1, dtype=np.int64)
        )
        data = np.empty(offsets[-1], np.uint8)
        data[_header_byte_indices(offsets)] = headers.view(np.uint8)
        for col_idx, plane, entry_mask, byte_indices in _iter_byte_planes(
            headers, offsets
        ):
            data[byte_indices] = deltas[col_idx].view(np.uint8)[plane::8][entry_mask]
        return binary_array(offsets, data)

    @classmethod
    def unpack(cls, packets: Sequence[bytes]) -> Entries:
        """Deserialize ``packets`` and concatenate their entries."""
        data = np.frombuffer(b"".join(packets), np.uint8)
        offsets = sizes_to_offsets(list(map(len, packets)))
        headers = data[_header_byte_indices(offsets)].view(_HEADER)
        columns = np.zeros((len(cls._fields), headers["count"].sum()), "<i8")
        for col_idx, plane, entry_mask, byte_indices in _iter_byte_planes(
            headers, offsets
        ):
            columns[col_idx].view(np.uint8)[plane::8][entry_mask] = data.take(
                byte_indices
            )
        columns += np.repeat(headers["least"].T, headers["count"], axis=1)
        return cls(*columns)


def _header_byte_indices(offsets: np.ndarray) -> np.ndarray:
    return (offsets[:-1, None] + np.arange(_HEADER.itemsize)).ravel()


def _iter_byte_planes(
    headers: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[int, int, np.ndarray | slice, np.ndarray]]:
    """Yield the column index, byte plane, mask of entries whose packets store that plane, and its byte indices."""
    counts = headers["count"].astype(np.int64)
    starts = offsets[:-1] + _HEADER.itemsize
    for col_idx, widths in enumerate(headers["width"].T):
        for plane in range(widths.max(initial=0)):
            has_plane = widths > plane
            entry_mask = (
                slice(None) if has_plane.all() else np.repeat(has_plane, counts)
            )
            yield col_idx, plane, entry_mask, concat_ranges(starts, counts * has_plane)
            starts = starts + counts * has_plane


# A combiner returns (resolved, pending): entries that are already final, and those that still need grouping by key.
Combiner = Callable[[Entries], tuple[Entries, Entries]]


@dataclass(frozen=True)
class Buckets:
    """Multi-round hash partitioning into ``fan_out ** rounds`` buckets."""

    fan_out: int
    rounds: int

    @classmethod
    def at_least(cls, count: int) -> Buckets:
        rounds = max(math.ceil(math.log(count, MAX_FAN_OUT)), 1)
        return cls(math.ceil(count ** (1 / rounds)), rounds)

    @property
    def count(self) -> int:
        return self.fan_out**self.rounds

    def of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % self.count).view(np.int64)

    def send(self, entries: Entries, combiner: Combiner | None = None) -> Columns:
        """Pack ``entries`` into ``PACKET_SCHEMA`` columns for the first shuffle round."""
        return self._split(entries, self.count, combiner)

    def receive(
        self,
        packets_df: DataFrame,
        kernel: Callable[[Entries], Columns],
        ddl: str,
        combiner: Combiner | None = None,
    ) -> DataFrame:
        """Shuffle the packets and apply ``kernel`` to the entries of each bucket.

        ``combiner`` runs before every round to prevent bucket skew. It leaves only a few pending entries per
        hot key, and the resolved entries are redistributed evenly.
        """
        for rounds_left in range(self.rounds - 1, 0, -1):
            packets_df = self._forwarded(
                packets_df, self.fan_out**rounds_left, combiner
            )
        return map_groups(
            packets_df, ["address"], lambda group: kernel(_unpack_packets(group)), ddl
        )

    def _forwarded(
        self, packets_df: DataFrame, span: int, combiner: Combiner | None
    ) -> DataFrame:
        """Run an intermediate round. Each address covers ``span`` buckets, so salt it to spread it across tasks."""
        salted_df = packets_df.withColumn(
            "salt", F.pmod(F.xxhash64("packet"), F.lit(span))
        )
        return map_groups(
            salted_df,
            ["address", "salt"],
            lambda group: self._split(_unpack_packets(group), span, combiner),
            PACKET_SCHEMA,
        )

    def _split(self, entries: Entries, span: int, combiner: Combiner | None) -> Columns:
        if combiner:
            resolved, pending = combiner(entries)
            salt = ((mix64(resolved.doc) + mix64(resolved.place)) % span).view(np.int64)
            entries = Entries.concat(
                [
                    pending,
                    resolved._replace(bucket=resolved.bucket // span * span + salt),
                ]
            )
        address = entries.bucket // (span // self.fan_out)
        order = (address % self.fan_out).astype(np.uint16).argsort(kind="stable")
        entries = entries.take(order)
        address = address[order]
        starts, sizes = find_runs(address)
        return address[starts], entries.pack(sizes)


def _unpack_packets(group: pa.RecordBatch) -> Entries:
    """Unpack a group's packets. Shuffle order is arbitrary, so sort them to keep task retries deterministic."""
    return Entries.unpack(sorted(text_bytes(group["packet"])))
