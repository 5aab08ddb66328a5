"""A double-array trie (Aoe, 1989) with vectorised matching from every position of a text."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

# Search for free slots only this far behind the last used slot, which keeps build time linear.
_SEARCH_DISTANCE = 512


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A trie in which a node's child for byte ``b`` is ``base[node] + b``, provided ``check[child] == node``.

    The root is node 0. ``value[node]`` is the value of the key that ends at the node, or -1 if there is none.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, values: Mapping[bytes, int]) -> DoubleArrayTrie:
        """Build a trie from non-empty keys, using first-fit slot allocation for each node's children."""
        bases, checks, node_values = {}, {}, {}
        used = bytearray(b"\1" * 256)
        queue = deque([(0, 0, sorted(values))])
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                node_values[node], keys = values[keys[0]], keys[1:]
            children = {
                label: list(group)
                for label, group in groupby(keys, lambda key: key[depth])
            }
            if children:
                bases[node] = _allocate_slots(used, list(children))
            for label, group in children.items():
                checks[bases[node] + label] = node
                queue.append((bases[node] + label, depth + 1, group))
        size = len(used) + 256
        return cls(
            _to_dense_array(bases, size, 0),
            _to_dense_array(checks, size, -1),
            _to_dense_array(node_values, size, -1),
        )

    def matches(self, data: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(length, starts, values)`` for the keys found in ``data``, for each length from 1 upwards.

        ``data`` must end with a sentinel byte that appears in no key.
        """
        starts = np.arange(len(data), dtype=np.int32)
        nodes = np.zeros(len(data), np.int32)
        length = 0
        while len(starts):
            targets = self.base[nodes] + data[starts + length]
            has_child = self.check[targets] == nodes
            starts = starts[has_child]
            nodes = targets[has_child]
            length = length + 1
            values = self.value[nodes]
            yield length, starts[values >= 0], values[values >= 0]


def _allocate_slots(used: bytearray, labels: list[int]) -> int:
    slot = max(len(used) - _SEARCH_DISTANCE, 0)
    while (slot := used.find(0, slot + 1)) >= 0:
        if not any(
            used[child_slot]
            for label in labels
            if (child_slot := slot + label - labels[0]) < len(used)
        ):
            break
    base = (slot if slot >= 0 else len(used)) - labels[0]
    used.extend(bytes(max(base + labels[-1] + 1 - len(used), 0)))
    for label in labels:
        used[base + label] = 1
    return base


def _to_dense_array(entries: dict[int, int], size: int, default: int) -> np.ndarray:
    array = np.full(size, default, np.int32)
    array[list(entries)] = list(entries.values())
    return array
