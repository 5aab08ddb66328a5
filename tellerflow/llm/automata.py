"""Compile byte-level regular expressions into a single minimal DFA backed by NumPy arrays.

Patterns may use literals, escapes, classes, ``.``, groups, ``(?i:...)``, ``|`` and the quantifiers ``? * + {m,n}``.
They are parsed into a position automaton (Glushkov NFA), converted to a DFA by subset construction, and minimised
with Moore's algorithm.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property, reduce
from operator import or_
from typing import NamedTuple

import numpy as np

# Never occurs in UTF-8 and matches no pattern, so it is a safe delimiter between texts.
SEPARATOR = b"\xff"

_ATOM = re.compile(
    r"\[\^?(?:\\.|[^\]\\])+\]|\\x[0-9A-Fa-f]{2}|\\[dDsSwWnrt\W]|[^\\\[\]()|?*+{}^$]"
)
_GROUP = re.compile(r"\((?:\?(i?):)?")
_REPETITION = re.compile(r"[?*+]|\{(\d+)(,?)(\d*)\}")
_LANE_BYTES = 512


@dataclass(frozen=True)
class Automaton:
    """A DFA that starts in state 0 and moves to ``transitions[state, b]`` on byte ``b``.

    Bit ``i`` of ``accepts[state]`` is set if the state accepts pattern ``i``.
    """

    transitions: np.ndarray
    accepts: np.ndarray

    @classmethod
    def compile(
        cls, patterns: Sequence[str], anywhere: bool = False, backward: bool = False
    ) -> Automaton:
        """Compile ``patterns`` into a minimal DFA.

        Matches are anchored at the start of the scan unless ``anywhere`` is set. A ``backward`` automaton consumes
        its input from right to left.
        """
        if len(patterns) > 63:
            raise ValueError("an automaton holds at most 63 patterns")
        nfa = _PositionAutomaton(backward)
        fragments = [nfa.parse(pattern) for pattern in patterns]
        byte_classes, table, accepts = _determinise(nfa, fragments, anywhere)
        table, accepts = _minimise(table, accepts)
        return cls(np.ascontiguousarray(table[:, byte_classes], np.int32), accepts)

    def states(self, data: bytes) -> np.ndarray:
        """Return the state after each byte, computed in one vectorised pass.

        The data is split into lanes that run in lockstep, each speculatively starting from state 0. If a lane's
        actual start state differs, its first bytes are rescanned until the two runs converge, which happens almost
        immediately in typical text.
        """
        padded = data + SEPARATOR * (-len(data) % _LANE_BYTES)
        lanes = np.frombuffer(padded, np.uint8).reshape(-1, _LANE_BYTES).T.copy()
        table = self.transitions.reshape(-1)
        lane_states = np.empty(lanes.shape, np.int32)
        current = np.zeros(lanes.shape[1], np.int32)
        for step, column in enumerate(lanes):
            current = lane_states[step] = table.take(current << 8 | column)
        states = lane_states.T.reshape(-1)

        states_view = memoryview(states)
        table_view = memoryview(table)
        for start in range(_LANE_BYTES, len(padded), _LANE_BYTES):
            state = states_view[start - 1]
            for offset in range(start, start + _LANE_BYTES):
                state = table_view[state << 8 | padded[offset]]
                if state == states_view[offset]:
                    break
                states_view[offset] = state
        return states[: len(data)]

    def match_ends(self, data: bytes, start: int) -> list[int]:
        """Return the end offsets of all matches that begin at ``start``, in ascending order."""
        transitions, accepts, is_sink = self._walking_tables
        state, ends = 0, [start] if accepts[0] else []
        for offset in range(start, len(data)):
            state = transitions[state][data[offset]]
            if accepts[state]:
                ends.append(offset + 1)
            elif is_sink[state]:
                break
        return ends

    @cached_property
    def _walking_tables(self) -> tuple[list, list, list]:
        is_sink = (self.transitions == np.arange(len(self.accepts))[:, None]).all(
            axis=1
        )
        return self.transitions.tolist(), self.accepts.tolist(), is_sink.tolist()


class _Fragment(NamedTuple):
    """A subexpression: whether it matches the empty string, and the bitsets of its first and last positions."""

    optional: bool = True
    first: int = 0
    last: int = 0


def _iter_set_bits(bits: int) -> Iterator[int]:
    while bits:
        yield (bits & -bits).bit_length() - 1
        bits &= bits - 1


@cache
def _matching_bytes(atom: str, fold_case: bool) -> frozenset[int]:
    regex = re.compile(atom.encode("ascii"), re.IGNORECASE if fold_case else 0)
    return frozenset(
        value for value in range(SEPARATOR[0]) if regex.fullmatch(bytes([value]))
    )


class _PositionAutomaton:
    """A Glushkov NFA with one position per atom, storing its matching bytes (``reads``) and its ``follow`` set."""

    def __init__(self, backward: bool) -> None:
        self.reads: list[frozenset[int]] = []
        self.follow: list[int] = []
        self._backward = backward

    def parse(self, pattern: str) -> _Fragment:
        fragment, offset = self._alternatives(pattern, 0, fold_case=False)
        if offset < len(pattern):
            raise ValueError(f"unbalanced parenthesis in {pattern!r}")
        return fragment

    def _alternatives(
        self, pattern: str, offset: int, fold_case: bool
    ) -> tuple[_Fragment, int]:
        sequence = _Fragment()
        while offset < len(pattern) and pattern[offset] not in "|)":
            fragment, offset = self._repeated(pattern, offset, fold_case)
            sequence = (
                self._joined(fragment, sequence)
                if self._backward
                else self._joined(sequence, fragment)
            )
        if not pattern.startswith("|", offset):
            return sequence, offset
        alternatives, offset = self._alternatives(pattern, offset + 1, fold_case)
        return _Fragment(*map(or_, sequence, alternatives)), offset

    def _repeated(
        self, pattern: str, start: int, fold_case: bool
    ) -> tuple[_Fragment, int]:
        """Parse an atom or group and any quantifier. Each copy is reparsed so that it gets its own positions."""
        fragment, offset = self._single(pattern, start, fold_case)
        if not (repetition := _REPETITION.match(pattern, offset)):
            return fragment, offset
        lower, upper = _parse_repetition_bounds(repetition)
        copies = [
            self._single(pattern, start, fold_case)[0]
            for _ in range(max(lower, 1) if upper is None else upper)
        ]
        if upper is None:
            self._joined(copies[-1], copies[-1])
        tail = _Fragment()
        for copy in reversed(copies[lower:]):
            tail = self._joined(copy, tail)._replace(optional=True)
        return reduce(self._joined, [*copies[:lower], tail]), repetition.end()

    def _single(
        self, pattern: str, offset: int, fold_case: bool
    ) -> tuple[_Fragment, int]:
        if group := _GROUP.match(pattern, offset):
            inner, offset = self._alternatives(
                pattern, group.end(), fold_case or bool(group[1])
            )
            if not pattern.startswith(")", offset):
                raise ValueError(f"unbalanced parenthesis in {pattern!r}")
            return inner, offset + 1
        if not (atom := _ATOM.match(pattern, offset)) or not atom[0].isascii():
            raise ValueError(f"unsupported syntax at {offset} in {pattern!r}")
        bit = 1 << len(self.reads)
        self.reads.append(_matching_bytes(atom[0], fold_case))
        self.follow.append(0)
        return _Fragment(False, bit, bit), atom.end()

    def _joined(self, head: _Fragment, tail: _Fragment) -> _Fragment:
        for position in _iter_set_bits(head.last):
            self.follow[position] |= tail.first
        first = head.first | tail.first * head.optional
        last = tail.last | head.last * tail.optional
        return _Fragment(head.optional and tail.optional, first, last)


def _parse_repetition_bounds(repetition: re.Match) -> tuple[int, int | None]:
    lower, comma, upper = repetition.groups()
    if lower is None:
        return {"?": (0, 1), "*": (0, None), "+": (1, None)}[repetition[0]]
    return int(lower), int(upper) if upper else None if comma else int(lower)


def _determinise(
    nfa: _PositionAutomaton, fragments: list[_Fragment], anywhere: bool
) -> tuple[list, np.ndarray, np.ndarray]:
    """Convert the NFA to a DFA by subset construction over byte equivalence classes.

    A DFA state pairs the set of positions that may consume the next byte with the patterns the last byte completed.
    """
    byte_masks = [
        sum(1 << i for i, byte_set in enumerate(nfa.reads) if byte in byte_set)
        for byte in range(256)
    ]
    byte_classes = {
        mask: class_id for class_id, mask in enumerate(dict.fromkeys(byte_masks))
    }
    start_mask = reduce(or_, (fragment.first for fragment in fragments), 0)
    states = [
        (
            start_mask,
            sum(fragment.optional << i for i, fragment in enumerate(fragments)),
        )
    ]
    state_ids, table = {states[0]: 0}, []

    @cache
    def get_next_state(matched_mask: int) -> int:
        next_mask = reduce(
            or_,
            (nfa.follow[i] for i in _iter_set_bits(matched_mask)),
            start_mask if anywhere else 0,
        )
        state = next_mask, sum(
            bool(matched_mask & fragment.last) << i
            for i, fragment in enumerate(fragments)
        )
        if state not in state_ids:
            state_ids[state] = len(states)
            states.append(state)
        return state_ids[state]

    while len(table) < len(states):
        next_mask, _ = states[len(table)]
        table.append([get_next_state(next_mask & mask) for mask in byte_classes])
    return (
        [byte_classes[mask] for mask in byte_masks],
        np.array(table),
        np.array([accepts for _, accepts in states], np.int64),
    )


def _minimise(table: np.ndarray, accepts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge equivalent states using Moore's partition refinement. The start state remains state 0."""
    _, representatives, group_ids = np.unique(
        accepts, return_index=True, return_inverse=True
    )
    num_groups = 0
    while len(representatives) > num_groups:
        num_groups = len(representatives)
        signatures = np.column_stack([group_ids, group_ids[table]])
        _, representatives, group_ids = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
    retained_states = np.sort(representatives)
    return (
        np.searchsorted(retained_states, representatives[group_ids])[
            table[retained_states]
        ],
        accepts[retained_states],
    )
