"""Detect and redact credentials using a single automaton for all rules.

The combined automaton makes one right-to-left pass over the bytes to find which rules have a match starting at
each offset. Only those rare offsets need a forward scan to find the end of the match.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerflow.llm.arrays import list_array, sizes_to_offsets
from tellerflow.llm.automata import SEPARATOR, Automaton
from tellerflow.llm.runtime import Columns, with_computed_columns
from tellerflow.llm.words import text_bytes


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one ``kind`` of secret: the prefix pattern ``lead``, directly followed by ``secret``.

    Matches are leftmost-longest and non-overlapping within a rule. Those whose secret value is shorter than
    ``min_length`` bytes are dropped after matching.
    """

    kind: str
    secret: str
    min_length: int = 1
    lead: str = ""


# Values assigned to sensitive variable names, cloud access keys, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        6,
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Documented formats of widely used credentials.
FORMAT_RULES = (
    SecretRule("github", r"(gh[pousr]|github_pat)_[A-Za-z0-9_]+", 40),
    SecretRule("gitlab", r"glpat-[A-Za-z0-9_-]+", 26),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9_-]+", 20),
    SecretRule("google", r"AIza[A-Za-z0-9_-]+", 39),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9_]+", 28),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    SecretRule("bearer", r"[A-Za-z0-9+/_.=-]+", 20, r"(?i:authorization: *bearer) +"),
    SecretRule("url_password", r"[^\s/:@]+@", 4, r"[a-z]+://[^\s/:@]+:"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs_df: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Scan each full ``text`` and add a ``secrets`` column: a ``kind`` and code point span ``[start, end)`` per match.

    The span covers the whole match; the secret value begins at ``value_start``, after the prefix. Spans of different
    kinds may overlap. They are sorted by start, then by the order of ``rules``. Null or empty text has no matches.
    Rows are processed independently, so duplicate rows and empty tables need no special handling. An existing
    ``secrets`` column is replaced.
    """
    ddl = (
        "secrets array<struct<kind: string, start: long, end: long, value_start: long>>"
    )
    return with_computed_columns(
        docs_df, [F.col("text").cast("string")], compile_rules(tuple(rules)).find, ddl
    )


def redact_secrets(
    docs_df: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``. Prefixes are preserved, and overlapping secrets share one mask.

    No rows are dropped. Text that is null or contains no secrets is unchanged.
    """
    redact = partial(compile_rules(tuple(rules)).redact, mask.encode())
    return with_computed_columns(
        docs_df, [F.col("text").cast("string")], redact, "text string"
    )


@dataclass(frozen=True)
class SecretScanner:
    rules: tuple[SecretRule, ...]
    combined: Automaton
    leads: tuple[Automaton, ...]
    secrets: tuple[Automaton, ...]

    def find(self, texts: pa.Array) -> Columns:
        data, offsets = _joined(texts)
        starts, rule_indices, ends, value_starts = self._scan(data)
        continuations = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 == 2)
        text_starts = offsets[np.searchsorted(offsets, starts, "right") - 1]

        def to_char_offsets(pos: np.ndarray) -> np.ndarray:
            return (
                pos
                - text_starts
                - np.searchsorted(continuations, pos)
                + np.searchsorted(continuations, text_starts)
            )

        kinds = pa.array([rule.kind for rule in self.rules], pa.string()).take(
            rule_indices
        )
        positions = {
            "start": to_char_offsets(starts),
            "end": to_char_offsets(ends),
            "value_start": to_char_offsets(value_starts),
        }
        spans = pa.record_batch({"kind": kinds, **positions})
        return [list_array(np.searchsorted(starts, offsets), spans.to_struct_array())]

    def redact(self, mask: bytes, texts: pa.Array) -> Columns:
        data, offsets = _joined(texts)
        starts, _, ends, value_starts = self._scan(data)
        results = texts.cast(pa.binary()).to_pylist()
        match_offsets = np.searchsorted(starts, offsets)
        for text_idx in np.flatnonzero(np.diff(match_offsets)):
            matches = slice(match_offsets[text_idx], match_offsets[text_idx + 1])
            parts = []
            cursor = offsets[text_idx]
            for start, end in sorted(zip(value_starts[matches], ends[matches])):
                if start >= cursor:
                    parts += [data[cursor:start], mask]
                cursor = max(cursor, end)
            results[text_idx] = b"".join(
                [*parts, data[cursor : offsets[text_idx + 1] - 1]]
            )
        return [pa.array(results, pa.binary()).view(pa.string())]

    def _scan(self, data: bytes) -> np.ndarray:
        """Return the starts, rule indices, ends and value starts of all matches. Positions are byte offsets."""
        reverse_states = self.combined.states(data[::-1])
        hits = np.flatnonzero((self.combined.accepts != 0).take(reverse_states))[::-1]
        starts = len(data) - 1 - hits
        rule_masks = self.combined.accepts[reverse_states[hits]]
        spans = [
            span
            for rule_idx in range(len(self.rules))
            for span in self._follow(
                rule_idx, data, starts[rule_masks >> rule_idx & 1 == 1].tolist()
            )
        ]
        return np.array(sorted(spans), np.int64).reshape(-1, 4).T

    def _follow(
        self, rule_idx: int, data: bytes, starts: list[int]
    ) -> Iterator[tuple[int, int, int, int]]:
        match_end = 0
        for start in starts:
            if start < match_end:
                continue
            match_end, value_start = max(
                (end, prefix_end)
                for prefix_end in self.leads[rule_idx].match_ends(data, start)
                for end in self.secrets[rule_idx].match_ends(data, prefix_end)[-1:]
            )
            if match_end - value_start >= max(self.rules[rule_idx].min_length, 1):
                yield start, rule_idx, match_end, value_start


@lru_cache(maxsize=8)
def compile_rules(rules: tuple[SecretRule, ...]) -> SecretScanner:
    return SecretScanner(
        rules,
        Automaton.compile(
            [f"({rule.lead})({rule.secret})" for rule in rules],
            anywhere=True,
            backward=True,
        ),
        tuple(Automaton.compile([rule.lead]) for rule in rules),
        tuple(Automaton.compile([rule.secret]) for rule in rules),
    )


def _joined(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    parts = text_bytes(texts)
    return SEPARATOR.join([*parts, b""]), sizes_to_offsets(
        [len(part) + 1 for part in parts]
    )
