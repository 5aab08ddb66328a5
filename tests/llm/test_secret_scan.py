"""Tests for the secret scanner and its automaton, using Python's ``re`` as the reference. All credentials are fake."""

import hashlib
import random
import re
from itertools import product

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tellerflow.llm.automata import Automaton
from tellerflow.llm.queries import secret_spans
from tellerflow.llm.secret_scan import (
    BASE_RULES,
    FORMAT_RULES,
    find_secrets,
    redact_secrets,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_conflicting_columns,
)
from tests.rows import values

BASE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 20),
    ("hex", r"([0-9a-f]+)", 24),
]

PATTERNS = st.recursive(
    st.sampled_from(["a", "b", "[ab]", "[^a]", ".", r"\w", "(?i:A)", "()"]),
    lambda inner: st.builds("({}|{})".format, inner, inner)
    | st.builds("({}{})".format, inner, inner)
    | st.builds(
        "({}{})".format,
        inner,
        st.sampled_from(["?", "*", "+", "{0}", "{2}", "{2,}", "{1,3}"]),
    ),
    max_leaves=5,
)


def plain_spans(text: str | None) -> list[tuple]:
    spans = [
        (match.start(), rule_index, kind, match.end(), match.start(1))
        for rule_index, (kind, pattern, min_length) in enumerate(BASE_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [
        (kind, start, end, value_start)
        for start, _, kind, end, value_start in sorted(spans)
    ]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(PATTERNS)
def test_automaton_accepts_same_strings_as_regex(pattern):
    forward = Automaton.compile([pattern])
    backward = Automaton.compile([pattern], backward=True)
    for text in (
        bytes(letters)
        for length in range(5)
        for letters in product(b"abc", repeat=length)
    ):
        is_match = re.fullmatch(pattern.encode(), text) is not None
        assert (len(text) in forward.match_ends(text, 0)) == is_match
        assert (len(text) in backward.match_ends(text[::-1], 0)) == is_match


def test_automata_are_minimal():
    assert len(Automaton.compile(["abb"], anywhere=True).accepts) == 4
    assert {
        len(Automaton.compile([pattern]).accepts)
        for pattern in ("a+", "a|aa|aaa+", "a*a*a")
    } == {3}


@pytest.mark.parametrize(
    "pattern", ["(a", "a)", "^a", r"\ba", "a+?", "(?=a)", r"(a)\1", "é"]
)
def test_rejects_unsupported_syntax(pattern):
    with pytest.raises(ValueError):
        Automaton.compile([pattern])


def test_base_rule_spans_match_regex_on_dense_and_long_texts(spark):
    rng = random.Random(1)
    snippets = [
        "token",
        "PassWord",
        "passwd",
        "apikey",
        "API_KEY",
        "ſecret",
        *"==::\"' \né\U0001f600",
    ]
    snippets += ["AKIA", "ABCD1234", "0123456789ab", "0123456789ab", "abcde", "x.y"]
    texts = [
        "".join(rng.choices(snippets, k=rng.randrange(300))) for _ in range(500)
    ] + EDGE_CASE_TEXTS
    texts += [
        "token=token:abcdefgh",
        "secret" + " " * 5000 + "=abcdef",
        "é" * 2_000_000 + "token=" + "f" * 100_000,
    ]
    actual = collect_by_id(
        find_secrets(with_conflicting_columns(documents(spark, texts)), BASE_RULES),
        "secrets",
    )
    assert actual == dict(enumerate(map(plain_spans, texts)))


def test_matches_do_not_cross_document_boundaries(spark):
    docs_df = documents(spark, ["0123456789abcdef"] * 2).coalesce(1)
    assert values(find_secrets(docs_df), "secrets") == [[], []]


def test_detects_and_redacts_each_secret_format(spark):
    filler, dashes = "X" * 40, "-" * 5
    samples = {
        "github": ("", f"ghp_{filler}"),
        "gitlab": ("", f"glpat-{filler}"),
        "slack": ("", f"xoxb-{filler}"),
        "google": ("", f"AIza{filler}"),
        "stripe": ("", f"sk_live_{filler}"),
        "jwt": ("", f"eyJ{filler}.eyJ{filler}.{filler}"),
        "bearer": ("Authorization: Bearer ", filler),
        "url_password": ("ftp://someone:", "made-up@"),
        "private_key": (
            "",
            f"{dashes}BEGIN PRIVATE KEY{dashes}\n{filler}\n{dashes}END PRIVATE KEY{dashes}",
        ),
    }
    assert list(samples) == [rule.kind for rule in FORMAT_RULES]
    docs_df = documents(
        spark, [f"é {prefix}{secret} end" for prefix, secret in samples.values()]
    )
    spans = [
        [(kind, 2, 2 + len(prefix + secret), 2 + len(prefix))]
        for kind, (prefix, secret) in samples.items()
    ]
    assert collect_by_id(find_secrets(docs_df), "secrets") == dict(enumerate(spans))
    redacted_texts = [f"é {prefix}* end" for prefix, _ in samples.values()]
    assert collect_by_id(redact_secrets(docs_df, mask="*"), "text") == dict(
        enumerate(redacted_texts)
    )


def test_redaction_merges_overlapping_secrets_and_preserves_other_rows(spark):
    secret_row = (None, f'token = "{"ab" * 20}z" and AKIA{"A" * 16}.')
    docs_df = with_conflicting_columns(
        documents(spark, [secret_row, secret_row, *enumerate(EDGE_CASE_TEXTS)])
    )
    redacted_rows = [(None, 'token = "[REDACTED]" and [REDACTED].')] * 2
    assert redact_secrets(docs_df).columns == docs_df.columns
    assert values(redact_secrets(docs_df), "doc_id", "text") == [
        *redacted_rows,
        *enumerate(EDGE_CASE_TEXTS),
    ]


def test_span_digests_match_reference_on_sample_corpus(spark, data_dir):
    expected = []
    for row in (
        pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        spans = plain_spans(row["text"])
        serialized = ",".join(":".join(map(str, span[:3])) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans) for kind, _, _ in BASE_PATTERNS
        )
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert sorted(secret_spans(spark, data_dir).collect()) == expected
