"""Tests for message decoding, encoding and scoring. The malformed payloads are synthetic."""

import hashlib
import json
import math
import random
from collections import Counter
from datetime import UTC, datetime
from decimal import Decimal

import pytest

from tellerflow.catalog import QUERIES
from tellerflow.functions.flags import ChanceFlag
from tellerflow.operators.messages import decode, encode
from tellerflow.plans.ingest.channels import merge_channels, publish_records
from tellerflow.plans.ingest.queries import publish_channels
from tellerflow.schemas import (
    CHANNEL_FEED_SCHEMA,
    RAW_PAYLOAD_SCHEMA,
    SCORED_PAYLOAD_SCHEMA,
)
from tellerflow.sources.dataset import Dataset
from tellerflow.sources.topics import FolderTopic
from tellerflow.streaming.queries import score_stream
from tellerflow.streaming.scorer import score_messages
from tests.awkward import write_data_folder
from tests.rows import (
    timestamp_at,
    customer,
    collect_dicts,
    make_df,
    make_message_df,
    make_messages,
    payload,
    make_record,
    transaction,
    values,
)


def decode_payloads(spark, payloads) -> list[dict]:
    return collect_dicts(
        decode(make_message_df(spark, payloads), RAW_PAYLOAD_SCHEMA).orderBy(
            "msg_offset"
        )
    )


def parse_strict_json(data: bytes):
    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(
        data.decode(), parse_float=Decimal, parse_constant=reject_constant
    )


def test_decode_requires_exactly_one_json_object(spark):
    non_objects = [b"", b" ", b"[]", b"[{}]", b'""', b"1", b"true"]
    extra_data = [
        b"{} x",
        b"{}{}",
        b"{},{}",
        b"{}]",
        b"{}}",
        b'{},{"_seal":1}]}',
        b"null,null",
        b"\xef\xbb\xbf{}",
    ]
    invalid_json = [
        b"{'a': 1}",
        b'{"a": NaN}',
        b'{"a": 01}',
        b'{"a": 1,}',
        b'{"a": "\t"}',
        b'{"a":',
        b'{"a": "\xff"}',
    ]
    expected = {
        **dict.fromkeys([None, b" null\n"], "null_payload"),
        **dict.fromkeys(
            [b"{}", b' \n{"_seal": 1}\t', b'{"extra": {"a": 1, "a": 2}}'], "ok"
        ),
        **dict.fromkeys([*non_objects, *extra_data, *invalid_json], "malformed"),
    }
    assert (
        dict(
            zip(
                expected,
                (row["decode_state"] for row in decode_payloads(spark, expected)),
            )
        )
        == expected
    )


def test_decode_matches_strict_parser_on_fuzzed_payloads(spark):
    rng = random.Random(0)
    fuzzed = []
    for _ in range(5000):
        data = bytearray(
            b'{"event_id": "e\\u00e9", "amount": -1.5e2, "x": [true, {"y": null}], "location": {}}'
        )
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(data) + 1)
            data[start : start + rng.randint(0, 2)] = rng.choices(
                b'{}[]",:\\ 0.e-\n\xc3', k=rng.randint(0, 2)
            )
        fuzzed.append(bytes(data))

    def is_object(data: bytes) -> bool:
        try:
            return isinstance(parse_strict_json(data), dict)
        except ValueError:
            return False

    rows = decode_payloads(spark, fuzzed)
    assert [
        data
        for data, row in zip(fuzzed, rows)
        if is_object(data) == (row["decode_state"] == "malformed")
    ] == []


@pytest.mark.parametrize(
    "field, cases",
    [
        (
            "amount",
            {
                "1.00005": Decimal("1.0001"),
                "-1.00005": Decimal("-1.0001"),
                '"1.5e2"': Decimal(150),
                "987654321098765.4321": Decimal("987654321098765.4321"),
                "999999999999999.99994": Decimal("999999999999999.9999"),
                '"1e-999999999"': Decimal(0),
                **dict.fromkeys(
                    [
                        "999999999999999.99995",
                        "1e15",
                        "1e999",
                        '"1e999999999"',
                        "true",
                        "[1]",
                    ]
                ),
                **dict.fromkeys(['" 1"', '"+1"', '"1."', '"NaN"', '"1\\n"', '"١"']),
            },
        ),
        (
            "timestamp",
            {
                '"2025-11-20T17:00:00.000001+07:00"': timestamp_at(microseconds=1),
                '"2024-02-29T00:00:00Z"': datetime(2024, 2, 29, tzinfo=UTC),
                '"1969-12-31T23:59:59.5-00:30"': datetime(
                    1970, 1, 1, 0, 29, 59, 500_000, tzinfo=UTC
                ),
                **dict.fromkeys(
                    [
                        '"2025-02-29T00:00:00Z"',
                        '"2025-11-20T24:00:00Z"',
                        '"2025-11-20T10:00:60Z"',
                    ]
                ),
                **dict.fromkeys(
                    [
                        '"2025-11-20T10:00:00"',
                        '"2025-11-20T10:00:00.1234567Z"',
                        "1763632800",
                    ]
                ),
            },
        ),
        ("is_international", {"true": True, "false": False, '"true"': None, "1": None}),
        (
            "location",
            {
                '"\\u00e9\\n"': "é\n",
                '""': "",
                '"null"': "null",
                '"12"': "12",
                "12": None,
                "{}": None,
            },
        ),
    ],
)
def test_decode_parses_and_validates_field_types(spark, field, cases):
    rows = decode_payloads(
        spark, [f'{{"event_id": "kept", "{field}": {text}}}'.encode() for text in cases]
    )
    assert {text: row[field] for text, row in zip(cases, rows)} == cases
    assert [row["decode_state"] for row in rows] == [
        "bad_type" if value is None else "ok" for value in cases.values()
    ]
    assert {row["event_id"] for row in rows} == {"kept"}


def test_decode_is_case_sensitive_and_keeps_last_duplicate_key(spark):
    (row,) = decode_payloads(
        spark, [b'{"Currency": "EUR", "event_id": "first", "event\\u005fid": "last"}']
    )
    assert (row["currency"], row["event_id"], row["decode_state"]) == (
        None,
        "last",
        "ok",
    )


def test_encode_decode_round_trip(spark):
    rows = [
        transaction("a", location='"\\\n\x00\U0001f600'),
        transaction("b", -2e9, amount=Decimal("-0.0001"), device_id=None),
    ]
    df = make_df(spark, SCORED_PAYLOAD_SCHEMA, rows)
    assert collect_dicts(
        decode(encode(df, "customer_id"), SCORED_PAYLOAD_SCHEMA).select(df.columns)
    ) == collect_dicts(df)


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_published_messages_match_feed_rows_with_non_null_keys(spark, request, tables):
    path = request.getfixturevalue(tables)
    expected = Counter()
    for platform, feed_df in Dataset(spark, path).feeds.items():
        for row in collect_dicts(feed_df.dropna(subset="customer_id")):
            row["timestamp"] = (
                row["timestamp"]
                and f"{row['timestamp'].astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
            )
            row["amount"] = (
                row["amount"]
                if row["amount"] is not None and math.isfinite(row["amount"])
                else None
            )
            row["source_platform"] = platform
            expected[
                row["customer_id"], row["event_id"], platform, frozenset(row.items())
            ] += 1
    published = publish_channels(spark, path).collect()
    assert (
        Counter(
            (*row[:3], frozenset(json.loads(row.payload).items())) for row in published
        )
        == expected
    )


def test_publishing_quarantines_null_key_rows_and_is_idempotent(spark, folder):
    feed_df = make_df(
        spark,
        CHANNEL_FEED_SCHEMA,
        [
            make_record(1, "a"),
            make_record(2, "b"),
            make_record(3, "c", customer_id=None),
        ],
    )
    topic = FolderTopic(folder / "raw")
    for batch_id in ("first", "first", "second"):
        publish_records(
            merge_channels({"ATM": feed_df}), topic, folder / "quarantine", batch_id
        )
    positions = values(topic.read(), "msg_partition", "msg_offset")
    assert len(set(positions)) == len(positions) == 4
    assert len({partition for partition, _ in positions}) == 1
    assert values((folder / "quarantine").read(CHANNEL_FEED_SCHEMA), "event_id") == [
        "c",
        "c",
    ]


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_scoring_sets_fraud_flag_and_preserves_other_fields(spark, request, tables):
    path = request.getfixturevalue(tables)
    expected = {}
    for message in collect_dicts(Dataset(spark, path).read("raw_messages")):
        try:
            body = parse_strict_json(message["payload"] or b"")
        except ValueError:
            continue
        if isinstance(body, dict) and all(
            isinstance(body.get(name), str) for name in ("event_id", "customer_id")
        ):
            is_flagged = (
                int(hashlib.md5(f"42:{body['event_id']}".encode()).hexdigest()[:8], 16)
                / 2**32
                < 0.05
            )
            flag = (
                ("suspicious", "Simulated: Random chance")
                if is_flagged
                else ("clean", None)
            )
            body["fraud_status"], body["fraud_detection_reason"] = flag
            position = message["msg_partition"], message["msg_offset"]
            expected[position] = (body["customer_id"], body["event_id"], *flag, body)
    scored = score_stream(spark, path).collect()
    assert len(scored) == len(expected)
    assert {
        row[:2]: (*row[2:6], parse_strict_json(row.payload.encode())) for row in scored
    } == expected
    assert all(row.payload.count('"fraud_status"') == 1 for row in scored)


def test_scoring_replaces_only_top_level_flags(spark):
    raw = b'{"fraud_status": null, "event_id": "e", "customer_id": "C", "risk": {"fraud_status": 1}, "note": null} '
    (row,) = collect_dicts(score_messages(make_message_df(spark, [raw]), ChanceFlag(0)))
    flags = {"fraud_status": "clean", "fraud_detection_reason": None}
    assert parse_strict_json(row["payload"]) == {**parse_strict_json(raw), **flags}


def test_random_flag_is_monotonic_in_probability(spark):
    events_df = spark.range(2000).selectExpr("CAST(id AS STRING) AS event_id")
    ids_0pct, ids_10pct, ids_50pct, ids_100pct = (
        set(
            values(
                events_df.withColumns(ChanceFlag(p).columns()).filter(
                    "fraud_status = 'suspicious'"
                ),
                "event_id",
            )
        )
        for p in (0, 0.1, 0.5, 1)
    )
    assert (
        set() == ids_0pct < ids_10pct < ids_50pct < ids_100pct
        and len(ids_100pct) == 2000
        and 150 < len(ids_10pct) < 250
    )
    with pytest.raises(ValueError):
        ChanceFlag(1.5)


@pytest.fixture(scope="module")
def unusual_dir(tmp_path_factory) -> str:
    """Write a dataset of flagged messages with amounts beyond double precision or duplicate keys in nested objects."""
    amounts = [
        "1.234567890123456789e14",
        "1.004999999999999999e0",
        "9.999999999999999999e14",
        '{"a":1,"a":2}',
    ]
    amounts += [
        "1.004" + "9" * 40,
        '1, "extra": [{"a": "},\\"", "a": 2}], "huge": 1e400, "long": ' + "1234567" * 7,
    ]
    event_ids = (f"{i:08}-aaaa-4bbb-8ccc-dddddddddddd" for i in range(len(amounts)))
    flags = {"fraud_status": "suspicious", "fraud_detection_reason": "OLD"}
    messages = make_messages(
        payload(e, **flags).replace(b"120.5", text.encode())
        for e, text in zip(event_ids, amounts)
    )
    tables = {
        "raw_messages": messages,
        "scored_messages": messages,
        "bank_customers": [customer("C1")],
    }
    return write_data_folder(tmp_path_factory.mktemp("unusual"), tables)


def test_overwriting_existing_flag_preserves_other_values(spark, unusual_dir):
    flags = {"fraud_status": "clean", "fraud_detection_reason": None}
    raw = values(Dataset(spark, unusual_dir).read("raw_messages"), "payload")
    scored = values(score_stream(spark, unusual_dir, probability=0), "payload")
    assert [parse_strict_json(text.encode()) for text in scored] == [
        parse_strict_json(data) | flags for data in raw
    ]
    assert all(
        text.count('"fraud_status"') == 1 and "OLD" not in text for text in scored
    )
