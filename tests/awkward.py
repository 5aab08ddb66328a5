"""Synthetic test data with many edge cases: ties, skewed keys, nulls, unusual strings and malformed payloads."""

import json
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tellerflow.schemas import FACTS, RAW_PAYLOAD_SCHEMA, SCORED_PAYLOAD_SCHEMA
from tellerflow.sources.dataset import CHANNEL_FEEDS, TABLE_SCHEMAS
from tests.rows import make_arrow_table

# Day boundaries, month boundaries in UTC and Bangkok, and the bounds of the queries' default windows.
BASE_TIMESTAMPS = [
    datetime(*parts, tzinfo=UTC)
    for parts in [
        (2025, 11, 10),
        (2025, 11, 30, 17),
        (2025, 12, 1),
        (2025, 12, 8),
        (2025, 12, 29),
        (2026, 1, 5),
    ]
]
OFFSETS = [
    -300,
    -0.000001,
    0,
    0,
    0,
    0.000001,
    0.0015,
    60,
    60.000001,
    300,
    600,
    1800,
    3600,
    3600.000001,
    5400,
    86400,
]
CUSTOMERS = [
    "C1",
    "C1",
    "C1",
    "C1",
    "C2",
    "C3",
    "c1",
    "C1 ",
    "Ｃ",
    "\U0001f600",
    "",
    "STRANGER",
    "LATER",
]
ACCOUNTS = [
    "A1",
    "A1",
    "A2",
    "A2",
    "A3",
    "A4",
    "a1",
    "A1 ",
    "Ａ",
    "\U0001f3e6",
    "",
    None,
]
LOCATIONS = [
    "Main St",
    "MAIN ST ",
    " main st",
    "Straße",
    "STRASSE",
    "\u00e9",
    "e\u0301",
    'a"\n\\',
    "y" * 40_000,
]
AMOUNTS = ["100", "100", "100", "90", "89.9999", "0", "-5", "0.0001", "12.3456", "5000"]
EXTREME_AMOUNTS = [
    "999999999999999.9999",
    "-999999999999999.9999",
    "123456789012345.6789",
]
DOUBLES = [
    None,
    float("nan"),
    float("inf"),
    -float("inf"),
    1e15,
    999999999999999.9,
    1.00005,
    -1.00005,
    0.0,
]
INVALID_FIELD_VALUES = [
    None,
    7,
    1.5,
    True,
    "true",
    "12.5",
    "n/a",
    "",
    "x" * 256,
    "\U0001f600" * 3,
    [1],
    {"a": {"b": None}},
]
TIMESTAMP_STRINGS = [
    "2025-02-30T00:00:00Z",
    "2025-12-01 00:00:00Z",
    "2025-12-01T00:00:00",
    "2025-12-01T07:00:00.5+07:00",
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"null",
    b" null ",
    b"{}",
    b"[]",
    b'"text"',
    b"7",
    b"{bad",
    b"\xff\xfe",
    b"{} {}",
    b"{}x",
]
COLUMN_CHOICES = {
    "customer_id": CUSTOMERS,
    "currency": ["USD", "USD", "USD", "USD", "EUR", "usd", ""],
    "from_account": ACCOUNTS,
    "to_account": ACCOUNTS,
    "transaction_type": [
        *["P2P_TRANSFER", "PURCHASE"] * 4,
        "REFUND",
        "REFUND",
        "refund",
        "",
        None,
    ],
    "ip_address": ["192.0.2.1", "2001:db8::1", None],
    "location": [*LOCATIONS, " ", "", None],
    "authentication_method": ["PIN", "NONE", None],
    "is_international": [True, False, None],
    "source_platform": [
        "Mobile App",
        "Mobile App",
        "ATM",
        "Card Processor",
        "atm",
        None,
    ],
    "fraud_status": ["clean", "clean", "clean", "suspicious", "Suspicious"],
    "fraud_detection_reason": [None, "by chance"],
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def add_jitter(timestamp: datetime) -> datetime:
        return timestamp + timedelta(seconds=rng.choice(OFFSETS))

    def make_event_id(index: int) -> str:
        return f"{index // 2:08X}-aaaa-4bbb-8ccc-dddddddddddd" + " " * (index % 2)

    def make_event(index: int) -> dict:
        timestamp = add_jitter(rng.choice(BASE_TIMESTAMPS))
        return {
            "event_id": make_event_id(index),
            "timestamp": timestamp,
            "amount": Decimal(
                rng.choice(AMOUNTS if rng.random() < 0.99 else EXTREME_AMOUNTS)
            ),
            "device_id": rng.choice([f"D{rng.randrange(700)}", "", None]),
            "ingestion_timestamp": rng.choice(
                [None, add_jitter(timestamp), add_jitter(timestamp)]
            ),
            **{name: rng.choice(options) for name, options in COLUMN_CHOICES.items()},
        }

    def make_unvalidated_event() -> dict:
        fields = make_event(rng.choice([900, rng.randrange(780, 960)]))
        fields["amount"] = (
            float(fields["amount"]) if rng.random() < 0.8 else rng.choice(DOUBLES)
        )
        if rng.random() < 0.1:
            fields[rng.choice(SCORED_PAYLOAD_SCHEMA.fieldNames())] = None
        if rng.random() < 0.1:
            length_limited_field = rng.choice(
                ["event_id", "currency", "ip_address", "fraud_status"]
            )
            fields[length_limited_field] = "é" * rng.choice([3, 4, 46, 256])
        return fields

    def make_payload(field_names: list[str]) -> bytes | None:
        if rng.random() < 0.1:
            return rng.choice(MALFORMED_PAYLOADS)
        event = make_event(rng.choice([900, rng.randrange(780, 960)]))
        fields = {name: event[name] for name in field_names}
        fields["timestamp"] = (
            event["timestamp"].isoformat()
            if rng.random() < 0.9
            else rng.choice(TIMESTAMP_STRINGS)
        )
        fields["amount"] = rng.choice(
            [
                str(event["amount"]),
                100,
                12.5,
                1.00005,
                -0.005,
                9999999999.995,
                1e15,
                2e-3,
            ]
        )
        if rng.random() < 0.3:
            fields[
                rng.choice([*SCORED_PAYLOAD_SCHEMA.fieldNames(), "extra", "Amount"])
            ] = rng.choice(INVALID_FIELD_VALUES)
        if rng.random() < 0.1:
            del fields[
                rng.choice([*field_names, "is_international", "is_international"])
            ]
        return json.dumps(
            fields, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
        ).encode()

    def make_messages(field_names: list[str]) -> list[dict]:
        return [
            {
                "msg_partition": position % 3,
                "msg_offset": position // 3,
                "received_at": add_jitter(rng.choice(BASE_TIMESTAMPS)),
                "msg_key": (
                    rng.choice([b"C1", b"C1", b"\xff", b"", None])
                    if position % 3
                    else None
                ),
                "payload": make_payload(field_names),
            }
            for position in rng.sample(range(450), 400)
        ]

    stored = [make_event(i) for i in range(600)]
    # Simulate a retry storm: the same payment under many event IDs, all with the same timestamp.
    stored += [
        {**stored[0], "event_id": make_event_id(i), "location": "Main St"}
        for i in range(600, 800)
    ]

    def make_fact() -> dict:
        event = rng.choice(
            [
                stored[1],
                rng.choice(stored),
                rng.choice(stored),
                make_event(rng.randrange(700, 850)),
            ]
        )
        row = {
            name: "" if event[name] is None else event[name] for name in FACTS.columns
        }
        return {
            **row,
            "timestamp": row["timestamp"]
            - timedelta(microseconds=row["timestamp"].microsecond % 1000),
        }

    def make_run_window(run_id: int) -> dict:
        start = add_jitter(rng.choice(BASE_TIMESTAMPS[1:]))
        end = start + timedelta(
            seconds=rng.choice([-60, 0, 0.000001, 60, 300, 300, 300, 1800])
        )
        state = rng.choice(["success", "success", "failed", "Success", None])
        timestamps = {
            "window_start": start,
            "window_end": end,
            "started_at": add_jitter(start),
        }
        return {"run_id": run_id, "run_state": state, **timestamps}

    def make_review(review_id: int) -> dict:
        event = rng.choice([stored[2], rng.choice(stored), rng.choice(stored)])
        delay = timedelta(
            hours=rng.choice([0, 1, 168]), microseconds=rng.choice([-1, 0, 0, 1])
        )
        outcome = {
            "reviewed_at": event["timestamp"] + delay,
            "is_fraud": rng.choice([True, False, None]),
        }
        return {"review_id": review_id, "event_id": event["event_id"], **outcome}

    def make_contact() -> dict:
        return {
            "name": rng.choice(["Ann", " Ann", None]),
            "email": rng.choice(["ann@example.com", "", None]),
        }

    signup_ids = [
        "C1",
        "C2",
        "LATER",
        "LATER",
        "later",
        "C2 ",
        "\U0001f600" * 20,
        "x" * 21,
        None,
    ]
    return {
        "stored_txns": stored,
        "bank_customers": [
            {"customer_id": c, **make_contact()}
            for c in ["IDLE", *dict.fromkeys(CUSTOMERS[:-2])]
        ],
        "customer_signups": [
            {"signup_seq": seq, "customer_id": rng.choice(signup_ids), **make_contact()}
            for seq in rng.sample(range(99), 30)
        ],
        **{
            name: [make_unvalidated_event() for _ in range(60)] * 2
            for name in CHANNEL_FEEDS.values()
        },
        "raw_messages": make_messages(RAW_PAYLOAD_SCHEMA.fieldNames()),
        "scored_messages": make_messages(SCORED_PAYLOAD_SCHEMA.fieldNames()),
        "pending_txns": [
            {
                "arrival_seq": seq,
                "received_at": add_jitter(BASE_TIMESTAMPS[-1]),
                **make_unvalidated_event(),
            }
            for seq in rng.sample(range(999), 400)
        ],
        "warehouse_facts": [make_fact() for _ in range(300)],
        "run_windows": [make_run_window(run_id) for run_id in range(70)],
        "fraud_reviews": [make_review(review_id) for review_id in range(500)],
    }


def write_data_folder(path: Path, tables: dict[str, list[dict]], files: int = 1) -> str:
    """Write each table as a directory of ``files`` Parquet files. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        (path / f"{name}.parquet").mkdir(parents=True)
        for part in range(files):
            rows = tables.get(name, [])[part::files]
            pq.write_table(
                make_arrow_table(schema, rows),
                path / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(path)
