"""Factories for small test inputs. All people, accounts and payments in the tests are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tellerflow import schemas

T0 = datetime(2025, 11, 20, 10, 0, tzinfo=UTC)


def timestamp_at(seconds: float = 0, **offset) -> datetime:
    return T0 + timedelta(seconds=seconds, **offset)


def transaction(event_id: str, seconds: float = 0, **changes) -> dict:
    return {
        "event_id": event_id,
        "timestamp": timestamp_at(seconds),
        "customer_id": "C1",
        "amount": Decimal("120.5"),
        "currency": "USD",
        "from_account": "A1",
        "to_account": "A2",
        "transaction_type": "PURCHASE",
        "device_id": "D1",
        "ip_address": "192.0.2.1",
        "location": "1 Main Street",
        "authentication_method": "PIN",
        "is_international": False,
        "source_platform": "ATM",
        "fraud_status": "clean",
        "fraud_detection_reason": None,
        "ingestion_timestamp": timestamp_at(seconds + 1),
        **changes,
    }


def make_record(arrival_seq: int, event_id: str | None, **changes) -> dict:
    arrival_metadata = {
        "arrival_seq": arrival_seq,
        "received_at": timestamp_at(arrival_seq),
    }
    return {**transaction(event_id, amount=120.5), **arrival_metadata, **changes}


def payload(event_id, without: tuple[str, ...] = (), **changes) -> bytes:
    """Return the JSON payload of a scored message, omitting the fields in ``without``."""
    fields = {
        **transaction(event_id, timestamp="2025-11-20T10:00:00Z", amount=120.5),
        **changes,
    }
    return json.dumps(
        {k: v for k, v in fields.items() if k not in ("ingestion_timestamp", *without)}
    ).encode()


def make_raw_payload(event_id, **changes) -> bytes:
    omitted_fields = tuple({"fraud_status", "fraud_detection_reason"} - set(changes))
    return payload(event_id, without=omitted_fields, **changes)


def make_messages(payloads, first_offset: int = 0) -> list[dict]:
    return [
        {
            "msg_partition": 0,
            "msg_offset": offset,
            "received_at": timestamp_at(offset),
            "msg_key": b"key",
            "payload": body,
        }
        for offset, body in enumerate(payloads, first_offset)
    ]


def customer(customer_id: str, **changes) -> dict:
    return {
        "customer_id": customer_id,
        "name": f"Name {customer_id}",
        "email": f"{customer_id}@example.com",
        **changes,
    }


def run(
    run_id: int, start: float, end: float, started: float, state: str | None = "success"
) -> dict:
    timestamps = {
        "window_start": timestamp_at(start),
        "window_end": timestamp_at(end),
        "started_at": timestamp_at(started),
    }
    return {"run_id": run_id, "run_state": state, **timestamps}


def make_arrow_table(schema: StructType, rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, schema: StructType | str, rows) -> DataFrame:
    """Create a DataFrame from dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = (
        row if isinstance(row, dict) else dict(zip(schema.fieldNames(), row))
        for row in rows
    )
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def make_transaction_df(spark, rows) -> DataFrame:
    return make_df(spark, schemas.TRANSACTIONS.schema, rows)


def make_message_df(spark, payloads, first_offset: int = 0) -> DataFrame:
    return make_df(spark, schemas.MESSAGE_SCHEMA, make_messages(payloads, first_offset))


def make_customer_df(spark, *ids: str) -> DataFrame:
    return make_df(spark, schemas.CUSTOMERS.schema, map(customer, ids))


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps as timezone-aware datetimes."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in sorted order, nulls first: scalars for one column, tuples for several."""
    rows = [tuple(row.values()) for row in collect_dicts(df.select(*columns))]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows
