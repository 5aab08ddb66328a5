"""Record schemas and table definitions, from the channel feeds to the star schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

STRING = StringType()
LONG = LongType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(19, 4)
MONEY_TOTAL = DecimalType(38, 4)


def build_schema(*schemas: StructType, **columns: DataType) -> StructType:
    """Merge ``schemas`` and append ``columns``. A repeated field overrides the type but keeps its position."""
    types = {
        column.name: column.dataType for schema in schemas for column in schema
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing the named fields in the given order."""
    return StructType([schema[name] for name in names])


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and database-style constraints.

    ``max_lengths`` are in code points. ``uuid_columns`` are case-insensitive and stored in lowercase.
    ``defaults`` apply to omitted columns, never to explicit nulls. ``clock_column`` defaults to
    the load time. Messages must include every field unless ``allows_omitted_fields`` is set.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    uuid_columns: tuple[str, ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)
    clock_column: str | None = None
    allows_omitted_fields: bool = False

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


# Feed, message and intermediate record schemas.

CHANNEL_FEED_SCHEMA = build_schema(
    event_id=STRING,
    timestamp=TIMESTAMP,
    customer_id=STRING,
    amount=DoubleType(),
    currency=STRING,
    from_account=STRING,
    to_account=STRING,
    transaction_type=STRING,
    device_id=STRING,
    ip_address=STRING,
    location=STRING,
    authentication_method=STRING,
    is_international=BOOLEAN,
)
RAW_PAYLOAD_SCHEMA = build_schema(
    CHANNEL_FEED_SCHEMA, amount=MONEY, source_platform=STRING
)
SCORED_PAYLOAD_SCHEMA = build_schema(
    RAW_PAYLOAD_SCHEMA, fraud_status=STRING, fraud_detection_reason=STRING
)
MESSAGE_SCHEMA = build_schema(
    msg_partition=LONG,
    msg_offset=LONG,
    received_at=TIMESTAMP,
    msg_key=BinaryType(),
    payload=BinaryType(),
)
REJECTED_MESSAGE_SCHEMA = build_schema(MESSAGE_SCHEMA, reason=STRING)
BUFFERED_RECORD_SCHEMA = build_schema(
    build_schema(arrival_seq=LONG, received_at=TIMESTAMP),
    SCORED_PAYLOAD_SCHEMA,
    amount=DoubleType(),
)
SIGNUP_SCHEMA = build_schema(
    signup_seq=LONG, customer_id=STRING, name=STRING, email=STRING
)
RUN_LOG_SCHEMA = build_schema(
    run_id=LONG,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    started_at=TIMESTAMP,
    run_state=STRING,
)
FRAUD_REVIEW_SCHEMA = build_schema(
    review_id=LONG, event_id=STRING, reviewed_at=TIMESTAMP, is_fraud=BOOLEAN
)

MESSAGE_ID_COLUMNS = ("msg_partition", "msg_offset")
MESSAGE_ORDER = ("received_at", *MESSAGE_ID_COLUMNS)
EVENT_ORDER = ("timestamp", "event_id")

# Partition column for event tables, with values such as 202512.
MONTH_COLUMN = "year_month"

# Operational tables.

CUSTOMERS = TableSpec(
    "customers",
    build_schema(
        customer_id=STRING, name=STRING, email=STRING, created_at=TimestampNTZType()
    ),
    key=("customer_id",),
    required=("customer_id",),
    max_lengths={"customer_id": 20},
    clock_column="created_at",
)

TRANSACTIONS = TableSpec(
    "transactions",
    build_schema(SCORED_PAYLOAD_SCHEMA, ingestion_timestamp=TIMESTAMP),
    key=("event_id",),
    required=(
        "event_id",
        "timestamp",
        "customer_id",
        "amount",
        "currency",
        "fraud_status",
    ),
    max_lengths={
        "event_id": 255,
        "customer_id": 255,
        "currency": 3,
        "from_account": 255,
        "to_account": 255,
        "transaction_type": 50,
        "device_id": 255,
        "ip_address": 45,
        "authentication_method": 50,
        "source_platform": 50,
        "fraud_status": 20,
    },
    clock_column="ingestion_timestamp",
)

# Transaction table variant used by some deployments: UUID ids, two-decimal amounts and fewer length limits.
UUID_TRANSACTIONS = TableSpec(
    "transactions",
    build_schema(
        CHANNEL_FEED_SCHEMA,
        amount=DecimalType(12, 2),
        fraud_status=STRING,
        fraud_detection_reason=STRING,
        source_platform=STRING,
        ingestion_timestamp=TIMESTAMP,
    ),
    key=("event_id",),
    required=("event_id", "timestamp", "amount", "currency"),
    max_lengths={"currency": 3, "source_platform": 50, "fraud_status": 20},
    uuid_columns=("event_id",),
    defaults={"is_international": False},
    clock_column="ingestion_timestamp",
    allows_omitted_fields=True,
)

TRANSACTION_DEFINITIONS = {"standard": TRANSACTIONS, "uuid": UUID_TRANSACTIONS}

# Star schema tables.

EXTRACT_SCHEMA = build_schema(TRANSACTIONS.schema, name=STRING, email=STRING)


def _build_star_table_spec(
    name: str, key: str, *attributes: str, **max_lengths: int
) -> TableSpec:
    return TableSpec(
        name,
        select_fields(EXTRACT_SCHEMA, key, *attributes),
        key=(key,),
        required=(key,),
        max_lengths=max_lengths,
    )


DIM_CUSTOMER = _build_star_table_spec("dim_customer", "customer_id", "name", "email")
DIM_TRANSACTION_TYPE = _build_star_table_spec(
    "dim_transaction_type",
    "transaction_type",
    "authentication_method",
    "is_international",
    "source_platform",
)
DIM_LOCATION = _build_star_table_spec(
    "dim_location", "location", "ip_address", "device_id"
)
DIM_FRAUD_STATUS = _build_star_table_spec(
    "dim_fraud_status", "fraud_status", "fraud_detection_reason"
)
DIMENSIONS = (DIM_CUSTOMER, DIM_TRANSACTION_TYPE, DIM_LOCATION, DIM_FRAUD_STATUS)

FACTS = _build_star_table_spec(
    "fact_txn_events",
    "event_id",
    "customer_id",
    "amount",
    "currency",
    "transaction_type",
    "location",
    "fraud_status",
    "timestamp",
    event_id=TRANSACTIONS.max_lengths["event_id"],
)

DIM_TIME = TableSpec(
    "dim_time",
    build_schema(
        full_date=DateType(),
        day_of_week=STRING,
        hour_of_day=ShortType(),
        month=STRING,
        year=IntegerType(),
    ),
    key=("full_date", "hour_of_day"),
    required=("full_date", "hour_of_day"),
)
