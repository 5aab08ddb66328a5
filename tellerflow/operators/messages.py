"""Encode and decode keyed JSON messages in batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    StructField,
    StructType,
    TimestampType,
)

from tellerflow.functions import wire
from tellerflow.functions.times import format_iso_timestamp

OK = "ok"
NULL_PAYLOAD = "null_payload"
MALFORMED = "malformed"
BAD_TYPE = "bad_type"
MISSING_KEY = "missing_key"


def with_columns_no_pushdown(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add expensive columns through a generator expression to block predicate pushdown.

    With a plain projection, Spark would inline each expression into every predicate that uses it.
    """
    packed_df = df.withColumn(
        "_packed", F.struct(*(value.alias(name) for name, value in columns.items()))
    )
    return packed_df.select(*df.columns, F.inline(F.array("_packed")))


def parse(
    messages: DataFrame, schema: DataType, exact_numbers: Sequence[str] = ()
) -> DataFrame:
    """Parse each JSON payload into ``body``, or record the failure reason in ``unreadable``.

    Most payloads are parsed once. If parsing fails or loses precision in an ``exact_numbers`` field,
    the syntax is validated separately, and well-formed payloads are normalized and parsed again.
    """
    payload = F.col("payload")
    parsed = F.col("_parsed")
    is_valid = wire.is_valid_parse(parsed, payload)
    initial_body = wire.unwrap_payload(parsed)
    needs_reparse = reduce(
        or_,
        (wire.variant_kind(initial_body[name]) == "DOUBLE" for name in exact_numbers),
        ~is_valid,
    )
    fallback_body = F.when(
        wire.is_well_formed(payload),
        wire.parse_trusted_json(
            wire.normalize_for_variant(payload, exact_numbers), schema
        ),
    )
    parsed_df = with_columns_no_pushdown(
        with_columns_no_pushdown(
            messages, {"_parsed": wire.parse_with_sentinel(payload, schema)}
        ),
        {"body": F.when(needs_reparse, fallback_body).otherwise(initial_body)},
    )
    failure_reason = F.when(payload.isNull() | is_valid, NULL_PAYLOAD).otherwise(
        MALFORMED
    )
    return parsed_df.withColumn(
        "unreadable", F.when(F.col("body").isNull(), failure_reason)
    ).drop("_parsed")


def decode(messages: DataFrame, schema: StructType) -> DataFrame:
    """Decode each payload into the typed columns of ``schema``, keeping every valid field.

    ``decode_state`` is the first of 'null_payload', 'malformed', 'bad_type' and 'ok' that applies.
    Missing, null and mistyped fields become null; the ``absent`` struct flags the missing ones.
    Invalid payloads never fail the job.
    """
    field_names = schema.fieldNames()
    raw_fields = {name: F.col("body")[name] for name in field_names}
    decimal_fields = [
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    ]
    typed_df = with_columns_no_pushdown(
        parse(messages, wire.variant_struct_schema(field_names), decimal_fields),
        {
            field.name: wire.cast_variant(raw_fields[field.name], field.dataType)
            for field in schema
        },
    )
    has_type_mismatch = reduce(
        or_,
        (F.col(name).isNull() & wire.is_set(raw_fields[name]) for name in field_names),
    )
    return typed_df.withColumns(
        {
            "decode_state": F.coalesce(
                "unreadable", F.when(has_type_mismatch, BAD_TYPE).otherwise(OK)
            ),
            "absent": F.struct(
                *(raw_fields[name].isNull().alias(name) for name in field_names)
            ),
        }
    ).drop("body", "unreadable")


def decode_failure_reason() -> Column:
    """Return ``decode_state``, or null if it is 'ok'."""
    return F.nullif("decode_state", F.lit(OK))


def missing_key_reason(schema: StructType) -> Column:
    """Return 'missing_key' if a decoded message omits a field of ``schema``, otherwise null."""
    return F.when(
        reduce(or_, (F.col("absent")[name] for name in schema.fieldNames())),
        MISSING_KEY,
    )


def encode(records: DataFrame, key: str) -> DataFrame:
    """Serialize each record to ``msg_key`` (the ``key`` column) and ``payload`` (all columns as JSON).

    Timestamps become UTC strings with second precision. JSON has no NaN or infinity, so those become null.
    """

    def to_json_value(field: StructField) -> Column:
        value = F.col(field.name)
        if isinstance(field.dataType, TimestampType):
            return format_iso_timestamp(value)
        if isinstance(field.dataType, DoubleType):
            return F.when(F.abs(value) < float("inf"), value)
        return value

    payload = wire.to_json_object(
        {field.name: to_json_value(field) for field in records.schema}
    )
    return records.select(
        F.col(key).cast("binary").alias("msg_key"),
        payload.cast("binary").alias("payload"),
    )
