"""Strict parsing of JSON payloads.

``from_json`` alone is too permissive for a payment feed: it ignores content after the first value,
coerces numbers to strings, and can't distinguish a missing field from a null one. This module parses fields
as variants, which preserve their JSON type, and casts each one only if it has the expected type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    MapType,
    StringType,
    StructType,
    TimestampType,
    VariantType,
)

from tellerflow.schemas import build_schema

VARIANT_MAP_SCHEMA = MapType(StringType(), VariantType())

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
_SENTINEL_FIELD = "_seal"
# Matches a string literal, a bracket or brace, a comma, or a run of other characters.
_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[\[\]{},]|[^"\[\]{},]++'
# Matches an object member's name and colon.
_FIELD_NAME_PATTERN = r'\A(\s*+"(?:[^"\\]++|\\.)*+"\s*+:\s*+)'
_NUMBER_PATTERN = r"\A-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"
)


def variant_struct_schema(field_names: Sequence[str]) -> StructType:
    """Build a schema that reads only ``field_names`` and the sentinel. Cheaper than ``VARIANT_MAP_SCHEMA``."""
    return build_schema(**dict.fromkeys([*field_names, _SENTINEL_FIELD], VariantType()))


def parse_with_sentinel(payload: Column, schema: DataType) -> Column:
    """Parse UTF-8 bytes wrapped as ``{"pair": [payload, sentinel]}``. See ``is_valid_parse``."""
    text = F.try_validate_utf8(payload.cast("string"))
    sentinel = F.xxhash64(payload).cast("string")
    wrapped_json = F.concat(
        F.lit('{"pair":['),
        text,
        F.lit(f',{{"{_SENTINEL_FIELD}":'),
        sentinel,
        F.lit("}]}"),
    )
    return F.from_json(
        wrapped_json,
        build_schema(pair=ArrayType(schema), damaged=StringType()),
        _STRICT_JSON_OPTIONS,
    )


def parse_trusted_json(payload: Column, schema: DataType) -> Column:
    """Parse bytes that are known to be exactly one JSON object."""
    return F.from_json(payload.cast("string"), schema)


def is_valid_parse(parsed: Column, payload: Column) -> Column:
    """Check that the payload was exactly one JSON object or null.

    Only then is the sentinel parsed as the second element with no corrupt record reported. The sentinel
    is a hash of the payload, so trailing content in the payload can't spoof it.
    """
    sentinel = F.try_variant_get(
        F.get(parsed["pair"], 1)[_SENTINEL_FIELD], "$", "bigint"
    )
    return parsed["damaged"].isNull() & sentinel.eqNullSafe(F.xxhash64(payload))


def is_well_formed(payload: Column) -> Column:
    """Apply ``is_valid_parse`` as a syntax-only check, without converting any values."""
    return F.exists(
        F.array(parse_with_sentinel(payload, variant_struct_schema([]))),
        lambda parsed: is_valid_parse(parsed, payload),
    )


def unwrap_payload(parsed: Column) -> Column:
    """Extract the object from a valid parse result, or null if the payload was JSON null."""
    return F.get(parsed["pair"], 0)


def is_set(value: Column) -> Column:
    """Check that a field is present and not JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def variant_kind(value: Column) -> Column:
    """Return a variant's Spark type name, without the nested types of an object or array."""
    return F.substring_index(F.schema_of_variant(value), "<", 1)


def json_type(kind: Column) -> Column:
    """Map a ``variant_kind`` to 'string', 'boolean', 'object', 'array', 'null' or 'number'."""
    matches_json_name = kind.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY")
    return (
        F.when(matches_json_name, F.lower(kind))
        .when(kind == "VOID", "null")
        .otherwise("number")
    )


def cast_variant(value: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type``. Return null if it is missing, null, out of range or of the wrong JSON type."""
    if isinstance(data_type, StringType):
        # Any JSON value casts to string, but only a JSON string casts to binary.
        return value.try_cast("binary").cast("string")
    text = value.cast("string")
    if isinstance(data_type, DecimalType):
        # Rescaling a number such as 1e-999999999 would stall the task, so it is zeroed first.
        is_negligible = F.abs(text.try_cast("double")) < 1e-30
        return F.when(
            text.rlike(_NUMBER_PATTERN),
            F.when(is_negligible, "0").otherwise(text).try_cast(data_type),
        )
    if isinstance(data_type, TimestampType):
        return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, BooleanType):
        return F.when(F.schema_of_variant(value) == "BOOLEAN", value.cast(data_type))
    raise TypeError(f"{data_type.simpleString()} has no wire type")


def to_json_object(fields: dict[str, Column]) -> Column:
    """Serialize ``fields`` as a JSON object, keeping nulls because the loader requires every key."""
    record = F.struct(*(value.alias(name) for name, value in fields.items()))
    return F.to_json(record, {"ignoreNullFields": "false"})


def split_json_members(payload: Column) -> Column:
    """Split a well-formed JSON object into the raw text of its top-level ``"name": value`` members."""

    def build_state(depth: Column, offset: Column, boundaries: Column) -> Column:
        return F.struct(
            depth.alias("depth"), offset.alias("length"), boundaries.alias("cuts")
        )

    def consume_token(state: Column, token: Column) -> Column:
        depth = state["depth"] + F.when(token.isin("{", "["), 1).when(
            token.isin("}", "]"), -1
        ).otherwise(0)
        offset = state["length"] + F.octet_length(token)
        is_boundary = (token.isin("{", ",") & (depth == 1)) | (
            (token == "}") & (depth == 0)
        )
        return build_state(
            depth,
            offset,
            F.when(is_boundary, F.concat(state["cuts"], F.array(offset))).otherwise(
                state["cuts"]
            ),
        )

    def split_at_boundaries(state: Column) -> Column:
        boundaries = state["cuts"]
        return F.transform(
            boundaries,
            lambda offset, i: F.substr(
                payload, offset + 1, F.get(boundaries, i + 1) - offset - 1
            ).cast("string"),
        )

    tokens = F.regexp_extract_all(payload.cast("string"), F.lit(_TOKEN_PATTERN), 0)
    parts = F.aggregate(
        tokens,
        build_state(F.lit(0), F.lit(0), F.array().cast("array<int>")),
        consume_token,
        split_at_boundaries,
    )
    return F.filter(parts, lambda part: part.contains(":"))


def normalize_for_variant(payload: Column, decimal_fields: Sequence[str]) -> Column:
    """Rewrite a well-formed JSON object so that it parses as variants without errors or precision loss.

    Variants reject nested objects with duplicate keys, so nested values are emptied; only their type matters.
    Variants also round numbers with an exponent or very many digits, so numbers in ``decimal_fields`` are quoted.
    """

    def normalize_member(member: Column) -> Column:
        quoted = F.when(
            _member_name(member).isin(*decimal_fields),
            F.regexp_replace(member, _FIELD_NAME_PATTERN + r"(-?\d\S*)", '$1"$2"'),
        )
        with_empty_object = F.regexp_replace(
            quoted.otherwise(member), _FIELD_NAME_PATTERN + r"\{(?s:.*)", "$1{}"
        )
        return F.regexp_replace(
            with_empty_object, _FIELD_NAME_PATTERN + r"\[(?s:.*)", "$1[]"
        )

    return _join_json_members(
        F.transform(split_json_members(payload), normalize_member)
    ).cast("binary")


def drop_json_fields(payload: Column, field_names: Sequence[str]) -> Column:
    """Drop the given top-level fields from a well-formed JSON object without re-encoding the other values."""
    return _join_json_members(
        F.filter(
            split_json_members(payload),
            lambda member: ~_member_name(member).isin(*field_names),
        )
    )


def _member_name(member: Column) -> Column:
    return F.get(F.json_object_keys(F.concat(F.lit("{"), member, F.lit("}"))), 0)


def _join_json_members(members: Column) -> Column:
    return F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))


def append_json_fields(text: Column, fields: dict[str, Column]) -> Column:
    """Append ``fields`` to the non-empty JSON object ``text`` without re-encoding its existing content."""
    suffix_length = F.octet_length(F.substring_index(text, "}", -1)) + 1
    prefix = F.substr(
        text.cast("binary"), F.lit(1), F.octet_length(text) - suffix_length
    ).cast("string")
    return F.concat(prefix, F.lit(","), F.substr(to_json_object(fields), F.lit(2)))
