"""Database-style insert constraints and column defaults, applied to whole batches.

A database would fail the batch on its first invalid row. These operators instead record the violation
in ``reason`` (null for valid rows), so that the rest of the batch can be stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType, TimestampType

from tellerflow.functions.times import load_timestamp, to_utc_ntz
from tellerflow.operators.keyed import lookup_join
from tellerflow.schemas import TableSpec

UNKNOWN_CUSTOMER = "unknown_customer"

_UUID_PATTERN = r"\A\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"


def _iter_rules(spec: TableSpec) -> Iterator[tuple[str, str, Column]]:
    """Yield (rule name, column name, violation condition) for each rule, in reporting order."""
    for name in spec.required:
        yield "null", name, F.col(name).isNull()
    for name, max_length in spec.max_lengths.items():
        yield "too_long", name, F.length(name) > max_length
    for name in spec.uuid_columns:
        yield "not_uuid", name, ~F.col(name).rlike(_UUID_PATTERN)
    for field in spec.schema:
        if isinstance(field.dataType, DecimalType):
            value = F.col(field.name)
            yield "out_of_range", field.name, value.isNotNull() & value.try_cast(
                field.dataType
            ).isNull()


def first_violation(spec: TableSpec) -> Column:
    """Return the first rule in ``spec`` that a row violates, such as 'null:amount', or null if none."""
    return F.coalesce(
        *(
            F.when(is_violated, f"{rule}:{name}")
            for rule, name, is_violated in _iter_rules(spec)
        )
    )


def _with_orphan_flag(df: DataFrame, customers: DataFrame) -> DataFrame:
    known_customers = customers.select("customer_id", F.lit(True).alias("_known"))
    is_orphan = F.col("customer_id").isNotNull() & F.col("_known").isNull()
    return lookup_join(df, known_customers, "customer_id").select(
        *df.columns, is_orphan.alias("_orphan")
    )


def reject_orphans(checked: DataFrame, customers: DataFrame) -> DataFrame:
    """Enforce the customer foreign key on rows that have no ``reason`` yet."""
    reason = F.coalesce("reason", F.when(F.col("_orphan"), UNKNOWN_CUSTOMER))
    return (
        _with_orphan_flag(checked, customers)
        .withColumn("reason", reason)
        .drop("_orphan")
    )


def all_violations(
    df: DataFrame, spec: TableSpec, customers: DataFrame, id_col: str
) -> DataFrame:
    """Return one row per constraint violation, with ``id_col``, ``column_name`` and ``rule``."""
    rules = [*_iter_rules(spec), (UNKNOWN_CUSTOMER, "customer_id", F.col("_orphan"))]
    violations = [
        F.when(
            is_violated,
            F.struct(F.lit(name).alias("column_name"), F.lit(rule).alias("rule")),
        )
        for rule, name, is_violated in rules
    ]
    return (
        _with_orphan_flag(df, customers)
        .filter(F.coalesce(*violations).isNotNull())
        .select(id_col, F.inline(F.array_compact(F.array(*violations))))
    )


def filter_accepted(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNull()).drop("reason")


def filter_rejected(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNotNull())


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema`` by name, filling missing columns with null."""
    existing_cols = set(df.columns)
    return df.select(
        *(
            (F.col(c.name) if c.name in existing_cols else F.lit(None))
            .cast(c.dataType)
            .alias(c.name)
            for c in schema
        )
    )


def fill_defaults(
    df: DataFrame, spec: TableSpec, clock: str | datetime | None = None
) -> DataFrame:
    """Fill omitted columns with the defaults in ``spec``. Explicit nulls are preserved.

    A column is omitted if it is missing from ``df`` or, in a decoded message, flagged in ``absent``.
    """
    defaults = {name: F.lit(value) for name, value in spec.defaults.items()}
    if spec.clock_column:
        has_timezone = isinstance(
            spec.schema[spec.clock_column].dataType, TimestampType
        )
        defaults[spec.clock_column] = (
            load_timestamp(clock) if has_timezone else to_utc_ntz(load_timestamp(clock))
        )
    filled_cols = {}
    for name, default in defaults.items():
        if name not in df.columns:
            filled_cols[name] = default
        elif "absent" in df.columns:
            filled_cols[name] = F.when(F.col("absent")[name], default).otherwise(
                F.col(name)
            )
    return df.withColumns(filled_cols)
