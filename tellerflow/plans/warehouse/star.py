"""Transform transactions into star schema tables. This module performs no I/O."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerflow.functions.times import MILLISECOND, window_start
from tellerflow.operators.keyed import first_per_key, lookup_join
from tellerflow.schemas import (
    DIM_CUSTOMER,
    DIM_FRAUD_STATUS,
    DIM_TRANSACTION_TYPE,
    DIMENSIONS,
    EVENT_ORDER,
    FACTS,
    TableSpec,
)

StarTables = dict[str, DataFrame]

# Dimensions keyed by category codes, whose cardinality stays low as event volume grows.
CATEGORY_DIMENSIONS = (DIM_TRANSACTION_TYPE, DIM_FRAUD_STATUS)


def with_contact(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Add each customer's current ``name`` and ``email`` (null if unmatched), preserving the row count."""
    contacts_df = customers.select(DIM_CUSTOMER.columns)
    return lookup_join(rows, contacts_df, "customer_id").select(
        *rows.columns, "name", "email"
    )


def get_first_events(events: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the attributes and ``timestamp`` of the earliest event per non-null key, chosen deterministically."""
    (key,) = spec.key
    keyed_df = events.filter(F.col(key).isNotNull()).select(*spec.columns, *EVENT_ORDER)
    return first_per_key(keyed_df, spec.key, EVENT_ORDER).select(
        *spec.columns, "timestamp"
    )


def build_dimension(events: DataFrame, spec: TableSpec) -> DataFrame:
    """Build a dimension from the attributes of each key's earliest event."""
    return get_first_events(events, spec).drop("timestamp")


def get_first_category_events(events: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the earliest event per transaction type, fraud status and ``extra_keys``, including null keys.

    This small result contains the first event of every type and status, so one scan serves both dimensions.
    """
    keys = [name for spec in CATEGORY_DIMENSIONS for name in spec.key]
    columns = [name for spec in CATEGORY_DIMENSIONS for name in spec.columns]
    return first_per_key(
        events.select(*columns, *extra_keys, *EVENT_ORDER),
        [*extra_keys, *keys],
        EVENT_ORDER,
    )


def _select_dimension_source(
    spec: TableSpec, events: DataFrame, category_events: DataFrame | None
) -> DataFrame:
    return (
        category_events
        if category_events is not None and spec in CATEGORY_DIMENSIONS
        else events
    )


def get_customers_first_seen(
    transactions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return each transacting customer with their first ``timestamp``. Aggregating before the join avoids skew."""
    keyed_df = transactions.filter(F.col("customer_id").isNotNull())
    return with_contact(
        keyed_df.groupBy("customer_id").agg(F.min("timestamp").alias("timestamp")),
        customers,
    )


def build_customer_dimension(
    transactions: DataFrame, customers: DataFrame
) -> DataFrame:
    return get_customers_first_seen(transactions, customers).drop("timestamp")


def split_extract(
    extract: DataFrame, category_events: DataFrame | None = None
) -> StarTables:
    """Split an enriched extract into the four dimensions and the fact table, keyed by table name.

    The type and status dimensions use ``category_events`` if provided, which must be the materialized
    result of ``get_first_category_events`` for the same events.
    """
    dimensions = {
        spec.name: build_dimension(
            _select_dimension_source(spec, extract, category_events), spec
        )
        for spec in DIMENSIONS
    }
    return {**dimensions, FACTS.name: extract.select(FACTS.columns)}


def build_star_tables(
    transactions: DataFrame,
    customers: DataFrame,
    category_events: DataFrame | None = None,
) -> StarTables:
    """Build the same tables as ``split_extract`` without first joining every transaction to its customer.

    Dimension rows also include the ``timestamp`` of their first event, which the target tables ignore.
    """
    other_specs = [spec for spec in DIMENSIONS if spec is not DIM_CUSTOMER]
    return {
        DIM_CUSTOMER.name: get_customers_first_seen(transactions, customers),
        **{
            spec.name: get_first_events(
                _select_dimension_source(spec, transactions, category_events), spec
            )
            for spec in other_specs
        },
        FACTS.name: transactions.select(FACTS.columns),
    }


def to_facts(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the fact columns and ``extra_cols``, truncating timestamps to the warehouse's millisecond precision."""
    return events.select(*FACTS.columns, *extra_cols).withColumn(
        "timestamp", window_start("timestamp", MILLISECOND)
    )
