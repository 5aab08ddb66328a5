"""Validate signups and register new customers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tellerflow.operators.constraints import (
    filter_accepted,
    fill_defaults,
    first_violation,
    filter_rejected,
)
from tellerflow.operators.keyed import first_per_key
from tellerflow.schemas import CUSTOMERS
from tellerflow.sources.folders import Folder
from tellerflow.sources.tables import Table


def validate_signups(signups: DataFrame) -> DataFrame:
    """Add a ``reason`` column with each signup's first constraint violation, or null if it is valid."""
    return signups.withColumn("reason", first_violation(CUSTOMERS))


def register_customers(
    signups: DataFrame,
    customers: Table,
    quarantine: Folder,
    batch_id: str,
    clock: str | datetime | None = None,
) -> int:
    """Insert each new customer's first valid signup and return the count. Existing rows are unchanged."""
    validated_df = validate_signups(signups)
    quarantine.publish_once(batch_id, filter_rejected(validated_df))
    deduplicated_df = first_per_key(
        filter_accepted(validated_df), ["customer_id"], ["signup_seq"]
    )
    return customers.insert_absent(fill_defaults(deduplicated_df, CUSTOMERS, clock))
