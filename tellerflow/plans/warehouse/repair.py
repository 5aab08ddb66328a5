"""Repair jobs for existing warehouse rows. Each rewrites only the affected partitions or tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerflow.operators.constraints import filter_accepted
from tellerflow.operators.keyed import last_per_key
from tellerflow.plans.ingest.customers import validate_signups
from tellerflow.plans.warehouse.star import to_facts
from tellerflow.schemas import FACTS
from tellerflow.sources.scratch import Snapshot, materialize
from tellerflow.sources.tables import MonthlyTable, ParquetTable

# Older loads stored missing values in these columns as empty strings.
_EMPTY_AS_NULL_COLUMNS = ("transaction_type", "location")


def compact_facts(fact_table: MonthlyTable) -> DataFrame:
    """Remove exact duplicate facts and return the distinct rows with ``copies`` and ``conflicting`` columns.

    Conflicting versions of an event are all kept, since resolving them requires the source data.
    """
    fact_table.finish_rewrite()
    distinct_snapshot = Snapshot(
        fact_table.read().groupBy(FACTS.columns).agg(F.count("*").alias("copies")),
        "distinct-facts",
        F.collect_set(F.when(F.col("copies") > 1, fact_table.month_of())).alias(
            "months"
        ),
    )
    fact_table.replace_months(
        distinct_snapshot.totals["months"], distinct_snapshot.rows
    )
    version_counts_df = distinct_snapshot.rows.groupBy("event_id").count()
    conflicts_df = materialize(
        version_counts_df.filter(F.col("count") > 1), "conflicts"
    )
    return distinct_snapshot.rows.join(conflicts_df, "event_id", "left").select(
        *FACTS.columns, "copies", F.col("count").isNotNull().alias("conflicting")
    )


def resync_facts(transactions: DataFrame, fact_table: MonthlyTable) -> DataFrame:
    """Reconcile the fact table to exactly one matching fact per transaction. Return one row per changed event.

    ``action`` is 'insert', 'delete', 'update' or 'deduplicate', and ``rows_before`` is the event's
    previous row count. Unchanged month partitions are not rewritten.
    """
    fact_table.finish_rewrite()
    expected_df = to_facts(transactions)
    source_df = expected_df.select(
        "event_id", "amount", "timestamp", _fact_values_struct().alias("content")
    )
    existing_df = (
        fact_table.read()
        .groupBy("event_id")
        .agg(
            F.count("*").alias("rows_before"),
            F.min(_fact_values_struct()).alias("least"),
            F.max(_fact_values_struct()).alias("greatest"),
            F.collect_set(fact_table.month_of()).alias("old_months"),
        )
    )
    action = (
        F.when(F.col("rows_before").isNull(), "insert")
        .when(F.col("content").isNull(), "delete")
        .when(
            (F.col("least") != F.col("content"))
            | (F.col("greatest") != F.col("content")),
            "update",
        )
        .when(F.col("rows_before") > 1, "deduplicate")
    )
    months = F.array_compact(
        F.array_append(F.coalesce("old_months", F.array()), fact_table.month_of())
    )
    diff_df = source_df.join(existing_df, "event_id", "full").select(
        "event_id",
        action.alias("action"),
        F.zeroifnull("rows_before").alias("rows_before"),
        "amount",
        "timestamp",
        months.alias("months"),
    )
    changes_df = materialize(
        diff_df.filter(F.col("action").isNotNull()), "fact-changes"
    )
    changed_months = (
        changes_df.select(F.explode("months").alias("month"))
        .agg(F.collect_set("month"))
        .first()[0]
    )
    fact_table.replace_months(changed_months, expected_df)
    return changes_df.drop("months")


def _fact_values_struct() -> Column:
    values = (
        (
            F.coalesce(name, F.lit("")).alias(name)
            if name in _EMPTY_AS_NULL_COLUMNS
            else F.col(name)
        )
        for name in FACTS.columns
        if name not in FACTS.key
    )
    return F.struct(*values)


def upsert_customers(signups: DataFrame, dimension: ParquetTable) -> DataFrame:
    """Upsert each customer's latest name and email, including nulls, into the customer dimension.

    Return the dimension with each row's ``action``: 'inserted', 'updated' or 'unchanged'.
    """
    dimension.finish_rewrite()
    contact = F.struct("name", "email")
    latest_df = last_per_key(
        filter_accepted(validate_signups(signups)), ["customer_id"], ["signup_seq"]
    )
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(old != new, "updated")
        .otherwise("unchanged")
    )
    merged_snapshot = Snapshot(
        dimension.read()
        .select("customer_id", contact.alias("old"))
        .join(
            latest_df.select("customer_id", contact.alias("new")), "customer_id", "full"
        )
        .select(
            "customer_id", F.coalesce(new, old).alias("contact"), action.alias("action")
        )
        .select("customer_id", "contact.*", "action"),
        "customers",
        F.count(F.when(F.col("action") != "unchanged", True)).alias("changes"),
    )
    if merged_snapshot.totals["changes"]:
        dimension.replace(merged_snapshot.rows)
    return merged_snapshot.rows
