"""Reconcile the warehouse against the transaction table and explain missing records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerflow.functions.flags import activity_counts
from tellerflow.functions.money import sum_money
from tellerflow.functions.runs import is_stored_by, is_successful_run
from tellerflow.functions.times import utc_date
from tellerflow.operators.intervals import (
    windows_to_segments,
    join_to_segments,
    find_window_gaps,
    with_covering_aggregates,
)
from tellerflow.operators.keyed import union_all
from tellerflow.sources.scratch import materialize


def compute_control_totals(transactions: DataFrame, facts: DataFrame) -> DataFrame:
    """Compare both tables' counts and sums per day and currency, setting ``balanced`` where they match."""
    group_keys = (utc_date("timestamp").alias("event_date"), "currency")
    source_totals = transactions.groupBy(*group_keys).agg(
        F.count("*").alias("source_rows"), F.sum("amount").alias("source_amount")
    )
    warehouse_totals = facts.groupBy(*group_keys).agg(
        F.count("*").alias("warehouse_rows"),
        F.count_distinct("event_id").alias("warehouse_events"),
        F.sum("amount").alias("warehouse_amount"),
    )
    totals = (
        union_all([source_totals, warehouse_totals])
        .groupBy("event_date", "currency")
        .agg(
            F.zeroifnull(F.sum("source_rows")).alias("source_rows"),
            sum_money("source_amount").alias("source_amount"),
            F.zeroifnull(F.sum("warehouse_rows")).alias("warehouse_rows"),
            F.zeroifnull(F.sum("warehouse_events")).alias("warehouse_events"),
            sum_money("warehouse_amount").alias("warehouse_amount"),
        )
    )
    return totals.withColumn(
        "balanced",
        (F.col("source_rows") == F.col("warehouse_rows"))
        & (F.col("source_rows") == F.col("warehouse_events"))
        & (F.col("source_amount") == F.col("warehouse_amount")),
    )


def find_missed_transactions(
    transactions: DataFrame, runs: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return transactions missing from ``facts`` that no logged run could have loaded.

    ``cause`` is 'late' if a successful run covered the event time before the row was ingested,
    'run_failed' if only unsuccessful runs covered it, and 'no_run' otherwise.
    """
    last_success = F.max(F.when(is_successful_run(), F.col("started_at"))).alias(
        "last_success"
    )
    has_success = F.col("last_success").isNotNull()
    cause = (
        F.when(has_success, "late")
        .when(F.col("runs") > 0, "run_failed")
        .otherwise("no_run")
    )
    return (
        with_covering_aggregates(
            transactions, runs, F.count("*").alias("runs"), last_success
        )
        .filter(~(has_success & is_stored_by("last_success")))
        .join(facts.select("event_id").distinct(), "event_id", "left_anti")
        .withColumns({"covering_runs": F.zeroifnull("runs"), "cause": cause})
        .select(
            "event_id", "timestamp", "ingestion_timestamp", "covering_runs", "cause"
        )
    )


def find_coverage_gaps(runs: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the gaps between successful run windows, with transaction counts, for planning backfills."""
    gaps = materialize(find_window_gaps(runs.filter(is_successful_run())), "gaps")
    segments = materialize(windows_to_segments(gaps, transactions), "gap-pieces")
    counts_by_gap = (
        join_to_segments(transactions, segments)
        .groupBy("window_start")
        .agg(*activity_counts())
    )
    return (
        gaps.join(counts_by_gap, "window_start", "left")
        .fillna(0, ["txn_count", "suspicious_count"])
        .withColumnsRenamed({"window_start": "gap_start", "window_end": "gap_end"})
    )
