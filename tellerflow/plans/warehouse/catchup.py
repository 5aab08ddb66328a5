"""Bulk loads equivalent to many incremental runs: full backfills and run log replays."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerflow.functions.runs import is_stored_by, is_successful_run
from tellerflow.functions.times import RUN_WIDTH, floor_div, window_end, window_start
from tellerflow.operators.intervals import (
    SEGMENT_KEYS,
    windows_to_segments,
    join_to_segments,
)
from tellerflow.operators.keyed import first_per_key, union_all
from tellerflow.plans.warehouse.star import StarTables, build_star_tables, to_facts
from tellerflow.plans.warehouse.store import Warehouse
from tellerflow.schemas import (
    DIM_CUSTOMER,
    DIM_FRAUD_STATUS,
    DIM_LOCATION,
    DIM_TRANSACTION_TYPE,
    DIMENSIONS,
    FACTS,
)
from tellerflow.session import run_concurrently
from tellerflow.sources.scratch import materialize
from tellerflow.sources.tables import Table

RUNS_PER_BLOCK = 64

_RUN_ORDER = ("started_at", "run_id")
_GROWTH_METRIC_TABLES = {
    "fact_rows": FACTS.name,
    "new_customers": DIM_CUSTOMER.name,
    "new_types": DIM_TRANSACTION_TYPE.name,
    "new_locations": DIM_LOCATION.name,
    "new_statuses": DIM_FRAUD_STATUS.name,
}


def backfill(
    transactions: DataFrame,
    customers: DataFrame,
    warehouse: Warehouse,
    window_size: timedelta = RUN_WIDTH,
) -> DataFrame:
    """Load the full history and return the row counts each ``window_size`` run would add, starting from empty.

    Each dimension row comes from its key's earliest event, which falls in the first window containing
    that key. A single load therefore produces the same warehouse as thousands of consecutive runs.
    """
    tables = build_star_tables(transactions, customers)
    dimensions = [spec.name for spec in DIMENSIONS]
    tables.update(
        zip(
            dimensions,
            run_concurrently(
                warehouse.spark,
                lambda name: materialize(tables[name], name),
                dimensions,
            ),
        )
    )
    warehouse.create()
    warehouse.load(tables)
    return count_new_rows_by_window(tables, window_size)


def count_new_rows_by_window(tables: StarTables, window_size: timedelta) -> DataFrame:
    """Count the facts and first-seen dimension rows in each time window."""
    rows = union_all(
        df.select("timestamp", F.lit(name).alias("table"))
        for name, df in tables.items()
    )
    window_bounds = window_start("timestamp", window_size).alias(
        "window_start"
    ), window_end("timestamp", window_size).alias("window_end")
    counts = (
        F.count_if(F.col("table") == table).alias(name)
        for name, table in _GROWTH_METRIC_TABLES.items()
    )
    return rows.groupBy(*window_bounds).agg(*counts)


def apply_runs(runs: DataFrame, transactions: DataFrame, facts: Table) -> DataFrame:
    """Replay a log's successful runs in one pass and return extracted and inserted row counts per run.

    Runs covering the same time segment are ordered by start time, and each sees every row visible to
    the previous run. Within each of the few segments containing it, a transaction is therefore matched
    only to the first eligible run. The earliest of those runs inserts it, and extracted counts for
    later runs are running totals.
    """
    successful_runs = runs.filter(is_successful_run())
    segment_window = Window.partitionBy(*SEGMENT_KEYS).orderBy(*_RUN_ORDER)
    order_columns = {
        "turn": F.row_number().over(segment_window),
        "previous_start": F.lag("started_at").over(segment_window),
    }
    run_segments = windows_to_segments(successful_runs, transactions).select(
        *SEGMENT_KEYS, *_RUN_ORDER
    )
    ranked_runs = materialize(run_segments.withColumns(order_columns), "turns")
    matched_facts = materialize(
        to_facts(
            _match_first_eligible_run(transactions, ranked_runs),
            *SEGMENT_KEYS,
            *_RUN_ORDER,
        ),
        "sightings",
    )

    new_facts = materialize(
        first_per_key(
            facts.absent(matched_facts.drop(*SEGMENT_KEYS)), FACTS.key, _RUN_ORDER
        ),
        "new-facts",
    )
    facts.append(new_facts)

    first_seen_counts = ranked_runs.join(
        matched_facts.groupBy(*SEGMENT_KEYS, "run_id").count(),
        [*SEGMENT_KEYS, "run_id"],
        "left",
    )
    extracted = first_seen_counts.select(
        "run_id", F.sum("count").over(segment_window).alias("extracted")
    )
    added = new_facts.select("run_id", F.lit(True).alias("added"))
    return (
        union_all([successful_runs.select("run_id"), extracted, added])
        .groupBy("run_id")
        .agg(
            F.zeroifnull(F.sum("extracted")).alias("extracted_rows"),
            F.count("added").alias("added_facts"),
        )
    )


def _match_first_eligible_run(
    transactions: DataFrame, ranked_runs: DataFrame
) -> DataFrame:
    """Match each transaction to the first run per segment that started with the transaction already stored.

    Joining to a block of runs first, then to a run within it, limits fan-out for windows retried thousands of times.
    """
    is_first_eligible = is_stored_by("started_at") & (
        F.col("previous_start").isNull() | ~is_stored_by("previous_start")
    )
    ranked_runs = ranked_runs.withColumn(
        "block", floor_div(F.col("turn"), RUNS_PER_BLOCK)
    )
    blocks = ranked_runs.groupBy(*SEGMENT_KEYS, "block").agg(
        F.min_by("previous_start", "turn").alias("previous_start"),
        F.max("started_at").alias("started_at"),
    )
    block_matches = (
        join_to_segments(transactions, blocks)
        .filter(is_first_eligible)
        .drop("previous_start", "started_at")
    )
    return block_matches.join(ranked_runs, [*SEGMENT_KEYS, "block"]).filter(
        is_first_eligible
    )
