"""Incrementally load rows committed since the last run, regardless of their event or ingestion timestamps.

A row can be committed arbitrarily long after it is timestamped, so a timestamp watermark alone could miss rows.
Runs therefore track which committed parts of the table they have read.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerflow.functions.runs import is_late
from tellerflow.functions.times import (
    DAY,
    EPOCH,
    to_micros,
    parse_instant,
    window_index,
)
from tellerflow.plans.warehouse.star import (
    get_first_category_events,
    build_star_tables,
    to_facts,
)
from tellerflow.plans.warehouse.store import Warehouse
from tellerflow.schemas import FACTS
from tellerflow.sources.folders import Folder
from tellerflow.sources.journal import ENTRIES_PER_PAGE, CommitLog
from tellerflow.sources.scratch import materialize, materialize_summary
from tellerflow.sources.tables import Table

# Sentinel watermark for a part that has been read completely.
FULLY_LOADED = 2**63 - 1


class LoadCursor:
    """Track the load-time watermark of each table part seen so far, in microseconds since the epoch.

    Each run records only the parts it read, but the first entry of every commit log page is a full snapshot.
    """

    def __init__(self, folder: Folder) -> None:
        self._journal = CommitLog(folder / "parts")

    def read(self) -> dict[str, int]:
        latest_version = self._journal.newest()
        watermarks = {}
        for version in range(
            max(latest_version, 0) // ENTRIES_PER_PAGE * ENTRIES_PER_PAGE,
            latest_version + 1,
        ):
            watermarks |= self._journal.get(version)
        return watermarks

    def advance(
        self, watermarks: Mapping[str, int], updates: Mapping[str, int]
    ) -> None:
        version = self._journal.newest() + 1
        self._journal.put(
            version,
            updates if version % ENTRIES_PER_PAGE else {**watermarks, **updates},
        )


def load_new_arrivals(
    transactions: Table,
    warehouse: Warehouse,
    cursor: LoadCursor,
    until: str | datetime | None = None,
    customers: DataFrame | None = None,
) -> DataFrame:
    """Load committed rows that have not been loaded yet and have a load time before ``until``.

    Reads only new parts and the remainder of parts partially loaded by a run with ``until``, in a single scan.
    If ``customers`` is given, the dimensions are also updated. Returns the inserted facts, where ``is_late`` marks
    those an event-time load would have missed. The cursor advances last, so an interrupted run is safe to retry.
    """
    end = FULLY_LOADED if until is None else to_micros(parse_instant(until) - EPOCH)
    parts = transactions.parts()
    saved_watermarks = cursor.read()
    watermarks = {
        part: saved_watermarks[part] for part in parts if part in saved_watermarks
    }
    new_parts = [part for part in parts if part not in watermarks]
    resumed_parts = [part for part in watermarks if watermarks[part] < end]

    rows = transactions.read_parts(new_parts).filter(_loaded_between(None, end))
    if resumed_parts:
        start = min(watermarks[part] for part in resumed_parts)
        rows = rows.unionByName(
            transactions.read_parts(resumed_parts).filter(_loaded_between(start, end))
        )
    required_columns = FACTS.columns if customers is None else rows.columns
    arrivals = materialize(
        rows.select(*required_columns, is_late().alias("is_late")), "arrivals"
    )

    if customers is not None:
        daily_first_events = get_first_category_events(
            arrivals.withColumn("day", window_index("timestamp", DAY)), "day"
        )
        first_events = materialize_summary(daily_first_events, "debuts")
        warehouse.load_dimensions(
            build_star_tables(arrivals, customers, first_events), dated=first_events
        )
    new_facts = warehouse.facts.absent(to_facts(arrivals, "is_late"))
    warehouse.facts.append(new_facts)
    cursor.advance(watermarks, dict.fromkeys([*new_parts, *resumed_parts], end))
    return new_facts


def _loaded_between(start: int | None, end: int) -> Column:
    """Build a filter for load times in ``[start, end)``, comparing raw columns to allow predicate pushdown."""

    def is_in_range(column: Column) -> Column:
        after_start = (
            column.isNotNull()
            if start is None
            else column >= F.timestamp_micros(F.lit(start))
        )
        return (
            after_start
            if end == FULLY_LOADED
            else after_start & (column < F.timestamp_micros(F.lit(end)))
        )

    ingested_at = F.col("ingestion_timestamp")
    return is_in_range(ingested_at) | (
        ingested_at.isNull() & is_in_range(F.col("timestamp"))
    )
