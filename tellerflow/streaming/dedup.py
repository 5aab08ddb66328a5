"""Event deduplication for a stream of buffered records, with no limit on redelivery delay."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tellerflow.functions.flags import activity_counts, rollup_activity_counts
from tellerflow.functions.money import sum_money, to_money
from tellerflow.functions.times import RUN_WIDTH, window_start
from tellerflow.schemas import (
    BUFFERED_RECORD_SCHEMA,
    TIMESTAMP,
    LONG,
    MONEY_TOTAL,
    STRING,
    build_schema,
)
from tellerflow.sources.batching import AVAILABLE_NOW, Batching
from tellerflow.sources.folders import Folder
from tellerflow.streaming.results import ResultTable
from tellerflow.streaming.runner import BatchHandler, publish_batch, start_foreach_batch

WINDOW_TOTALS_SCHEMA = build_schema(
    window_start=TIMESTAMP,
    currency=STRING,
    txn_count=LONG,
    suspicious_count=LONG,
    total_amount=MONEY_TOTAL,
)


def start_deduplication(
    records: DataFrame, handler: BatchHandler, folder: Folder, batching: Batching
) -> StreamingQuery:
    """Call ``handler`` with the first record, by ``arrival_seq``, of each event not seen in an earlier batch.

    ``dropDuplicates`` would keep an arbitrary record within a batch, and would shuffle all duplicates of a
    hot key to one task. Instead, the state is an aggregate holding only each ID's first batch time and
    ``arrival_seq``. It emits a marker row (``is_ticket``) for each new ID, and only the matching record is kept.

    Batches must be in arrival order: no record may predate one from an earlier batch. A folder stream without
    ``max_files`` reads all available files at once, so it meets this requirement regardless of file layout.
    """
    keyed_df = records.filter(F.col("event_id").isNotNull())
    # In a streaming query, current_timestamp() is the batch timestamp, which is stable across retries.
    first_seen_df = (
        keyed_df.withColumn("batch_time", F.current_timestamp())
        .groupBy("event_id")
        .agg(
            F.min("batch_time").alias("first_batch_time"),
            F.min("arrival_seq").alias("arrival_seq"),
        )
    )
    markers_df = first_seen_df.filter(
        F.col("first_batch_time") == F.current_timestamp()
    ).select("event_id", "arrival_seq", F.lit(True).alias("is_ticket"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        marker_first_window = Window.partitionBy("arrival_seq", "event_id").orderBy(
            F.desc("is_ticket")
        )
        marked_df = batch_df.withColumn(
            "has_ticket", F.lag("is_ticket").over(marker_first_window)
        )
        handler(marked_df.filter("has_ticket").select(records.columns), batch_id)

    return start_foreach_batch(
        keyed_df.unionByName(markers_df, allowMissingColumns=True),
        process_batch,
        folder,
        batching,
    )


@dataclass(frozen=True)
class Deduplicator:
    """Appends the first occurrence of each event, unchanged, to a folder."""

    folder: Folder

    def start(
        self, records: DataFrame, batching: Batching = AVAILABLE_NOW
    ) -> StreamingQuery:
        def publish_events(deduplicated_df: DataFrame, batch_id: int) -> None:
            publish_batch(self.folder / "events", deduplicated_df, batch_id)

        return start_deduplication(records, publish_events, self.folder, batching)

    def read(self) -> DataFrame:
        return (self.folder / "events").read_if_present(BUFFERED_RECORD_SCHEMA)


@dataclass(frozen=True)
class WindowTotals:
    """Maintains running totals per event-time window and currency, using the first valid record of each event."""

    folder: Folder
    width: timedelta = RUN_WIDTH

    def start(
        self, records: DataFrame, batching: Batching = AVAILABLE_NOW
    ) -> StreamingQuery:
        valid_df = records.select(
            "arrival_seq",
            "event_id",
            window_start("timestamp", self.width).alias("window_start"),
            "currency",
            to_money("amount").alias("amount"),
            "fraud_status",
        ).dropna(subset=["window_start", "currency", "amount"])

        def write_totals(deduplicated_df: DataFrame, batch_id: int) -> None:
            aggregations = (
                *activity_counts(),
                sum_money("amount").alias("total_amount"),
            )
            self._table.write(
                deduplicated_df.groupBy("window_start", "currency").agg(*aggregations),
                batch_id,
            )

        return start_deduplication(valid_df, write_totals, self.folder, batching)

    def read(self) -> DataFrame:
        return self._table.read()

    @property
    def _table(self) -> ResultTable:
        return ResultTable(self.folder / "totals", WINDOW_TOTALS_SCHEMA, _merge_totals)


def _merge_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("window_start", "currency").agg(
        *rollup_activity_counts(), sum_money("total_amount").alias("total_amount")
    )
