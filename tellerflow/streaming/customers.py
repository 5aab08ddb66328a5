"""Streaming views of each customer's activity, over transactions that may arrive out of order.

All three use partial (map-side) aggregation, so a high-volume customer
doesn't cause task skew.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tellerflow.functions.flags import (
    activity_counts,
    is_suspicious,
    rollup_activity_counts,
)
from tellerflow.functions.money import sum_money
from tellerflow.functions.times import MINUTE, to_micros, window_index
from tellerflow.schemas import TIMESTAMP, LONG, MONEY_TOTAL, STRING, build_schema
from tellerflow.sources.batching import AVAILABLE_NOW, Batching
from tellerflow.sources.folders import Folder
from tellerflow.streaming.results import ResultTable, merge_latest_per_key
from tellerflow.streaming.runner import start_foreach_batch

VELOCITY_ALERT_SCHEMA = build_schema(
    customer_id=STRING,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    txn_count=LONG,
    international_count=LONG,
)
SESSION_SCHEMA = build_schema(
    customer_id=STRING,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    txn_count=LONG,
    suspicious_count=LONG,
)
CUSTOMER_STATE_SCHEMA = build_schema(
    customer_id=STRING,
    currency=STRING,
    txn_count=LONG,
    total_amount=MONEY_TOTAL,
    suspicious_count=LONG,
    last_event_id=STRING,
    last_timestamp=TIMESTAMP,
    last_location=STRING,
)


@dataclass(frozen=True)
class VelocityAlerts:
    """Detects sliding windows in which a customer made at least ``threshold`` transactions."""

    folder: Folder
    threshold: int = 5
    length: timedelta = 10 * MINUTE
    slide: timedelta = 5 * MINUTE

    def start(
        self, transactions: DataFrame, batching: Batching = AVAILABLE_NOW
    ) -> StreamingQuery:
        window = F.window(
            "timestamp",
            f"{to_micros(self.length)} microseconds",
            f"{to_micros(self.slide)} microseconds",
        )
        counts_df = transactions.groupBy("customer_id", window).agg(
            F.count("*").alias("txn_count"),
            F.count_if("is_international").alias("international_count"),
        )
        alerts_df = counts_df.filter(F.col("txn_count") >= self.threshold).withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
        return start_foreach_batch(
            alerts_df.drop("window"), self._table.write, self.folder, batching
        )

    def read(self) -> DataFrame:
        return self._table.read()

    @property
    def _table(self) -> ResultTable:
        return ResultTable(
            self.folder / "alerts",
            VELOCITY_ALERT_SCHEMA,
            merge_latest_per_key(["customer_id", "window_start"]),
        )


@dataclass(frozen=True)
class CustomerState:
    """Maintains running totals and the latest transaction per customer and currency, for lookup by a scorer."""

    folder: Folder

    def start(
        self, transactions: DataFrame, batching: Batching = AVAILABLE_NOW
    ) -> StreamingQuery:
        latest_txn = F.max(
            F.struct(
                *(
                    F.col(name).alias(f"last_{name}")
                    for name in ("timestamp", "event_id", "location")
                )
            )
        )
        state_df = transactions.groupBy("customer_id", "currency").agg(
            *activity_counts(),
            sum_money("amount").alias("total_amount"),
            latest_txn.alias("latest"),
        )
        return start_foreach_batch(
            state_df.select("*", "latest.*").drop("latest"),
            self._table.write,
            self.folder,
            batching,
        )

    def read(self) -> DataFrame:
        return self._table.read()

    @property
    def _table(self) -> ResultTable:
        return ResultTable(
            self.folder / "state",
            CUSTOMER_STATE_SCHEMA,
            merge_latest_per_key(["customer_id", "currency"]),
        )


@dataclass(frozen=True)
class Sessionizer:
    """Groups each customer's transactions into sessions, with at most ``gap`` between consecutive transactions.

    Spark's session windows either need a watermark, which drops late rows, or emit all sessions on
    every batch. Instead, each batch writes partial sessions that are merged with the existing ones, so a
    late row can still merge two sessions into one.
    """

    folder: Folder
    gap: timedelta = 30 * MINUTE

    def start(
        self, transactions: DataFrame, batching: Batching = AVAILABLE_NOW
    ) -> StreamingQuery:
        initial_sessions = transactions.select(
            "customer_id",
            F.col("timestamp").alias("session_start"),
            F.col("timestamp").alias("session_end"),
            F.lit(1).alias("txn_count"),
            is_suspicious().cast("int").alias("suspicious_count"),
        )
        return start_foreach_batch(
            initial_sessions,
            lambda df, batch_id: self._table.write(self._merge(df), batch_id),
            self.folder,
            batching,
        )

    def read(self) -> DataFrame:
        return self._table.read()

    @property
    def _table(self) -> ResultTable:
        return ResultTable(self.folder / "sessions", SESSION_SCHEMA, self._merge)

    def _merge(self, partial_sessions: DataFrame) -> DataFrame:
        """Merge partial sessions that overlap or are within ``gap`` of each other.

        Partial sessions that start in the same tumbling window of width ``gap`` always merge. Pre-aggregating them
        limits the window function's input to one row per customer and time bucket, regardless of transaction volume.
        """
        session_bounds = (
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
        )
        time_bucket = window_index("session_start", self.gap)
        bucketed_df = partial_sessions.groupBy("customer_id", time_bucket).agg(
            *session_bounds, *rollup_activity_counts()
        )
        customer_window = Window.partitionBy("customer_id").orderBy("session_start")
        max_previous_end = F.max("session_end").over(
            customer_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = F.unix_micros("session_start") - F.unix_micros(
            max_previous_end
        ) > to_micros(self.gap)
        numbered_df = bucketed_df.withColumn("opens", is_new_session).withColumn(
            "number", F.count_if("opens").over(customer_window)
        )
        return (
            numbered_df.groupBy("customer_id", "number")
            .agg(*session_bounds, *rollup_activity_counts())
            .drop("number")
        )
