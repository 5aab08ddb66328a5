"""Access to a data folder with one Parquet file or directory, ``<name>.parquet``, per pipeline stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tellerflow import schemas
from tellerflow.functions.payments import ATM, CARD, MOBILE
from tellerflow.sources.batching import stream_folder
from tellerflow.sources.folders import Folder
from tellerflow.sources.tables import MonthlyTable, ParquetTable
from tellerflow.sources.topics import FolderTopic

TABLE_SCHEMAS = {
    "mobile_feed": schemas.CHANNEL_FEED_SCHEMA,
    "atm_feed": schemas.CHANNEL_FEED_SCHEMA,
    "card_feed": schemas.CHANNEL_FEED_SCHEMA,
    "raw_messages": schemas.MESSAGE_SCHEMA,
    "scored_messages": schemas.MESSAGE_SCHEMA,
    "pending_txns": schemas.BUFFERED_RECORD_SCHEMA,
    "stored_txns": schemas.TRANSACTIONS.schema,
    "bank_customers": schemas.CUSTOMERS.schema,
    "customer_signups": schemas.SIGNUP_SCHEMA,
    "warehouse_facts": schemas.FACTS.schema,
    "run_windows": schemas.RUN_LOG_SCHEMA,
    "fraud_reviews": schemas.FRAUD_REVIEW_SCHEMA,
}

CHANNEL_FEEDS = {MOBILE: "mobile_feed", ATM: "atm_feed", CARD: "card_feed"}

# Query defaults: a fixed load time for reproducible results, and the warehouse time zone.
LOAD_CLOCK = "2026-03-01T00:00:00Z"
WAREHOUSE_ZONE = "Asia/Bangkok"


class Dataset:
    """Reads the tables of a data folder with their declared schemas. Queries never write to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._root = Folder(spark, path)

    def folder(self, name: str) -> Folder:
        return self._root / f"{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.folder(name).read(TABLE_SCHEMAS[name])

    def stream(self, name: str) -> DataFrame:
        return stream_folder(self.folder(name), TABLE_SCHEMAS[name])

    def topic(self, name: str) -> FolderTopic:
        return FolderTopic(self.folder(name))

    @property
    def feeds(self) -> dict[str, DataFrame]:
        """Feed DataFrames keyed by channel name."""
        return {platform: self.read(name) for platform, name in CHANNEL_FEEDS.items()}

    @property
    def transactions(self) -> DataFrame:
        return self.read("stored_txns")

    @property
    def customers(self) -> DataFrame:
        return self.read("bank_customers")

    @property
    def customer_table(self) -> ParquetTable:
        return ParquetTable(self.folder("bank_customers"), schemas.CUSTOMERS)

    def transaction_table(self, folder: Folder) -> MonthlyTable:
        """Return a transaction table seeded with the stored history. New rows are written under ``folder``."""
        return MonthlyTable(
            folder / schemas.TRANSACTIONS.name,
            schemas.TRANSACTIONS,
            inherited=self.transactions,
        )
