"""The end-to-end pipeline, from the channel feeds or the raw topic to the warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerflow.functions.flags import DEFAULT_FLAG, ChanceFlag
from tellerflow.operators.keyed import union_all
from tellerflow.plans.ingest.loader import Loader
from tellerflow.plans.warehouse.arrivals import LoadCursor, load_new_arrivals
from tellerflow.plans.warehouse.store import Warehouse
from tellerflow.schemas import STRING, TRANSACTIONS, build_schema
from tellerflow.sources.batching import Batching
from tellerflow.sources.folders import Folder
from tellerflow.sources.scratch import temporary_snapshots
from tellerflow.sources.tables import MonthlyTable, Table
from tellerflow.sources.topics import FolderTopic, Topic
from tellerflow.streaming.loading import start_loader
from tellerflow.streaming.relay import start_publisher
from tellerflow.streaming.scorer import Scorer

# Files per micro-batch for each stage, rounded up to whole deliveries. Limits the work redone after a failure.
BATCH_FILES = 1000


@dataclass(frozen=True)
class StreamingPipeline:
    """All pipeline stages, stored under ``folder``. Each checkpoints its own progress and resumes independently."""

    raw: Topic
    customers: Table
    folder: Folder
    flag: ChanceFlag = DEFAULT_FLAG
    zone: str = "UTC"

    @property
    def scored(self) -> FolderTopic:
        return FolderTopic(self.folder / "scored")

    @property
    def scorer(self) -> Scorer:
        return Scorer(self.raw, self.scored, self.folder / "scorer", self.flag)

    @property
    def loader(self) -> Loader:
        transactions = MonthlyTable(self.folder / TRANSACTIONS.name, TRANSACTIONS)
        return Loader(transactions, self.customers, self.folder / "loader")

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse.in_folder(self.folder / "warehouse", self.zone)

    def publish(self, feeds: Mapping[str, DataFrame]) -> None:
        """Publish all available records from the streaming channel ``feeds`` to the raw topic, blocking until done."""
        start_publisher(feeds, self.raw, self.folder / "publisher").awaitTermination()

    def catch_up(
        self, max_files: int = BATCH_FILES, max_rows: int | None = None
    ) -> None:
        """Process all available messages from the raw topic into the warehouse, blocking until done.

        ``max_files`` limits the batch size for folder sources, and ``max_rows`` limits it for a raw Kafka topic.
        """
        raw_max_files = max_files if isinstance(self.raw, FolderTopic) else None
        scoring_query = self.scorer.start(
            Batching(max_rows=max_rows, max_files=raw_max_files)
        )
        self.warehouse.create()
        self.scored.folder.create()
        scoring_query.awaitTermination()
        start_loader(
            self.scored, self.loader, Batching(max_files=max_files)
        ).awaitTermination()
        with temporary_snapshots():
            cursor = LoadCursor(self.folder / "cursor")
            load_new_arrivals(
                self.loader.table,
                self.warehouse,
                cursor,
                customers=self.customers.read(),
            )

    def accounting(self) -> DataFrame:
        """Count input rows by final ``stage`` and ``outcome``. Once caught up, each row is counted exactly once."""
        quarantine_by_stage = {
            "publisher": (self.folder / "publisher" / "quarantine").read_if_present(
                build_schema(reason=STRING)
            ),
            "scorer": self.scorer.quarantine(),
            "loader": self.loader.quarantine(),
        }
        outcome_dfs = [
            *(
                df.select(F.lit(stage), "reason", F.lit(1))
                for stage, df in quarantine_by_stage.items()
            ),
            self.loader.counts()
            .filter("duplicates > 0")
            .select(F.lit("loader"), F.lit("duplicate"), "duplicates"),
            self.warehouse.facts.read().select(
                F.lit("warehouse"), F.lit("loaded"), F.lit(1)
            ),
        ]
        return (
            union_all(df.toDF("stage", "outcome", "rows") for df in outcome_dfs)
            .groupBy("stage", "outcome")
            .agg(F.sum("rows").alias("row_count"))
        )
