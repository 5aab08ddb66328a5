"""Stateless outputs for the fraud team: an alert per suspicious message and a model score per record."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType
from pyspark.sql.streaming import StreamingQuery

from tellerflow.functions.flags import is_suspicious
from tellerflow.operators.messages import decode
from tellerflow.plans.models.classifier import FraudModel
from tellerflow.plans.warehouse.star import with_contact
from tellerflow.schemas import (
    BUFFERED_RECORD_SCHEMA,
    SCORED_PAYLOAD_SCHEMA,
    STRING,
    build_schema,
    select_fields,
)
from tellerflow.sources.batching import AVAILABLE_NOW, Batching
from tellerflow.sources.folders import Folder
from tellerflow.sources.tables import Table
from tellerflow.sources.topics import Start, Topic
from tellerflow.streaming.runner import batch_name, start_file_sink, start_foreach_batch
from tellerflow.streaming.scorer import FLAGGED_SCHEMA

ALERT_SCHEMA = build_schema(FLAGGED_SCHEMA, name=STRING, email=STRING)
SCORED_RECORD_SCHEMA = build_schema(BUFFERED_RECORD_SCHEMA, fraud_score=DoubleType())


@dataclass(frozen=True)
class AlertFeed:
    """Emits an alert for every suspicious message, valid or not, enriched with the customer's current contact details."""

    folder: Folder

    def start(
        self,
        source: Topic,
        customers: Table,
        batching: Batching = AVAILABLE_NOW,
        start: Start = Start.EARLIEST,
    ) -> StreamingQuery:
        payload_schema = select_fields(
            SCORED_PAYLOAD_SCHEMA, "event_id", "amount", "customer_id", "fraud_status"
        )

        def publish_alerts(batch_df: DataFrame, batch_id: int) -> None:
            suspicious_df = (
                decode(batch_df, payload_schema)
                .filter(is_suspicious())
                .select(FLAGGED_SCHEMA.fieldNames())
            )
            (self.folder / "alerts").publish_once(
                batch_name(batch_id), with_contact(suspicious_df, customers.read())
            )

        return start_foreach_batch(
            source.subscribe(self.folder, batching, start),
            publish_alerts,
            self.folder,
            batching,
        )

    def read(self) -> DataFrame:
        return (self.folder / "alerts").read_if_present(ALERT_SCHEMA)


@dataclass(frozen=True)
class ModelScorer:
    """Scores each incoming record with the model saved in ``model_folder``, so scores are consistent across restarts."""

    folder: Folder

    @property
    def model_folder(self) -> Folder:
        return self.folder / "model"

    def start(
        self, records: DataFrame, batching: Batching = AVAILABLE_NOW
    ) -> StreamingQuery:
        scored_df = FraudModel.load(self.model_folder).score(records)
        return start_file_sink(scored_df, self.folder / "scored", self.folder, batching)

    def read(self) -> DataFrame:
        return (self.folder / "scored").read_if_present(SCORED_RECORD_SCHEMA)
