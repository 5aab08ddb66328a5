"""Entry points that run the streaming services against a data folder.

Each runs its service over all available input, using a new folder in shared scratch space, and returns
the service's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerflow.functions.flags import ChanceFlag
from tellerflow.plans.models.classifier import FraudModel
from tellerflow.plans.warehouse.star import with_contact
from tellerflow.schemas import (
    DIM_CUSTOMER,
    MESSAGE_ID_COLUMNS,
    TRANSACTIONS,
    UUID_TRANSACTIONS,
)
from tellerflow.sources.dataset import CHANNEL_FEEDS, LOAD_CLOCK, Dataset
from tellerflow.sources.scratch import create_run_folder
from tellerflow.sources.tables import MonthlyTable
from tellerflow.sources.topics import FolderTopic, Start
from tellerflow.streaming.alerts import AlertFeed, ModelScorer
from tellerflow.streaming.customers import CustomerState, Sessionizer, VelocityAlerts
from tellerflow.streaming.dedup import Deduplicator, WindowTotals
from tellerflow.streaming.flow import StreamingPipeline
from tellerflow.streaming.loading import start_loader
from tellerflow.streaming.relay import start_relay
from tellerflow.streaming.reviews import ReviewMatcher
from tellerflow.streaming.scorer import Scorer


def score_stream(
    spark: SparkSession, data_dir: str, probability: float = 0.05, seed: int = 42
) -> DataFrame:
    """Score the raw topic, and return the scored messages as strings, with their fraud flags."""
    folder = create_run_folder(spark, "scorer")
    raw_topic = Dataset(spark, data_dir).topic("raw_messages")
    scored_topic = FolderTopic(folder / "scored")
    Scorer(
        raw_topic, scored_topic, folder, ChanceFlag(probability, seed)
    ).start().awaitTermination()
    payload = F.col("payload").cast("string")
    json_fields = ("event_id", "fraud_status", "fraud_detection_reason")
    return scored_topic.read().select(
        *MESSAGE_ID_COLUMNS,
        F.col("msg_key").cast("string"),
        F.json_tuple(payload, *json_fields).alias(*json_fields),
        payload,
    )


def raw_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from the raw topic to the warehouse, and return the facts with customer contact details."""
    dataset = Dataset(spark, data_dir)
    pipeline = StreamingPipeline(
        dataset.topic("raw_messages"),
        dataset.customer_table,
        create_run_folder(spark, "flow"),
    )
    pipeline.catch_up()
    return with_contact(
        pipeline.warehouse.facts.read(),
        pipeline.warehouse.tables[DIM_CUSTOMER.name].read(),
    )


def feeds_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the channel feeds through the full pipeline, and return row counts by final stage and outcome."""
    dataset = Dataset(spark, data_dir)
    folder = create_run_folder(spark, "flow")
    pipeline = StreamingPipeline(
        FolderTopic(folder / "raw"), dataset.customer_table, folder
    )
    pipeline.publish(
        {platform: dataset.stream(name) for platform, name in CHANNEL_FEEDS.items()}
    )
    pipeline.catch_up()
    return pipeline.accounting()


def broker_topic_relay(
    spark: SparkSession, data_dir: str, start: Start = Start.EARLIEST
) -> DataFrame:
    """Relay the raw topic to another topic, keyed by customer, and return the delivered messages.

    Both topics are folder-backed here. ``start_relay`` also accepts a ``KafkaTopic`` as the source or sink.
    """
    folder = create_run_folder(spark, "relay")
    sink = FolderTopic(folder / "relayed")
    start_relay(
        Dataset(spark, data_dir).topic("raw_messages"), sink, folder, start=start
    ).awaitTermination()
    return sink.read()


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert with the event, amount and customer for each suspicious message."""
    dataset = Dataset(spark, data_dir)
    service = AlertFeed(create_run_folder(spark, "alerts"))
    service.start(
        dataset.topic("scored_messages"), dataset.customer_table
    ).awaitTermination()
    return service.read()


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the buffered events, keeping the first occurrence of each."""
    service = Deduplicator(create_run_folder(spark, "dedup"))
    service.start(Dataset(spark, data_dir).stream("pending_txns")).awaitTermination()
    return service.read()


def stream_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-minute totals per currency over deduplicated events, including all late arrivals."""
    service = WindowTotals(create_run_folder(spark, "totals"))
    service.start(Dataset(spark, data_dir).stream("pending_txns")).awaitTermination()
    return service.read()


def stream_velocity_alerts(
    spark: SparkSession, data_dir: str, threshold: int = 5
) -> DataFrame:
    """Return the ten-minute sliding windows in which a customer made at least ``threshold`` transactions."""
    service = VelocityAlerts(create_run_folder(spark, "velocity"), threshold)
    service.start(Dataset(spark, data_dir).stream("stored_txns")).awaitTermination()
    return service.read()


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each customer's transactions into sessions."""
    service = Sessionizer(create_run_folder(spark, "sessions"))
    service.start(Dataset(spark, data_dir).stream("stored_txns")).awaitTermination()
    return service.read()


def stream_customer_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running totals and the latest transaction per customer and currency."""
    service = CustomerState(create_run_folder(spark, "customer-state"))
    service.start(Dataset(spark, data_dir).stream("stored_txns")).awaitTermination()
    return service.read()


def stream_review_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join flagged transactions to the reviews made within a week."""
    dataset = Dataset(spark, data_dir)
    service = ReviewMatcher(create_run_folder(spark, "reviews"))
    service.start(
        dataset.stream("stored_txns"), dataset.stream("fraud_reviews")
    ).awaitTermination()
    return service.read()


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a fraud model, then score each buffered record with it as it arrives."""
    dataset = Dataset(spark, data_dir)
    service = ModelScorer(create_run_folder(spark, "model-scorer"))
    FraudModel.train(dataset.transactions, dataset.read("fraud_reviews")).save(
        service.model_folder
    )
    service.start(dataset.stream("pending_txns")).awaitTermination()
    return service.read().select("arrival_seq", "event_id", "fraud_score")
