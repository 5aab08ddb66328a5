"""Entry points for running ingestion on a data directory. Each writes to a new shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerflow.functions.flags import ChanceFlag
from tellerflow.operators.constraints import (
    filter_accepted,
    all_violations,
    reject_orphans,
    filter_rejected,
)
from tellerflow.operators.keyed import prefilter_by_keys
from tellerflow.operators.messages import decode
from tellerflow.plans.ingest.channels import merge_channels, publish_records
from tellerflow.plans.ingest.customers import register_customers
from tellerflow.schemas import (
    CUSTOMERS,
    MESSAGE_ID_COLUMNS,
    RAW_PAYLOAD_SCHEMA,
    REJECTED_MESSAGE_SCHEMA,
    SCORED_PAYLOAD_SCHEMA,
    TRANSACTIONS,
    UUID_TRANSACTIONS,
)
from tellerflow.sources.dataset import LOAD_CLOCK, Dataset
from tellerflow.sources.scratch import materialize, create_run_folder
from tellerflow.sources.tables import ParquetTable
from tellerflow.sources.topics import FolderTopic


def publish_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the channel feeds into the raw topic, and return its messages as strings."""
    folder = create_run_folder(spark, "channels")
    topic = FolderTopic(folder / "raw")
    publish_records(
        merge_channels(Dataset(spark, data_dir).feeds),
        topic,
        folder / "quarantine",
        "feeds",
    )
    payload = F.col("payload").cast("string")
    return topic.read().select(
        F.col("msg_key").cast("string"),
        F.json_tuple(payload, "event_id", "source_platform").alias(
            "event_id", "source_platform"
        ),
        payload,
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each raw message into typed columns, with its ``decode_state``."""
    decoded_df = decode(
        Dataset(spark, data_dir).read("raw_messages"), RAW_PAYLOAD_SCHEMA
    )
    return decoded_df.select(
        *MESSAGE_ID_COLUMNS, "decode_state", *RAW_PAYLOAD_SCHEMA.fieldNames()
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transaction table constraint violations for each buffered record."""
    dataset = Dataset(spark, data_dir)
    return all_violations(
        dataset.read("pending_txns"), TRANSACTIONS, dataset.customers, "arrival_seq"
    )


def reflag_transactions(
    spark: SparkSession, data_dir: str, probability: float = 0.05, seed: int = 42
) -> DataFrame:
    """Return each stored event's previous fraud status and a new, randomly assigned one."""
    previous_statuses = Dataset(spark, data_dir).transactions.select(
        "event_id", F.col("fraud_status").alias("previous_status")
    )
    return previous_statuses.withColumns(ChanceFlag(probability, seed).columns())


def seed_customers(
    spark: SparkSession, data_dir: str, clock: str = LOAD_CLOCK
) -> DataFrame:
    """Register the signups, and return the customer table with new rows flagged as ``inserted``."""
    dataset = Dataset(spark, data_dir)
    folder = create_run_folder(spark, "customers")
    table = ParquetTable(
        folder / CUSTOMERS.name, CUSTOMERS, inherited=dataset.customers
    )
    register_customers(
        dataset.read("customer_signups"), table, folder / "quarantine", "signups", clock
    )
    existing_customers = table.inherited.withColumn("inserted", F.lit(False))
    return existing_customers.unionByName(
        table.written().withColumn("inserted", F.lit(True))
    )
