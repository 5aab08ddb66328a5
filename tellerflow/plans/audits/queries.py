"""Entry points for running audits on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerflow.operators.keyed import union_all
from tellerflow.plans.audits import completeness, profiles, topics
from tellerflow.schemas import RAW_PAYLOAD_SCHEMA, SCORED_PAYLOAD_SCHEMA
from tellerflow.sources.dataset import Dataset

TOPIC_FIELDS = {"raw": RAW_PAYLOAD_SCHEMA, "scored": SCORED_PAYLOAD_SCHEMA}


def reconcile_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily control totals between the transaction table and the warehouse."""
    dataset = Dataset(spark, data_dir)
    return completeness.compute_control_totals(
        dataset.transactions, dataset.read("warehouse_facts")
    )


def missed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that no run loaded into the warehouse, with the cause."""
    dataset = Dataset(spark, data_dir)
    return completeness.find_missed_transactions(
        dataset.transactions,
        dataset.read("run_windows"),
        dataset.read("warehouse_facts"),
    )


def run_window_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time ranges that no successful run covered, with their transaction counts."""
    dataset = Dataset(spark, data_dir)
    return completeness.find_coverage_gaps(
        dataset.read("run_windows"), dataset.transactions
    )


def conflicting_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buffered events with conflicting duplicates, which keep-first deduplication would hide."""
    return topics.find_conflicting_duplicates(
        Dataset(spark, data_dir).read("pending_txns")
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields and JSON types observed on each topic, including fields not in its schema."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        topics.profile_payload_fields(dataset.read(f"{topic}_messages"), schema).select(
            F.lit(topic).alias("topic"), "*"
        )
        for topic, schema in TOPIC_FIELDS.items()
    )


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, key skew and offset gaps for each partition of the raw and scored topics."""
    dataset = Dataset(spark, data_dir)
    return topics.compute_partition_health(
        union_all(
            dataset.read(f"{topic}_messages").withColumn("topic", F.lit(topic))
            for topic in TOPIC_FIELDS
        )
    )


def ingestion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion lag, which determines how long runs must wait for late-arriving data."""
    return profiles.compute_daily_lag(Dataset(spark, data_dir).transactions)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for each column of the transaction table."""
    return profiles.profile_columns(Dataset(spark, data_dir).transactions)
