"""Entry points for running warehouse jobs against a data directory.

Jobs that write output use a new folder in shared scratch space.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerflow.functions.times import RUN_WIDTH, TimeWindow, timestamp_literal
from tellerflow.operators.keyed import union_all
from tellerflow.plans.warehouse import arrivals, catchup, repair
from tellerflow.plans.warehouse.star import (
    build_customer_dimension,
    build_dimension,
    build_star_tables,
    to_facts,
    with_contact,
)
from tellerflow.schemas import (
    CUSTOMERS,
    DIM_CUSTOMER,
    DIM_FRAUD_STATUS,
    DIM_LOCATION,
    DIM_TRANSACTION_TYPE,
    EXTRACT_SCHEMA,
    FACTS,
    MONTH_COLUMN,
    TRANSACTIONS,
)
from tellerflow.sources.dataset import WAREHOUSE_ZONE, Dataset
from tellerflow.sources.folders import Folder
from tellerflow.sources.scratch import materialize, create_run_folder
from tellerflow.sources.tables import MonthlyTable, ParquetTable

WINDOW_START = "2025-11-10T00:00:00Z"
WINDOW_END = "2025-12-08T00:00:00Z"


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension with the current name and email of each customer who has transacted."""
    dataset = Dataset(spark, data_dir)
    return build_customer_dimension(dataset.transactions, dataset.customers)


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension with the first IP address and device seen at each location."""
    return build_dimension(Dataset(spark, data_dir).transactions, DIM_LOCATION)


def dim_transaction_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the transaction type dimension with attributes from the first transaction of each type."""
    return build_dimension(Dataset(spark, data_dir).transactions, DIM_TRANSACTION_TYPE)


def dim_fraud_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fraud status dimension with the first reason recorded for each status."""
    return build_dimension(Dataset(spark, data_dir).transactions, DIM_FRAUD_STATUS)


def monthly_fact_write(
    spark: SparkSession, data_dir: str, zone: str = WAREHOUSE_ZONE
) -> DataFrame:
    """Write all facts partitioned by local month and sorted by event, then read back and summarise each partition."""
    facts = MonthlyTable(
        create_run_folder(spark, "warehouse") / FACTS.name, FACTS, zone=zone
    )
    facts.append(facts.clustered(to_facts(Dataset(spark, data_dir).transactions)))
    return (
        facts.written()
        .groupBy(MONTH_COLUMN)
        .agg(
            F.count("*").alias("fact_rows"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
            F.min("event_id").alias("min_event_id"),
            F.max("event_id").alias("max_event_id"),
        )
    )


def compact_warehouse_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a copy of the fact table and return the distinct rows."""
    return repair.compact_facts(_copy_fact_table(spark, data_dir))


def resync_warehouse_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a copy of the fact table with the source transactions and return the changes."""
    return repair.resync_facts(
        Dataset(spark, data_dir).transactions, _copy_fact_table(spark, data_dir)
    )


def refresh_customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert signups into a dimension of all known customers and return it with the changes marked."""
    dataset = Dataset(spark, data_dir)
    table = ParquetTable(
        create_run_folder(spark, "warehouse") / DIM_CUSTOMER.name, DIM_CUSTOMER
    )
    table.append(dataset.customers)
    return repair.upsert_customers(dataset.read("customer_signups"), table)


def _copy_fact_table(spark: SparkSession, data_dir: str) -> MonthlyTable:
    """Copy the fact table to scratch space, since repairs rewrite it and the data directory is read-only."""
    facts = MonthlyTable(create_run_folder(spark, "warehouse") / FACTS.name, FACTS)
    facts.append(Dataset(spark, data_dir).read("warehouse_facts"))
    return facts
