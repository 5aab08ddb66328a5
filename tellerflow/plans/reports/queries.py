"""Entry points for running reports against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tellerflow.functions.times import TimeWindow
from tellerflow.plans.reports import customers, dashboard, reviews, volume
from tellerflow.schemas import FACTS
from tellerflow.sources.dataset import WAREHOUSE_ZONE, Dataset
from tellerflow.sources.scratch import create_run_folder


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts, amounts and flagged amounts by transaction type and currency."""
    return volume.volume_by_day(Dataset(spark, data_dir).transactions)


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled hourly series of volume and trailing flag rate."""
    return volume.volume_by_hour(Dataset(spark, data_dir).transactions)


def weekday_hour_heatmap(
    spark: SparkSession, data_dir: str, zone: str = WAREHOUSE_ZONE
) -> DataFrame:
    """Return transaction volume per platform by local weekday and hour."""
    return volume.volume_by_weekday_hour(Dataset(spark, data_dir).transactions, zone)


def flag_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of volumes and flag rates by platform, type, authentication method and international status."""
    return volume.compute_flag_rates(Dataset(spark, data_dir).transactions)


def location_hotspots(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    """Return the locations with the most flagged transactions."""
    return volume.get_top_flagged_locations(Dataset(spark, data_dir).transactions, size)


def top_flagged_customers(
    spark: SparkSession, data_dir: str, size: int = 10
) -> DataFrame:
    """Return the customers with the largest flagged amounts per month and currency, with contact details."""
    dataset = Dataset(spark, data_dir)
    return customers.get_top_flagged_customers(
        dataset.transactions, dataset.customers, size
    )


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per customer for investigators."""
    dataset = Dataset(spark, data_dir)
    return customers.summarise_customers(dataset.transactions, dataset.customers)


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact rolling 1-, 7- and 28-day active customer counts, plus new customer counts."""
    return customers.count_active_customers(Dataset(spark, data_dir).transactions)


def account_daily_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's daily inflow, outflow and running net position."""
    return customers.compute_account_flows(Dataset(spark, data_dir).transactions)


def flag_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate stored flags against analyst verdicts, as a baseline for a fraud scoring model."""
    dataset = Dataset(spark, data_dir)
    return reviews.compute_flag_accuracy(
        dataset.transactions, dataset.read("fraud_reviews")
    )


def review_sample(
    spark: SparkSession, data_dir: str, size: int = 25, seed: int = 42
) -> DataFrame:
    """Return a weighted daily sample of flagged and unflagged transactions for manual review."""
    return reviews.stratified_sample(Dataset(spark, data_dir).transactions, size, seed)
