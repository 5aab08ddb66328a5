"""Entry points for computing fraud signals from a data directory."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tellerflow.functions.times import HOUR, MINUTE
from tellerflow.plans.signals import behaviour, pairs
from tellerflow.sources.dataset import Dataset


def velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer's recent activity for each transaction, as features for a scoring model."""
    return behaviour.compute_recent_activity(Dataset(spark, data_dir).transactions)


def amount_outliers(
    spark: SparkSession, data_dir: str, min_history: int = 10, factor: float = 5
) -> DataFrame:
    """Find transactions far above the customer's historical mean amount."""
    return behaviour.find_amount_outliers(
        Dataset(spark, data_dir).transactions, min_history, factor
    )


def new_device_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions where an existing customer uses a new mobile device, a sign of account takeover."""
    return behaviour.find_device_changes(Dataset(spark, data_dir).transactions)


def rapid_location_change(
    spark: SparkSession, data_dir: str, within: timedelta = 10 * MINUTE
) -> DataFrame:
    """Find consecutive transactions by a customer from different locations at most ``within`` apart."""
    return behaviour.find_rapid_location_changes(
        Dataset(spark, data_dir).transactions, within
    )


def double_charges(
    spark: SparkSession, data_dir: str, within: timedelta = MINUTE
) -> DataFrame:
    """Find payments repeated under a new event ID, which deduplication by ID can't catch."""
    return pairs.find_duplicate_payments(Dataset(spark, data_dir).transactions, within)


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match refunds to purchases to identify refunds that are unmatched or exceed the purchase amount."""
    return pairs.match_refunds(Dataset(spark, data_dir).transactions)


def pass_through_transfers(
    spark: SparkSession,
    data_dir: str,
    within: timedelta = HOUR,
    min_share: Decimal = Decimal("0.9"),
) -> DataFrame:
    """Find transfers that forward most of a recent incoming transfer, a sign of money mule activity."""
    return pairs.find_pass_through_transfers(
        Dataset(spark, data_dir).transactions, within, min_share
    )
