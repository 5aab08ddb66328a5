"""Entry points for running graph analyses on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tellerflow.plans.network import devices, transfers
from tellerflow.sources.dataset import Dataset


def transfer_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three-account transfer cycles, in which funds return to their source."""
    return transfers.find_payment_cycles(Dataset(spark, data_dir).transactions)


def account_rank(spark: SparkSession, data_dir: str, iterations: int = 20) -> DataFrame:
    """Compute each account's PageRank in the transfer graph to show where funds accumulate."""
    return transfers.rank_accounts(Dataset(spark, data_dir).transactions, iterations)


def trace_flagged_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace flagged transfers forward in time to every account the funds could have reached."""
    return transfers.trace_flagged_transfers(Dataset(spark, data_dir).transactions)


def account_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of accounts that mostly pay each other, so they can be investigated together."""
    return transfers.detect_account_communities(Dataset(spark, data_dir).transactions)


def device_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of customers linked directly or transitively by shared mobile devices."""
    return devices.find_shared_device_rings(Dataset(spark, data_dir).transactions)
