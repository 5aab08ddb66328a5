"""Entry points for running approximate queries against a data directory.

Persisted sketches are written to a new folder in shared scratch space.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerflow.operators.bloom import BloomTable
from tellerflow.plans.sketches import distinct, frequencies
from tellerflow.sources.dataset import Dataset
from tellerflow.sources.scratch import create_run_folder


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers, devices and locations per day, month and overall from persisted daily sketches."""
    folder = create_run_folder(spark, "daily-sketches")
    folder.publish_once(
        "history", distinct.build_daily_sketches(Dataset(spark, data_dir).transactions)
    )
    return distinct.roll_up_sketches(folder.read(distinct.DAILY_SKETCH_SCHEMA))


def approx_amount_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (25, 50, 75, 95, 99)
) -> DataFrame:
    """Compute amount quantiles per currency and transaction type, for setting review thresholds."""
    transactions = Dataset(spark, data_dir).transactions
    return frequencies.compute_amount_quantiles(
        transactions, ["currency", "transaction_type"], percents
    )


def approx_heavy_accounts(
    spark: SparkSession, data_dir: str, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find accounts that receive a large share of all transactions."""
    return frequencies.find_heavy_hitters(
        Dataset(spark, data_dir).transactions, "to_account", share, error
    )


def approx_known_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check pending event IDs against a persisted Bloom filter of stored IDs. False means definitely new."""
    dataset = Dataset(spark, data_dir)
    folder = create_run_folder(spark, "event-filter")
    BloomTable.build(dataset.transactions, "event_id").save(folder)
    pending = dataset.read("pending_txns").filter(F.col("event_id").isNotNull())
    event_counts = pending.groupBy("event_id").agg(F.count("*").alias("copies"))
    return BloomTable.load(folder).probe(event_counts, "event_id", "maybe_stored")
