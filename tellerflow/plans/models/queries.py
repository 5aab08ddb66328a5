"""Entry points for running models on a data directory. Models are saved to a new shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerflow.functions.payments import PLATFORMS
from tellerflow.functions.times import timestamp_literal
from tellerflow.plans.models.anomalies import score_anomalies
from tellerflow.plans.models.classifier import FraudModel
from tellerflow.plans.models.forecast import forecast_week
from tellerflow.plans.models.segments import segment_customers
from tellerflow.sources.dataset import Dataset
from tellerflow.sources.scratch import create_run_folder


def fraud_classifier(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-12-22T00:00:00Z"
) -> DataFrame:
    """Train a model on data before ``cutoff``, save it, and score transactions at or after ``cutoff``."""
    dataset = Dataset(spark, data_dir)
    model = FraudModel.train_before(
        dataset.transactions, dataset.read("fraud_reviews"), cutoff
    )
    model.save(create_run_folder(spark, "fraud-model"))
    holdout_df = dataset.transactions.filter(
        F.col("timestamp") >= timestamp_literal(cutoff)
    )
    return model.score(holdout_df).select("event_id", "customer_id", "fraud_score")


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each transaction, for use before labels are available."""
    return score_anomalies(Dataset(spark, data_dir).transactions)


def customer_segments(
    spark: SparkSession, data_dir: str, segments: int = 5, seed: int = 42
) -> DataFrame:
    """Cluster customers by behaviour for peer group comparison."""
    return segment_customers(Dataset(spark, data_dir).transactions, segments, seed)


def volume_forecast(
    spark: SparkSession, data_dir: str, start: str = "2026-01-05T00:00:00Z"
) -> DataFrame:
    """Forecast each channel's hourly volume one week ahead, for capacity planning and outage detection."""
    return forecast_week(Dataset(spark, data_dir).transactions, start, PLATFORMS)
