"""Sample transactions for manual review and evaluate fraud flags against analyst verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerflow.functions.flags import is_suspicious
from tellerflow.functions.times import utc_date
from tellerflow.operators.keyed import last_per_key, top_n_per_key


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``is_fraud`` verdict for each event."""
    decided_reviews = reviews.filter(F.col("is_fraud").isNotNull())
    return last_per_key(
        decided_reviews, ["event_id"], ["reviewed_at", "review_id"]
    ).select("event_id", "is_fraud")


def compute_flag_accuracy(transactions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the confusion matrix, precision and recall of stored flags against verdicts per platform."""
    is_flagged = is_suspicious()
    is_fraud = F.col("is_fraud")
    true_positives = F.count_if(is_flagged & is_fraud)
    return (
        transactions.join(get_latest_verdicts(reviews), "event_id")
        .groupBy("source_platform")
        .agg(
            true_positives.alias("true_positives"),
            F.count_if(is_flagged & ~is_fraud).alias("false_positives"),
            F.count_if(~is_flagged & is_fraud).alias("false_negatives"),
            F.count_if(~is_flagged & ~is_fraud).alias("true_negatives"),
            F.try_divide(true_positives, F.count_if(is_flagged)).alias(
                "flag_precision"
            ),
            F.try_divide(true_positives, F.count_if(is_fraud)).alias("flag_recall"),
        )
    )


def stratified_sample(
    transactions: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Sample up to ``sample_size`` transactions per day and flag status, with sampling weights.

    Selecting the events with the smallest seeded hashes makes the sample uniform and independent of row order.
    """
    stratum_keys = ["event_date", "flagged"]
    events = transactions.select(
        utc_date("timestamp").alias("event_date"),
        is_suspicious().alias("flagged"),
        F.xxhash64(F.lit(seed), "event_id").alias("draw"),
        "event_id",
    )
    sampled = top_n_per_key(events, stratum_keys, ["draw", "event_id"], sample_size)
    return sampled.join(events.groupBy(*stratum_keys).count(), stratum_keys).select(
        *stratum_keys,
        F.col("place").alias("draw_number"),
        "event_id",
        F.col("count").alias("stratum_rows"),
        (F.col("count") / F.least("count", F.lit(sample_size))).alias("weight"),
    )
