"""Unsupervised anomaly detection for transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerflow.functions.payments import (
    AUTHENTICATION_METHODS,
    PLATFORMS,
    TRANSACTION_TYPES,
)
from tellerflow.functions.times import utc_hour
from tellerflow.sources.scratch import materialize

# Maps each scored feature to the features it is conditioned on, e.g. a PIN is only typical at an ATM.
FEATURE_GROUP_KEYS = {
    "size": ("type",),
    "authentication": ("platform",),
    "border": (),
    "hour": (),
}


def _encode_features() -> dict[str, Column]:
    """Encode features as small integers. Null and unknown values map to 0."""

    def encode_category(column: str, categories: tuple) -> Column:
        return F.zeroifnull(F.array_position(F.lit(list(categories)), F.col(column)))

    return {
        "type": encode_category("transaction_type", TRANSACTION_TYPES),
        "platform": encode_category("source_platform", PLATFORMS),
        "authentication": encode_category(
            "authentication_method", AUTHENTICATION_METHODS
        ),
        "border": encode_category("is_international", (False, True)),
        "hour": F.zeroifnull(utc_hour("timestamp") + 1),
        "size": F.zeroifnull(
            F.signum("amount") * F.ceil(F.log2(F.abs("amount") + 1))
        ).cast("int"),
    }


def score_anomalies(transactions: DataFrame) -> DataFrame:
    """Compute each transaction's ``anomaly_score``: the sum of its features' negative log-likelihoods, in nats.

    This is the histogram-based outlier score (Goldstein and Dengel, 2012) with conditional
    histograms. The bins are fixed, so the model has under a thousand rows regardless of table size.
    """
    features = _encode_features()
    encoded_df = transactions.select(
        "event_id",
        "customer_id",
        *(value.alias(name) for name, value in features.items()),
    )
    bin_keys = {
        name: F.array(*group_keys, name)
        for name, group_keys in FEATURE_GROUP_KEYS.items()
    }
    bin_structs = (
        F.struct(F.lit(name).alias("trait"), bin_key.alias("bar"))
        for name, bin_key in bin_keys.items()
    )
    group_window = Window.partitionBy("trait", F.slice("bar", 1, F.size("bar") - 1))
    model = materialize(
        encoded_df.groupBy(*features)
        .count()
        .select("count", F.inline(F.array(*bin_structs)))
        .groupBy("trait", "bar")
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "surprise", F.log(F.sum("count").over(group_window) / F.col("count"))
        ),
        "histograms",
    )
    for name, bin_key in bin_keys.items():
        histogram = model.filter(F.col("trait") == name).select(
            "bar", F.col("surprise").alias(f"{name}_surprise")
        )
        encoded_df = encoded_df.join(
            F.broadcast(histogram), bin_key == F.col("bar")
        ).drop("bar")
    score = sum(F.col(f"{name}_surprise") for name in bin_keys)
    return encoded_df.select("event_id", "customer_id", score.alias("anomaly_score"))
