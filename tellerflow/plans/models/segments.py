"""Customer segmentation based on transaction behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerflow.functions.payments import MOBILE
from tellerflow.sources.scratch import Snapshot

FEATURES = ("log_count", "mean_log_amount", "international_share", "mobile_share")

# A standard deviation up to this value is floating-point error, so the feature is treated as constant.
_ZERO_VARIANCE_TOLERANCE = 1e-12


def customer_features(transactions: DataFrame) -> DataFrame:
    """Aggregate transactions into one row of ``FEATURES`` per customer."""
    txn_count = F.count("*")
    return transactions.groupBy("customer_id").agg(
        F.log(txn_count).alias("log_count"),
        F.avg(F.log1p(F.abs("amount"))).alias("mean_log_amount"),
        (F.count_if("is_international") / txn_count).alias("international_share"),
        (F.count_if(F.col("source_platform") == MOBILE) / txn_count).alias(
            "mobile_share"
        ),
    )


def segment_customers(
    transactions: DataFrame, num_segments: int, seed: int
) -> DataFrame:
    """Return each customer's features and ``segment``, using k-means on features scaled to unit variance."""
    stddev_exprs = (F.stddev_pop(name).alias(name) for name in FEATURES)
    customers = Snapshot(customer_features(transactions), "features", *stddev_exprs)
    stddevs = {
        name: customers.totals[name]
        for name in FEATURES
        if (customers.totals[name] or 0) > _ZERO_VARIANCE_TOLERANCE
    }
    if not stddevs:
        return customers.rows.withColumn("segment", F.lit(0))
    scaled_features = F.array(
        *(F.col(name) / stddev for name, stddev in stddevs.items())
    )
    features_df = customers.rows.withColumn(
        "features", array_to_vector(scaled_features)
    )
    model = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
