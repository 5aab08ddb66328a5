"""Quantiles and heavy hitters computed in bounded memory, regardless of table size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerflow.functions.text import is_non_empty
from tellerflow.operators.percentiles import exact_percentiles
from tellerflow.session import get_parallelism


def compute_amount_quantiles(
    transactions: DataFrame, keys: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return the observed amount at each percentile per group, at full precision.

    Percentiles are computed from histograms with no rank error. Unlike sketches, histograms are merged
    per bucket, so no task receives a summary from every input split.
    """
    quantiles = exact_percentiles(transactions, keys, "amount", percents)
    return quantiles.select(
        *keys,
        F.col("percent").alias("percentile"),
        F.col("group_size").alias("txn_count"),
        "amount",
    )


def find_heavy_hitters(
    df: DataFrame, column: str, min_share: float, error: float
) -> DataFrame:
    """Find all ``column`` values with a frequency of at least ``min_share``, and none below ``min_share - error``.

    A frequent-items sketch with m counters has a count error of at most 3.5 / m of the rows. It is sized
    to keep this under half of ``error``, and the threshold is the midpoint of the two bounds. Sketches
    are merged in two stages so that no task receives a sketch from every input split.
    """
    num_counters = F.lit(math.ceil(8 / error))
    threshold = min_share - error / 2
    merge_bucket = F.spark_partition_id() % get_parallelism(df.sparkSession)
    partial_sketches = (
        df.filter(is_non_empty(column))
        .groupBy(merge_bucket)
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col(column), num_counters
            ).alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    top_items = F.call_function(
        "approx_top_k_estimate",
        merged_sketch,
        F.lit(math.ceil(1 / (min_share - error))),
    )
    return (
        partial_sketches.groupBy(F.lit(True).alias("all"))
        .agg(top_items.alias("leaders"), F.sum("rows").alias("total_count"))
        .select(F.inline("leaders").alias(column, "estimated_count"), "total_count")
        .filter(F.col("estimated_count") >= F.col("total_count") * threshold)
    )
