"""Exact percentiles for arbitrarily large groups.

The built-in exact percentile holds a whole group in one task's memory. This module instead finds the
histogram bin containing each target rank, then subdivides that bin until it holds a single distinct
value. This takes two to four scans, and only counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerflow.functions.times import floor_div
from tellerflow.operators.keyed import null_safe_join
from tellerflow.sources.scratch import Snapshot

BINS_PER_DOUBLING = 64
BINS_PER_REFINEMENT = 2**20

_TARGET_COLUMNS = ("percent", "group_size", "position")


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return the value at rank ceil(``group_size`` * percent / 100) for each group and ``percent``.

    ``value_col`` must be an integer or decimal column without nulls. Null keys form their own groups.
    """
    df = df.select(*keys, value_col)
    log_bin = F.signum(value_col) * F.floor(
        F.log2(F.abs(F.col(value_col).cast("double")) + 1) * BINS_PER_DOUBLING
    )
    group_size = F.sum("size").over(Window.partitionBy(*keys))
    histogram = (
        _build_histogram(df, keys, log_bin, value_col)
        .withColumn("group_size", group_size)
        .withColumn("percent", F.explode(F.lit(list(percents))))
        .withColumn(
            "position", floor_div(F.col("group_size") * F.col("percent") + 99, 100)
        )
    )
    target_bins = _find_target_bins(histogram, keys)
    while target_bins.totals["unsettled"]:
        candidates = null_safe_join(df, target_bins.rows, keys).filter(
            F.col(value_col).between(F.col("low"), F.col("high"))
        )
        offset, width = (
            (F.col(name) - F.col("low")).cast("double") for name in (value_col, "high")
        )
        bin_id = F.floor(F.try_divide(offset, width) * BINS_PER_REFINEMENT)
        previous_bins = target_bins
        target_bins = _find_target_bins(
            _build_histogram(candidates, [*keys, *_TARGET_COLUMNS], bin_id, value_col),
            keys,
        )
        previous_bins.clear()
    return target_bins.rows.select(
        *keys, "percent", "group_size", F.col("low").alias(value_col)
    )


def _build_histogram(
    df: DataFrame, keys: Sequence[str], bin_id: Column, value_col: str
) -> DataFrame:
    return df.groupBy(*keys, bin_id.alias("bar")).agg(
        F.count("*").alias("size"),
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
    )


def _find_target_bins(histogram: DataFrame, keys: Sequence[str]) -> Snapshot:
    """Find the bin containing each target rank, and make ``position`` relative to the start of that bin."""
    preceding_count = F.sum("size").over(
        Window.partitionBy(*keys, "percent").orderBy("low")
    ) - F.col("size")
    target_bins = histogram.withColumn(
        "position", F.col("position") - preceding_count
    ).filter(F.col("position").between(1, F.col("size")))
    return Snapshot(
        target_bins.select(*keys, *_TARGET_COLUMNS, "low", "high"),
        "brackets",
        F.count(F.when(F.col("low") < F.col("high"), True)).alias("unsettled"),
    )
