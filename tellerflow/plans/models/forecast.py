"""Forecast each channel's hourly transaction volume one week ahead."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerflow.functions.times import EPOCH, HOUR, floor_div, to_micros, parse_instant
from tellerflow.sources.scratch import materialize

HOURS_PER_WEEK = 168
TREND_WEEKS = 3


def forecast_week(
    transactions: DataFrame, start: str | datetime, platforms: Sequence[str]
) -> DataFrame:
    """Return ``forecast_count`` and ``actual_count`` per channel for each of the 168 hours from ``start``.

    Each forecast is the expected weekly total times the day-of-week and hour-of-day shares. The shares
    use all history before ``start``, and the total extrapolates a linear trend over recent weeks.
    """
    start_us = to_micros(parse_instant(start) - EPOCH)
    hour_offset = floor_div(F.unix_micros("timestamp") - start_us, to_micros(HOUR))
    week = floor_div(hour_offset, HOURS_PER_WEEK).alias("week")
    hour_of_week = F.pmod(hour_offset, F.lit(HOURS_PER_WEEK)).alias("slot")
    filtered_df = transactions.filter(F.col("source_platform").isin(list(platforms)))
    hourly_counts = materialize(
        filtered_df.groupBy("source_platform", week, hour_of_week).count(),
        "hourly-counts",
    )

    hour_of_week_totals = hourly_counts.groupBy("source_platform", "slot").agg(
        F.sum(F.when(F.col("week") < 0, F.col("count"))).alias("past"),
        F.sum(F.when(F.col("week") == 0, F.col("count"))).alias("actual"),
    )
    hourly_grid = (
        transactions.sparkSession.range(HOURS_PER_WEEK, numPartitions=1)
        .select(
            F.explode(F.lit(list(platforms))).alias("source_platform"),
            F.col("id").alias("slot"),
        )
        .join(hour_of_week_totals, ["source_platform", "slot"], "left")
        .join(
            _forecast_weekly_total(hourly_counts.filter(F.col("week") < 0)),
            "source_platform",
            "left",
        )
    )
    forecast = (
        F.col("level")
        * _historical_share(floor_div(F.col("slot"), 24))
        * _historical_share(F.col("slot") % 24)
    )
    return hourly_grid.select(
        "source_platform",
        F.timestamp_micros(start_us + F.col("slot") * to_micros(HOUR)).alias(
            "hour_start"
        ),
        F.zeroifnull("actual").alias("actual_count"),
        F.zeroifnull(forecast).alias("forecast_count"),
    )


def _historical_share(time_bucket: Column) -> Column:
    """Return the fraction of a channel's historical transactions in the same ``time_bucket``."""
    bucket_total = F.sum("past").over(
        Window.partitionBy("source_platform", time_bucket)
    )
    return F.try_divide(
        bucket_total, F.sum("past").over(Window.partitionBy("source_platform"))
    )


def _forecast_weekly_total(history: DataFrame) -> DataFrame:
    """Forecast each channel's week 0 total with a least-squares fit over its last ``TREND_WEEKS`` weeks.

    The slope is shrunk according to its size relative to Poisson noise, so low-volume channels stay flat.
    """
    recent_count = F.when(F.col("week") >= -TREND_WEEKS, F.col("count")).otherwise(0)
    trend_stats = history.groupBy("source_platform").agg(
        F.least(-F.min("week"), F.lit(TREND_WEEKS)).alias("weeks"),
        F.sum(recent_count).alias("total"),
        F.sum(recent_count * F.col("week")).alias("moment"),
    )
    weeks = F.col("weeks")
    mean_count = F.col("total") / weeks
    mean_week = -(weeks + 1) / 2
    week_sum_squares = weeks * (weeks * weeks - 1) / 12
    slope = F.try_divide(F.col("moment") - mean_week * F.col("total"), week_sum_squares)
    shrinkage_factor = F.try_divide(
        slope * slope, slope * slope + F.try_divide(mean_count, week_sum_squares)
    )
    level = F.greatest(
        mean_count - mean_week * F.zeroifnull(slope * shrinkage_factor), F.lit(0.0)
    )
    return trend_stats.select("source_platform", level.alias("level"))
