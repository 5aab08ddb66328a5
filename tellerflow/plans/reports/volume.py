"""Transaction volumes and flag rates by time period and transaction attribute."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerflow.functions.flags import (
    activity_counts,
    is_suspicious,
    rollup_activity_counts,
)
from tellerflow.functions.money import sum_money
from tellerflow.functions.text import location_key
from tellerflow.functions.times import (
    DAY,
    HOUR,
    floor_div,
    iso_weekday,
    utc_date,
    utc_hour,
    window_index,
)
from tellerflow.operators.keyed import union_all

CUBE_COLUMNS = (
    "source_platform",
    "transaction_type",
    "authentication_method",
    "is_international",
)


def volume_by_day(transactions: DataFrame) -> DataFrame:
    """Aggregate counts, distinct customers, amounts and flagged amounts by day, type and currency."""
    return transactions.groupBy(
        utc_date("timestamp").alias("event_date"), "transaction_type", "currency"
    ).agg(
        F.count("*").alias("txn_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        sum_money("amount").alias("total_amount"),
        F.count_if(is_suspicious()).alias("suspicious_count"),
        sum_money(F.when(is_suspicious(), F.col("amount"))).alias("suspicious_amount"),
    )


def generate_day_range(events: DataFrame) -> DataFrame:
    """Generate one row per ``day`` (days since the epoch) from the first event to the last, inclusive."""
    days = F.sequence(
        window_index(F.min("timestamp"), DAY), window_index(F.max("timestamp"), DAY)
    )
    return events.agg(days.alias("days")).select(F.explode("days").alias("day"))


def volume_by_hour(transactions: DataFrame) -> DataFrame:
    """Return a gap-filled hourly series of counts with the trailing 24-hour flag rate.

    Each hour's counts are exploded into the 24 trailing windows that include it, avoiding a single-task sort.
    """
    trailing = (
        transactions.groupBy(window_index("timestamp", HOUR).alias("hour"))
        .agg(*activity_counts())
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .withColumn("hour", F.col("hour") + F.col("age"))
    )
    hour_spine = generate_day_range(transactions).select(
        F.explode(F.sequence(F.col("day") * 24, F.col("day") * 24 + 23)).alias("hour"),
        F.lit(True).alias("listed"),
    )
    current_hour_counts = [
        F.zeroifnull(F.sum(F.when(F.col("age") == 0, F.col(name)))).alias(name)
        for name in ("txn_count", "suspicious_count")
    ]
    series = (
        union_all([trailing, hour_spine])
        .groupBy(
            F.date_from_unix_date(floor_div(F.col("hour"), 24).cast("int")).alias(
                "full_date"
            ),
            F.pmod("hour", F.lit(24)).cast("smallint").alias("hour_of_day"),
        )
        .agg(
            *current_hour_counts,
            F.try_divide(F.sum("suspicious_count"), F.sum("txn_count")).alias(
                "suspicious_rate_24h"
            ),
            F.max("listed").alias("listed"),
        )
    )
    return series.filter("listed").drop("listed")


def volume_by_weekday_hour(transactions: DataFrame, zone: str) -> DataFrame:
    """Return counts and share of the platform total by platform, weekday and hour in time zone ``zone``."""
    local_time = F.from_utc_timestamp("timestamp", zone)
    counts = transactions.groupBy(
        "source_platform",
        iso_weekday(utc_date(local_time)).alias("day_of_week"),
        utc_hour(local_time).alias("hour_of_day"),
    ).agg(*activity_counts())
    platform_total = F.sum("txn_count").over(Window.partitionBy("source_platform"))
    return counts.withColumn("platform_share", F.col("txn_count") / platform_total)


def compute_flag_rates(transactions: DataFrame) -> DataFrame:
    """Compute counts and flag rates for all subsets of ``CUBE_COLUMNS``.

    ``rolled_up`` is the grouping ID, with a bit set for each omitted column. Counts are pre-aggregated
    at the finest grain so that the cube doesn't expand every transaction into sixteen rows.
    """
    return (
        transactions.groupBy(*CUBE_COLUMNS)
        .agg(*activity_counts())
        .cube(*CUBE_COLUMNS)
        .agg(F.grouping_id().cast("int").alias("rolled_up"), *rollup_activity_counts())
        .select("rolled_up", *CUBE_COLUMNS, "txn_count", "suspicious_count")
        .withColumn("suspicious_rate", F.col("suspicious_count") / F.col("txn_count"))
    )


def get_top_flagged_locations(transactions: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` locations by flagged transaction count, ignoring ASCII case and surrounding spaces."""
    sort_order = (F.desc("suspicious_count"), "location_key")
    top_locations = (
        transactions.filter(F.trim("location") != "")
        .groupBy(location_key("location").alias("location_key"))
        .agg(
            *activity_counts(), F.count_distinct("customer_id").alias("customer_count")
        )
        .filter(F.col("suspicious_count") > 0)
        .orderBy(*sort_order)
        .limit(top_n)
    )
    rank = F.row_number().over(Window.orderBy(*sort_order))
    return top_locations.select(
        rank.alias("place"),
        "location_key",
        "txn_count",
        "customer_count",
        "suspicious_count",
    )
