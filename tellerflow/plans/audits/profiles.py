"""Data profiling for the transaction table: ingestion lag and column statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from tellerflow.functions.runs import is_late
from tellerflow.functions.times import utc_date
from tellerflow.operators.keyed import union_all
from tellerflow.operators.percentiles import exact_percentiles

LAG_PERCENTILES = (50, 95, 99)


def compute_daily_lag(transactions: DataFrame) -> DataFrame:
    """Compute exact percentiles of event-to-ingestion lag per day and channel, in microseconds."""
    group_keys = ["event_date", "source_platform"]
    lags = transactions.filter(F.col("ingestion_timestamp").isNotNull()).withColumns(
        {
            "event_date": utc_date("timestamp"),
            "lag": F.unix_micros("ingestion_timestamp") - F.unix_micros("timestamp"),
        }
    )
    totals = lags.groupBy(*group_keys).agg(
        F.count("*").alias("txn_count"),
        F.max("lag").alias("max_lag_us"),
        F.count_if(is_late()).alias("late_count"),
    )
    return (
        union_all([totals, exact_percentiles(lags, group_keys, "lag", LAG_PERCENTILES)])
        .groupBy(*group_keys)
        .agg(
            F.max("txn_count").alias("txn_count"),
            *(
                F.max(F.when(F.col("percent") == p, F.col("lag"))).alias(f"p{p}_lag_us")
                for p in LAG_PERCENTILES
            ),
            F.max("max_lag_us").alias("max_lag_us"),
            F.max("late_count").alias("late_count"),
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null and exact distinct counts per column, plus empty counts and max length for strings.

    A single scan unpivots the table into (column, value) pairs. The shuffle is keyed on both, so no
    single task has to process all of a column's values.
    """
    string_values = [
        (
            F.unix_micros(c.name)
            if isinstance(c.dataType, TimestampType)
            else F.col(c.name)
        ).cast("string")
        for c in df.schema
    ]
    unpivoted_df = df.select(
        F.posexplode(F.array(*string_values)).alias("position", "value")
    )
    value_counts = unpivoted_df.groupBy("position", "value").count()
    column_stats = value_counts.groupBy("position").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("count"))).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.sum(F.when(F.col("value") == "", F.col("count"))).alias("empty_count"),
        F.max(F.length("value")).alias("max_length"),
    )
    columns_df = df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(F.lit(df.columns)).alias("position", "column_name")
    )
    is_string = F.col("column_name").isin(
        [c.name for c in df.schema if isinstance(c.dataType, StringType)]
    )
    return columns_df.join(column_stats, "position", "left").select(
        "column_name",
        *(
            F.zeroifnull(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ),
        F.when(is_string, F.zeroifnull("empty_count")).alias("empty_count"),
        F.when(is_string, F.col("max_length")).alias("max_length"),
    )
