"""Approximate distinct counts over any period, using one HyperLogLog sketch per day and column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType

from tellerflow.functions.text import null_if_empty
from tellerflow.functions.times import utc_date
from tellerflow.schemas import LONG, build_schema
from tellerflow.session import get_parallelism

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

DISTINCT_COUNT_COLUMNS = {
    "customer_count": "customer_id",
    "device_count": "device_id",
    "location_count": "location",
}
DAILY_SKETCH_SCHEMA = build_schema(
    event_date=DateType(),
    txn_count=LONG,
    **dict.fromkeys(DISTINCT_COUNT_COLUMNS, BinaryType()),
)


def build_daily_sketches(transactions: DataFrame) -> DataFrame:
    """Build one ``DAILY_SKETCH_SCHEMA`` row per day. Late-arriving transactions may add more rows for a day.

    Sketches are merged in two stages so that no task receives a sketch from every input split.
    """
    merge_bucket = F.spark_partition_id() % get_parallelism(transactions.sparkSession)
    partial_sketches = transactions.groupBy(
        utc_date("timestamp").alias("event_date"), merge_bucket
    ).agg(
        F.count("*").alias("txn_count"),
        *(
            F.hll_sketch_agg(null_if_empty(column), HLL_LG_CONFIG_K).alias(name)
            for name, column in DISTINCT_COUNT_COLUMNS.items()
        ),
    )
    return partial_sketches.groupBy("event_date").agg(
        F.sum("txn_count").alias("txn_count"),
        *(F.hll_union_agg(name).alias(name) for name in DISTINCT_COUNT_COLUMNS),
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate daily, monthly and overall distinct counts using only the daily sketches."""
    day = F.col("event_date").cast("string")
    labels = {"day": day, "month": F.left(day, F.length(day) - 3), "all": F.lit("all")}
    periods = (
        F.struct(F.lit(grain).alias("grain"), label.alias("period_label"))
        for grain, label in labels.items()
    )
    return (
        sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_label")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in DISTINCT_COUNT_COLUMNS
            ),
        )
    )
