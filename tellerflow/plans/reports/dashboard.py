"""Dashboard reports that query the star schema directly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerflow.functions.flags import activity_counts, rollup_activity_counts
from tellerflow.functions.money import sum_money
from tellerflow.functions.times import TimeWindow, utc_date, utc_hour
from tellerflow.schemas import DIM_TIME
from tellerflow.sources.tables import MonthlyTable, Table


def volume_by_weekday(
    facts: MonthlyTable, dim_time: Table, period: TimeWindow
) -> DataFrame:
    """Aggregate counts and amounts in ``period`` by currency and the time dimension's year, month and weekday.

    Only the period's monthly partitions are read, and facts are pre-aggregated by hour before the join.
    """
    hourly = (
        facts.read_window(period)
        .groupBy(
            utc_date("timestamp").alias("full_date"),
            utc_hour("timestamp").alias("hour_of_day"),
            "currency",
        )
        .agg(*activity_counts(), F.sum("amount").alias("amount"))
    )
    return (
        hourly.join(dim_time.read(), list(DIM_TIME.key))
        .groupBy("year", "month", "day_of_week", "currency")
        .agg(*rollup_activity_counts(), sum_money("amount").alias("total_amount"))
    )
