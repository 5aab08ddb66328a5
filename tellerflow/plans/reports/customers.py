"""Customer-level and account-level reports.

Transactions are aggregated before any window or join to limit skew: a high-volume customer or account
contributes at most one row per day to a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerflow.functions.flags import activity_counts, is_suspicious
from tellerflow.functions.money import sum_money
from tellerflow.functions.text import is_non_empty
from tellerflow.functions.times import DAY, utc_date, window_index, year_month
from tellerflow.operators.keyed import top_n_per_key
from tellerflow.plans.reports.volume import generate_day_range
from tellerflow.plans.warehouse.star import with_contact

ACTIVITY_WINDOW_DAYS = (1, 7, 28)


def get_top_flagged_customers(
    transactions: DataFrame, customers: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` customers by total flagged amount for each month and currency."""
    flagged_totals = (
        transactions.filter(is_suspicious())
        .groupBy(year_month("timestamp").alias("year_month"), "currency", "customer_id")
        .agg(
            F.count("*").alias("suspicious_count"),
            sum_money("amount").alias("suspicious_amount"),
        )
    )
    top_customers = top_n_per_key(
        flagged_totals,
        ["year_month", "currency"],
        [F.desc("suspicious_amount"), "customer_id"],
        top_n,
    )
    return with_contact(top_customers, customers).select(
        "year_month",
        "currency",
        "place",
        "customer_id",
        "name",
        "email",
        "suspicious_count",
        "suspicious_amount",
    )


def summarise_customers(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Summarise activity, flags, distinct counts and most used platform per customer, including inactive ones."""
    by_platform = transactions.groupBy("customer_id", "source_platform").agg(
        *activity_counts(),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    platform_sort_key = F.when(
        F.col("source_platform").isNotNull(),
        F.struct(-F.col("txn_count"), "source_platform"),
    )
    activity = by_platform.groupBy("customer_id").agg(
        F.sum("txn_count").alias("txn_count"),
        F.sum("suspicious_count").alias("suspicious_count"),
        F.min("first_timestamp").alias("first_timestamp"),
        F.max("last_timestamp").alias("last_timestamp"),
        F.min(platform_sort_key)["source_platform"].alias("usual_platform"),
    )
    distinct_columns = {
        "active_days": window_index("timestamp", DAY).cast("string"),
        "device_count": F.col("device_id"),
        "location_count": F.col("location"),
    }
    distinct_counts = (
        transactions.select(
            "customer_id",
            F.posexplode(F.array(*distinct_columns.values())).alias("kind", "value"),
        )
        .filter(is_non_empty("value"))
        .distinct()
        .groupBy("customer_id")
        .agg(
            *(
                F.count_if(F.col("kind") == index).alias(name)
                for index, name in enumerate(distinct_columns)
            )
        )
    )
    return (
        customers.join(activity, "customer_id", "left")
        .join(distinct_counts, "customer_id", "left")
        .select(
            "customer_id",
            "name",
            "txn_count",
            "suspicious_count",
            "first_timestamp",
            "last_timestamp",
            *distinct_columns,
            "usual_platform",
        )
        .fillna(0)
    )


def count_active_customers(transactions: DataFrame) -> DataFrame:
    """Return exact daily counts of new customers and of those active in each ``ACTIVITY_WINDOW_DAYS`` window.

    On any date, only a customer's most recent active day is counted. Each active day therefore
    contributes until the next one, which avoids collecting sets of customers.
    """
    max_window_days = max(ACTIVITY_WINDOW_DAYS)
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    active_days = (
        transactions.select("customer_id", window_index("timestamp", DAY).alias("day"))
        .distinct()
        .select(
            "day",
            F.least(
                F.lead("day").over(customer_window) - F.col("day"),
                F.lit(max_window_days),
            ).alias("lasts"),
            F.lag("day").over(customer_window).isNull().alias("is_first"),
        )
    )
    exploded_days = (
        active_days.groupBy("day", "lasts", "is_first")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("lasts") - 1)))
    )
    conditions = {
        f"active_{window_days}d": F.col("age") < window_days
        for window_days in ACTIVITY_WINDOW_DAYS
    }
    conditions["new_customers"] = F.col("is_first") & (F.col("age") == 0)
    counts = exploded_days.groupBy((F.col("day") + F.col("age")).alias("day")).agg(
        *(
            F.sum(F.when(condition, F.col("count"))).alias(name)
            for name, condition in conditions.items()
        )
    )
    return (
        generate_day_range(transactions)
        .join(counts, "day", "left")
        .select(
            F.date_from_unix_date(F.col("day").cast("int")).alias("event_date"),
            *conditions,
        )
        .fillna(0)
    )


def compute_account_flows(transactions: DataFrame) -> DataFrame:
    """Compute daily inflow, outflow and running net position per account and currency."""
    entries = transactions.select(
        F.posexplode(F.array("from_account", "to_account")).alias("side", "account"),
        "currency",
        utc_date("timestamp").alias("event_date"),
        "amount",
    )
    daily_flows = (
        entries.filter(is_non_empty("account"))
        .groupBy("account", "currency", "event_date")
        .agg(
            sum_money(F.when(F.col("side") == 1, F.col("amount"))).alias("inflow"),
            sum_money(F.when(F.col("side") == 0, F.col("amount"))).alias("outflow"),
        )
    )
    running_window = Window.partitionBy("account", "currency").orderBy("event_date")
    return daily_flows.withColumn(
        "running_net", F.sum(F.col("inflow") - F.col("outflow")).over(running_window)
    )
