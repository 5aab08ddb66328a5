"""Behavioural signals that compare each transaction with the customer's history."""

from __future__ import annotations

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerflow.functions.payments import is_from_mobile_device
from tellerflow.functions.text import location_key
from tellerflow.functions.times import DAY, HOUR, to_micros
from tellerflow.operators.history import (
    greatest,
    total,
    with_history_aggregates,
    with_previous_event,
)
from tellerflow.operators.keyed import first_per_key
from tellerflow.schemas import EVENT_ORDER, MONEY_TOTAL
from tellerflow.sources.scratch import materialize


def compute_recent_activity(transactions: DataFrame) -> DataFrame:
    """For each transaction, compute the customer's 1h and 24h counts, 24h amount and time since the previous one.

    Spark recomputes a sliding frame for every row, which is quadratic for a high-volume customer.
    Instead, each transaction emits a positive delta at its event time and a negative delta when it
    expires from each window, so every windowed aggregate becomes a running total.
    """

    def build_delta(offset: timedelta, hourly: int, daily: int) -> Column:
        effective_at = F.unix_micros("timestamp") + to_micros(offset)
        return F.struct(
            effective_at.alias("at"),
            F.lit(hourly).alias("hourly"),
            F.lit(daily).alias("daily"),
        )

    deltas = F.array(
        build_delta(timedelta(0), 1, 1),
        build_delta(HOUR, -1, 0),
        build_delta(DAY, 0, -1),
    )
    is_event = F.col("hourly") == 1
    signed_amount = F.when(is_event, F.col("amount")).when(
        F.col("daily") == -1, -F.col("amount")
    )
    delta_rows = transactions.select(
        "event_id", "customer_id", "currency", "amount", F.inline(deltas)
    ).withColumn("event_id", F.when(is_event, F.col("event_id")))
    running_totals = with_history_aggregates(
        delta_rows,
        ["customer_id"],
        [F.col("at")],
        like=transactions.select("customer_id", F.unix_micros("timestamp").alias("at")),
        count_1h=total(F.col("hourly")),
        count_24h=total(F.col("daily")),
        amount_24h=total(signed_amount, per=["currency"]),
        latest=greatest(F.when(is_event, F.col("at"))),
    )
    return running_totals.filter(is_event).select(
        "event_id",
        "customer_id",
        "count_1h",
        "count_24h",
        F.col("amount_24h").cast(MONEY_TOTAL),
        (F.col("at") - F.col("latest")).alias("gap_us"),
    )


def find_amount_outliers(
    transactions: DataFrame, min_history: int, factor: float
) -> DataFrame:
    """Find positive amounts above ``factor`` times the customer's historical mean in the same currency."""
    with_history = with_history_aggregates(
        transactions.filter(F.col("amount") > 0).select(
            "event_id", "customer_id", "currency", "amount", "timestamp"
        ),
        ["customer_id", "currency"],
        [F.unix_micros("timestamp")],
        history_count=total(F.lit(1)),
        history_sum=total(F.col("amount")),
    )
    # Cross-multiply to avoid rounding the mean.
    ratio = Fraction(str(factor))
    is_outlier = (
        F.col("amount") * F.col("history_count") * ratio.denominator
        > F.col("history_sum") * ratio.numerator
    )
    return with_history.filter(
        (F.col("history_count") >= min_history) & is_outlier
    ).select(
        "event_id",
        "customer_id",
        "currency",
        "amount",
        "history_count",
        (F.col("history_sum").cast("double") / F.col("history_count")).alias(
            "history_mean"
        ),
    )


def find_device_changes(transactions: DataFrame) -> DataFrame:
    """Find a customer's first use of each additional mobile device, with the device's prior customer count.

    Devices per customer and customers per device are the same running count with different partition
    keys, so both are computed in one pass.
    """
    keys = ["customer_id", "device_id"]
    first_uses = materialize(
        first_per_key(
            transactions.filter(is_from_mobile_device()).select(*keys, *EVENT_ORDER),
            keys,
            EVENT_ORDER,
        ),
        "first-uses",
    )
    exploded = first_uses.select(
        "*", F.posexplode(F.array(*keys)).alias("end", "owner")
    )
    ranked = with_history_aggregates(
        exploded,
        ["end", "owner"],
        [F.unix_micros("timestamp")],
        earlier=total(F.lit(1)),
    )
    counts = (
        F.max(F.when(F.col("end") == key_index, F.col("earlier"))).alias(name)
        for key_index, name in enumerate(("known_devices", "earlier_customers"))
    )
    return (
        ranked.groupBy(*keys, "event_id", "timestamp")
        .agg(*counts)
        .filter(F.col("known_devices") > 0)
    )


def find_rapid_location_changes(
    transactions: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Find transactions made within ``max_gap`` of the customer's previous one but from a different location."""
    with_location = transactions.filter(F.trim("location") != "").select(
        "customer_id", "location", *EVENT_ORDER
    )
    location_changed = location_key("location") != location_key("previous.location")
    return (
        with_previous_event(with_location, ["customer_id"], ["location"])
        .filter((F.col("gap_us") <= to_micros(max_gap)) & location_changed)
        .select(
            "event_id",
            "customer_id",
            "location",
            F.col("previous.event_id").alias("previous_event_id"),
            F.col("previous.location").alias("previous_location"),
            "gap_us",
        )
    )
