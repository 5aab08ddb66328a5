"""Signals that match each transaction to a single related earlier transaction."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerflow.functions.payments import is_transfer
from tellerflow.functions.text import is_non_empty
from tellerflow.functions.times import to_micros
from tellerflow.operators.history import asof_join, with_previous_event
from tellerflow.schemas import EVENT_ORDER

DUPLICATE_PAYMENT_KEYS = (
    "customer_id",
    "from_account",
    "to_account",
    "transaction_type",
    "amount",
    "currency",
)


def find_duplicate_payments(transactions: DataFrame, max_gap: timedelta) -> DataFrame:
    """Find payments that duplicate an earlier one within ``max_gap`` under a different event ID."""
    with_previous = with_previous_event(
        transactions.select(*DUPLICATE_PAYMENT_KEYS, *EVENT_ORDER),
        DUPLICATE_PAYMENT_KEYS,
    )
    return with_previous.filter(F.col("gap_us") <= to_micros(max_gap)).select(
        "event_id",
        F.col("previous.event_id").alias("previous_event_id"),
        "customer_id",
        "amount",
        "currency",
        "gap_us",
    )


def match_refunds(transactions: DataFrame) -> DataFrame:
    """As-of join each refund to the customer's latest purchase with the same merchant and currency, if any."""

    def select_by_type(transaction_type: str, merchant_column: str) -> DataFrame:
        return transactions.filter(
            F.col("transaction_type") == transaction_type
        ).select(
            "event_id",
            "amount",
            "timestamp",
            "customer_id",
            "currency",
            F.col(merchant_column).alias("merchant"),
        )

    matched = asof_join(
        select_by_type("REFUND", "from_account"),
        select_by_type("PURCHASE", "to_account").filter(is_non_empty("merchant")),
        ["customer_id", "currency", "merchant"],
        F.unix_micros("timestamp"),
        inclusive=True,
    )
    return matched.select(
        "event_id",
        "customer_id",
        "amount",
        F.col("match.event_id").alias("purchase_event_id"),
        F.col("match.amount").alias("purchase_amount"),
        (F.col("amount") > F.col("match.amount")).alias("exceeds_purchase"),
    )


def find_pass_through_transfers(
    transactions: DataFrame, max_gap: timedelta, min_share: Decimal
) -> DataFrame:
    """Find transfers forwarding ``min_share`` to 100% of the account's latest incoming transfer within ``max_gap``."""
    transfers = transactions.filter(is_transfer() & (F.col("amount") > 0))
    outgoing, incoming = (
        transfers.select(
            "event_id",
            "amount",
            "timestamp",
            F.col(account_column).alias("account"),
            "currency",
        )
        for account_column in ("from_account", "to_account")
    )
    matched = asof_join(
        outgoing,
        incoming,
        ["account", "currency"],
        F.unix_micros("timestamp"),
        inclusive=False,
    ).select(
        F.col("event_id").alias("out_event_id"),
        F.col("match.event_id").alias("in_event_id"),
        "account",
        "currency",
        F.col("match.amount").alias("in_amount"),
        F.col("amount").alias("out_amount"),
        (F.unix_micros("timestamp") - F.unix_micros("match.timestamp")).alias("gap_us"),
    )
    is_amount_in_range = F.col("out_amount").between(
        F.col("in_amount") * min_share, F.col("in_amount")
    )
    return matched.filter((F.col("gap_us") <= to_micros(max_gap)) & is_amount_in_range)
