"""Boundary tests for the fraud signals, using inputs small enough to verify by hand."""

from decimal import Decimal

from tellerflow.functions.times import HOUR
from tellerflow.plans.signals.behaviour import (
    compute_recent_activity,
    find_amount_outliers,
)
from tellerflow.plans.signals.pairs import find_pass_through_transfers
from tests.rows import transaction, make_transaction_df, values


def test_recent_activity_includes_window_start_and_excludes_same_timestamp(spark):
    offsets = {
        "over a day": -86400.000001,
        "a day": -86400,
        "an hour": -3600,
        "tied": 0,
        "now": 0,
    }
    rows = [transaction(event_id, seconds) for event_id, seconds in offsets.items()] + [
        transaction("euro", -1, currency="EUR")
    ]
    activity_df = compute_recent_activity(make_transaction_df(spark, rows)).filter(
        "event_id = 'now'"
    )
    assert values(activity_df, "count_1h", "count_24h", "amount_24h", "gap_us") == [
        (2, 3, Decimal(241), 1_000_000)
    ]


def test_amount_outlier_must_strictly_exceed_threshold(spark):
    baseline = Decimal("123456789012345.6789")
    amounts = {"equal": baseline * 5, "above": baseline * 5 + Decimal("0.0001")}
    rows = [transaction(f"usual {i}", amount=baseline) for i in range(3)]
    rows += [
        transaction(event_id, 1, amount=amount) for event_id, amount in amounts.items()
    ]
    assert values(
        find_amount_outliers(make_transaction_df(spark, rows), min_history=3, factor=5),
        "event_id",
    ) == ["above"]


def test_pass_through_matches_only_latest_incoming_transfer(spark):
    def make_transfer(
        event_id: str,
        seconds: float,
        amount: str,
        payer: str = "mule",
        payee: str = "out",
    ) -> dict:
        fields = {
            "from_account": payer,
            "to_account": payee,
            "transaction_type": "P2P_TRANSFER",
        }
        return transaction(event_id, seconds, amount=Decimal(amount), **fields)

    rows = [
        make_transfer("older", -9, "50", "in", "mule"),
        make_transfer("latest", 0, "100", "in", "mule"),
        make_transfer("fits the older", 1, "50"),
        make_transfer("too little", 1, "89.9999"),
        make_transfer("just enough", 1, "90"),
        make_transfer("just in time", 3600, "100"),
        make_transfer("too late", 3600.000001, "100"),
    ]
    matches_df = find_pass_through_transfers(
        make_transaction_df(spark, rows), HOUR, Decimal("0.9")
    )
    assert values(matches_df, "out_event_id", "in_event_id") == [
        ("just enough", "latest"),
        ("just in time", "latest"),
    ]
