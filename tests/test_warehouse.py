"""Test warehouse contents after loads, reruns, crashes and repairs."""

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tellerflow.functions.times import TimeWindow
from tellerflow.plans.warehouse.arrivals import LoadCursor
from tellerflow.plans.warehouse.star import to_facts
from tellerflow.schemas import (
    CUSTOMERS,
    FACTS,
    RUN_LOG_SCHEMA,
    SIGNUP_SCHEMA,
    TRANSACTIONS,
)
from tellerflow.sources.dataset import Dataset
from tellerflow.sources.folders import Folder
from tellerflow.sources.journal import ENTRIES_PER_PAGE
from tellerflow.sources.scratch import get_checkpoint_root
from tellerflow.sources.tables import MonthlyTable
from tests.rows import (
    timestamp_at,
    make_customer_df,
    run,
    transaction,
    make_transaction_df,
    values,
)

ALL_TIME_WINDOW = TimeWindow(timestamp_at(days=-400), timestamp_at(days=400))


@pytest.fixture
def history(spark):
    return make_transaction_df(
        spark,
        [
            transaction("b", 0.0019, device_id="second"),
            transaction("a", 0.0019, device_id=None),
            transaction(
                "c", 300, customer_id="C2", location=None, fraud_status="suspicious"
            ),
            transaction(
                "d", 899, customer_id="unknown", location="", transaction_type=None
            ),
        ],
    )


@pytest.fixture
def odd_events(spark):
    """Return edge-case transactions.

    Includes near-identical strings, a timestamp tie, a duplicate row, and types,
    statuses and a date that appear only in rows containing nulls.
    """
    return make_transaction_df(
        spark,
        [
            transaction("b", source_platform="tied", fraud_detection_reason="tied"),
            *[transaction("a", authentication_method=None, fraud_status="Clean")] * 2,
            transaction(
                "c",
                -1,
                transaction_type=None,
                fraud_status="held",
                fraud_detection_reason="first",
            ),
            transaction(
                "d",
                1,
                transaction_type="",
                fraud_status="held",
                fraud_detection_reason="second",
            ),
            transaction(
                None, 1, transaction_type="", fraud_status=None, is_international=None
            ),
            transaction(
                "e",
                transaction_type="PURCHASE ",
                fraud_status=None,
                timestamp=None,
                customer_id=None,
            ),
            transaction(
                "f",
                transaction_type=None,
                fraud_status=None,
                timestamp=timestamp_at(days=90),
                location=None,
            ),
            transaction("g", timestamp=timestamp_at(days=91)),
        ],
    )


@pytest.fixture
def customers(spark):
    return make_customer_df(spark, "C1", "C2", "idle")


def list_partition_files(table: MonthlyTable, year_month: int) -> set[str]:
    return {
        path.name
        for path in Path(table.folder.path, f"year_month={year_month}").glob(
            "*.parquet"
        )
    }


@pytest.mark.parametrize("clustered", [False, True])
def test_fact_files_are_partitioned_by_local_month_and_sorted_by_event_id(
    spark, folder, data_dir, clustered
):
    table = MonthlyTable(folder / "facts", FACTS, zone="Asia/Bangkok")
    facts_df = to_facts(Dataset(spark, data_dir).transactions)
    assert (
        table.append(table.clustered(facts_df) if clustered else facts_df)
        == facts_df.count()
    )
    rows_by_file = {
        path: pq.read_table(path).to_pandas()
        for path in Path(table.folder.path).glob("*/*.parquet")
    }
    assert sum(map(len, rows_by_file.values())) == facts_df.count()
    for path, rows in rows_by_file.items():
        assert rows.event_id.is_monotonic_increasing
        assert set(
            rows.timestamp.dt.tz_convert("Asia/Bangkok").dt.strftime("year_month=%Y%m")
        ) == {path.parent.name}


@pytest.mark.parametrize(
    "stable_times, expected", [(False, ["new"]), (True, ["moved", "new"])]
)
def test_existing_event_lookup_is_pruned_only_with_stable_times(
    spark, folder, stable_times, expected
):
    other_month_txns = {
        event_id: transaction(event_id, timestamp=timestamp_at(days=90))
        for event_id in ("inherited", "moved")
    }
    inherited_df = make_transaction_df(spark, [other_month_txns["inherited"]])
    table = MonthlyTable(
        folder / "facts", FACTS, inherited_df, stable_times=stable_times
    )
    table.append(
        make_transaction_df(
            spark,
            [transaction("first"), transaction("last", 9), other_month_txns["moved"]],
        )
    )
    incoming_txns = [
        *map(transaction, ("first", "inherited", "moved", "new")),
        transaction("last", 9),
    ]
    assert (
        values(table.absent(make_transaction_df(spark, incoming_txns)), "event_id")
        == expected
    )


def test_load_cursor_reads_only_latest_journal_page(folder):
    cursor = LoadCursor(folder)
    for index in range(ENTRIES_PER_PAGE + 2):
        cursor.advance(
            {f"part-{prev_index}": prev_index for prev_index in range(index)},
            {f"part-{index}": index},
        )
    with patch.object(
        Folder, "read_bytes", autospec=True, side_effect=Folder.read_bytes
    ) as read_bytes_spy:
        assert cursor.read() == {
            f"part-{index}": index for index in range(ENTRIES_PER_PAGE + 2)
        }
    assert read_bytes_spy.call_count == 2


def test_replace_months_rejects_table_with_inherited_rows(folder, history):
    with pytest.raises(ValueError):
        MonthlyTable(folder / "facts", FACTS, inherited=history).replace_months(
            [202511], history
        )
