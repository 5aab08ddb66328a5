"""Tests for the CLI commands, chained as an operator would run them."""

import shlex

import pytest

from tellerflow.cli import parse_arguments
from tests.rows import values


@pytest.fixture
def tellerflow(spark):
    def run_command(command: str) -> None:
        args = parse_arguments(shlex.split(command))
        args.run(spark, args)

    return run_command


def test_end_to_end_from_feeds_to_warehouse_resync(
    spark, tellerflow, data_root, tmp_path
):
    input_dir = data_root / "sf0.001"
    work_dir = tmp_path
    store = f"--store {work_dir}/store"
    warehouse = f"--warehouse {work_dir}/warehouse"

    def read_event_ids(table: str) -> list[str]:
        return values(
            spark.read.schema("event_id string").parquet(f"{work_dir}/{table}"),
            "event_id",
        )

    tellerflow(f"setup {store} {warehouse}")
    feeds = f"--feed 'Mobile App={input_dir}/mobile_feed.parquet' --feed ATM={input_dir}/atm_feed.parquet"
    tellerflow(f"publish {feeds} --sink {work_dir}/raw --state {work_dir}/publisher")
    tellerflow(
        f"relay --source {work_dir}/raw --sink {work_dir}/archive --state {work_dir}/relay"
    )
    tellerflow(
        f"score --source {work_dir}/archive --sink {work_dir}/scored --state {work_dir}/scorer --probability 0.2"
    )
    tellerflow(f"load --source {work_dir}/scored {store} --state {work_dir}/loader")
    assert read_event_ids("store/transactions") == []

    tellerflow(
        f"register --signups {input_dir}/bank_customers.parquet {store} --state {work_dir}/signups"
    )
    tellerflow(f"replay {store} --state {work_dir}/loader")
    stored_ids = read_event_ids("store/transactions")
    tellerflow(
        f"etl {store} {warehouse} --start 2026-01-01T00:00:00Z --end 2026-01-05T00:00:00Z"
    )
    assert set() < set(read_event_ids("warehouse/fact_txn_events")) < set(stored_ids)

    tellerflow(f"arrivals {store} {warehouse} --state {work_dir}/cursor")
    for command in (f"etl {store}", f"backfill {store}", "compact", f"resync {store}"):
        tellerflow(f"{command} {warehouse}")
    tellerflow(f"flow --source {work_dir}/raw {store} --state {work_dir}/flow")
    assert (
        read_event_ids("warehouse/fact_txn_events")
        == read_event_ids("flow/warehouse/fact_txn_events")
        == stored_ids
    )


def test_resync_rejects_missing_store(tellerflow, tmp_path):
    with pytest.raises(SystemExit, match="no transactions table"):
        tellerflow(
            f"resync --store {tmp_path}/mistyped --warehouse {tmp_path}/warehouse"
        )


def test_query_applies_known_parameters_and_rejects_unknown_ones(
    spark, tellerflow, data_dir, tmp_path
):
    tellerflow(
        f"query approx_amount_quantiles --data {data_dir} --set percents=10,90 --output {tmp_path}/out"
    )
    assert set(values(spark.read.parquet(f"{tmp_path}/out"), "percentile")) == {10, 90}
    with pytest.raises(SystemExit, match="takes within, not size"):
        tellerflow(f"query double_charges --data {data_dir} --set size=3")


@pytest.mark.parametrize(
    "line, option",
    [
        ("score --source raw --sink scored --state state --max-rows 5", "--max-rows"),
        ("publish --feed ATM=feed --sink raw --state state --max-rows 5", "--max-rows"),
        ("flow --source raw --store store --state state --max-rows 5", "--max-rows"),
        (
            "relay --source kafka://one:9092/raw --sink archive --state state --max-files 5",
            "--max-files",
        ),
        (
            "setup --store store --warehouse jdbc:postgresql://example.invalid/star --stable-times",
            "--stable-times",
        ),
        ("compact --warehouse jdbc:postgresql://example.invalid/star", "--warehouse"),
    ],
)
def test_rejects_inapplicable_options(tellerflow, line, option):
    with pytest.raises(SystemExit, match=f"{option} does not apply"):
        tellerflow(line)
