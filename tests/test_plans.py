"""Tests for query plan properties that matter at scale but are not visible in results on small datasets."""

import re
import uuid

import pytest
from pyspark.sql import functions as F

from tellerflow.catalog import QUERIES
from tellerflow.functions.times import TimeWindow
from tellerflow.operators.constraints import reject_orphans
from tellerflow.operators.keyed import exclude_existing_keys
from tellerflow.plans.sketches.distinct import build_daily_sketches
from tellerflow.plans.warehouse.star import with_contact
from tellerflow.schemas import TRANSACTIONS
from tellerflow.session import SKEW_SETTINGS, default_settings
from tellerflow.sources import scratch
from tellerflow.sources.dataset import Dataset
from tellerflow.sources.tables import MonthlyTable
from tests.awkward import write_data_folder
from tests.compare import explain_plan
from tests.rows import transaction

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_read_window_prunes_partitions_and_pushes_down_filters(spark, folder, data_dir):
    table = MonthlyTable(folder / "transactions", TRANSACTIONS, zone="Asia/Bangkok")
    table.append(Dataset(spark, data_dir).transactions)
    plan = explain_plan(
        table.read_window(
            TimeWindow.between("2025-11-30T17:00:00Z", "2025-11-30T17:05:00Z")
        )
    )
    assert re.search(
        r"PartitionFilters: .*year_month#\d+ >= 202512.*year_month#\d+ <= 202512", plan
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(timestamp.*LessThan\(timestamp", plan
    )


def test_small_batch_prefilters_history_before_any_shuffle(spark, data_dir):
    dataset = Dataset(spark, data_dir)
    with default_settings(spark, NO_AUTOMATIC_BROADCAST):
        plan = explain_plan(
            exclude_existing_keys(
                dataset.read("pending_txns"), dataset.transactions, ["event_id"]
            ),
            "simple",
        )
    join_subplan = plan[plan.index("BroadcastHashJoin") :]
    assert (
        "stored_txns" in join_subplan
        and "Exchange hashpartitioning" not in join_subplan
    )
    assert set(re.findall(r"ReadSchema: (\S+)", join_subplan)) == {
        "struct<event_id:string>"
    }


def count_rows_scanned(spark, action) -> int:
    """Run ``action`` and return the number of rows its tasks read from files, according to Spark's listener metrics."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(status_store.lastStageAttempt(stage).inputRecords() for stage in stages)


def test_rows_scanned_for_fixed_batch_stay_constant_as_history_grows(spark, folder):
    def make_events(start: int, end: int, num_partitions: int):
        columns = F.md5(F.col("id").cast("string")).alias(
            "event_id"
        ), F.timestamp_seconds(F.lit(0)).alias("timestamp")
        return spark.range(start, end, numPartitions=num_partitions).select(*columns)

    table = MonthlyTable(folder / "transactions", TRANSACTIONS)
    rows_scanned = []
    batch_df = spark.createDataFrame(make_events(-950, 50, 1).toArrow())
    for start, end in ((0, 30_000), (30_000, 300_000)):
        table.append(make_events(start, end, (end - start) // 10_000))
        rows_scanned.append(
            count_rows_scanned(spark, lambda: table.absent(batch_df).collect())
        )
    assert (
        rows_scanned[0] == rows_scanned[1] <= 10_000
        and table.absent(batch_df).count() == 950
    )


@pytest.fixture
def plain_session(spark):
    """Return a session without the library's skew join settings."""
    session = spark.newSession()
    for name in SKEW_SETTINGS:
        session.conf.unset(name)
    return session


@pytest.mark.parametrize("join", [with_contact, reject_orphans])
def test_customer_join_splits_skewed_partition_when_broadcast_is_disabled(
    plain_session, join
):
    spark = plain_session
    skewed_df = spark.range(90_000, numPartitions=8).select(
        F.expr("CAST(if(id % 3 = 0, 0, id) AS STRING)").alias("customer_id"),
        F.uuid().alias("reason"),
    )
    customers_df = spark.range(90_000).selectExpr(
        "CAST(id AS STRING) AS customer_id", "'n' AS name", "'e' AS email"
    )
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100KB",
    }
    with default_settings(spark, NO_AUTOMATIC_BROADCAST | low_skew_thresholds):
        # By default, Spark skips skew join optimization when the result is grouped by the join key.
        joined_df = (
            join(skewed_df, customers_df)
            .groupBy("customer_id")
            .agg(F.count("*").alias("rows"), F.max(F.struct("*")))
        )
        assert sum(joined_df.toArrow()["rows"].to_pylist()) == 90_000
    assert "skew=true" in explain_plan(joined_df, "simple")


@pytest.fixture(scope="module")
def one_customer_dir(tmp_path_factory) -> str:
    txn_types = ("PURCHASE", "P2P_TRANSFER")
    rows = [
        transaction(str(i), i, device_id=str(i), transaction_type=txn_types[i % 2])
        for i in range(400)
    ]
    rows = [{**row, "source_platform": "Mobile App"} for row in rows]
    return write_data_folder(
        tmp_path_factory.mktemp("one-customer"), {"stored_txns": rows}
    )


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if ".signals." in query.__module__]
)
def test_signal_queries_salt_hot_keys_and_avoid_python_udfs(
    spark, one_customer_dir, name
):
    plan = explain_plan(QUERIES[name](spark, one_customer_dir))
    assert re.search(r"hashpartitioning\(_salt\S+ _slice", plan)
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition|Python", plan)


@pytest.mark.parametrize("name", ["missed_transactions", "run_window_gaps"])
def test_time_ranges_are_matched_by_equi_joins(spark, awkward_dir, name):
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition",
        explain_plan(QUERIES[name](spark, awkward_dir)),
    )


@pytest.mark.parametrize("name", ["review_sample", "top_flagged_customers"])
def test_window_group_limit_applies_before_shuffle(spark, data_dir, name):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        explain_plan(QUERIES[name](spark, data_dir), "simple"),
    )


def test_daily_sketches_use_two_stage_aggregation(spark, data_dir):
    plan = explain_plan(
        build_daily_sketches(Dataset(spark, data_dir).transactions), "simple"
    )
    assert [
        keys.count("#")
        for keys in re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    ] == [1, 2]


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.tellerflow.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.get_checkpoint_root(spark)


def test_default_settings_respect_session_config_and_revert_on_exit(spark):
    with default_settings(
        spark,
        {"spark.sql.shuffle.partitions": "999", "spark.sql.files.openCostInBytes": "1"},
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") != "999"
        assert spark.conf.get("spark.sql.files.openCostInBytes") == "1"
    assert spark.conf.get("spark.sql.files.openCostInBytes") != "1"
