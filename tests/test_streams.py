"""Test that streaming results match the batch SQL regardless of batch boundaries and restarts."""

import os
import time
from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tellerflow.catalog import load_sql
from tellerflow.functions.flags import ChanceFlag
from tellerflow.operators.constraints import filter_accepted, filter_rejected
from tellerflow.plans.models.classifier import FraudModel
from tellerflow.plans.warehouse.star import with_contact
from tellerflow.schemas import (
    CUSTOMERS,
    LONG,
    MESSAGE_ORDER,
    MESSAGE_SCHEMA,
    REJECTED_MESSAGE_SCHEMA,
    TRANSACTIONS,
    build_schema,
)
from tellerflow.sources.batching import Batching
from tellerflow.sources.dataset import CHANNEL_FEEDS, TABLE_SCHEMAS, Dataset
from tellerflow.sources.folders import Folder
from tellerflow.sources.tables import ParquetTable
from tellerflow.sources.topics import (
    FolderTopic,
    KafkaTopic,
    Start,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from tellerflow.streaming.alerts import AlertFeed, ModelScorer
from tellerflow.streaming.customers import CustomerState, Sessionizer, VelocityAlerts
from tellerflow.streaming.dedup import Deduplicator, WindowTotals
from tellerflow.streaming.flow import StreamingPipeline
from tellerflow.streaming.relay import start_publisher, start_relay
from tellerflow.streaming.results import ResultTable, merge_latest_per_key
from tellerflow.streaming.reviews import ReviewMatcher
from tellerflow.streaming.scorer import FLAGGED_SCHEMA, Scorer, score_messages
from tests.awkward import generate_edge_case_tables, write_data_folder
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import (
    make_arrow_table,
    timestamp_at,
    make_customer_df,
    collect_dicts,
    make_df,
    make_message_df,
    make_messages,
    payload,
    make_raw_payload,
    values,
)

ARRIVAL_ORDER = {
    "raw_messages": MESSAGE_ORDER,
    "scored_messages": MESSAGE_ORDER,
    "pending_txns": ("arrival_seq",),
}
NUM_PARTS = 3


class IncrementalDataFolder:
    """A data folder whose tables are written incrementally in three parts."""

    def __init__(self, spark, base_dir: Path) -> None:
        self.tables = generate_edge_case_tables(seed=2)
        self.path = write_data_folder(base_dir / "data", {})
        self.data = Dataset(spark, self.path)
        self.folder = Folder(spark, str(base_dir / "service"))
        self.deliver_whole("bank_customers")

    def deliver_whole(self, table_name: str) -> None:
        self._write(table_name, self.tables.pop(table_name), "whole")

    def drive(self, run_stream) -> None:
        """Call ``run_stream`` after writing each part. Replay the second part's batch once by deleting its commit."""
        for part in range(NUM_PARTS):
            self._deliver(part)
            run_stream()
            if part == 1:
                self._forget_last_commits()
                run_stream()

    def _deliver(self, part: int) -> None:
        for table_name, rows in self.tables.items():
            sorted_rows = sorted(
                rows,
                key=lambda row: [
                    row[column] for column in ARRIVAL_ORDER.get(table_name, ())
                ],
            )
            part_rows = sorted_rows[
                len(rows) * part // NUM_PARTS : len(rows) * (part + 1) // NUM_PARTS
            ]
            self._write(table_name, part_rows, f"part-{part}")

    def _write(self, table_name: str, rows: list[dict], file_stem: str) -> None:
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS[table_name], rows),
            Path(self.data.folder(table_name).path, f"{file_stem}.parquet"),
        )

    def _forget_last_commits(self) -> None:
        """Delete each checkpoint's latest commit to simulate a crash between writing output and committing."""
        for commits_dir in Path(self.folder.path).rglob("checkpoint/commits"):
            last_batch_id = max(
                int(entry.name)
                for entry in commits_dir.iterdir()
                if entry.name.isdigit()
            )
            for file_name in (str(last_batch_id), f".{last_batch_id}.crc"):
                os.remove(commits_dir / file_name)

    def assert_matches(self, actual_df, query_name: str) -> None:
        assert_matches_sql(actual_df, self.path, load_sql(query_name))


@pytest.fixture
def arrivals(spark, tmp_path) -> IncrementalDataFolder:
    return IncrementalDataFolder(spark, tmp_path)


@pytest.mark.parametrize(
    "service_type, inputs, name",
    [
        (Deduplicator, ["pending_txns"], "stream_dedup"),
        (WindowTotals, ["pending_txns"], "stream_window_totals"),
        (VelocityAlerts, ["stored_txns"], "stream_velocity_alerts"),
        (Sessionizer, ["stored_txns"], "stream_sessions"),
        (CustomerState, ["stored_txns"], "stream_customer_state"),
        (ReviewMatcher, ["stored_txns", "fraud_reviews"], "stream_review_join"),
    ],
)
def test_stateful_services_match_batch_sql(arrivals, service_type, inputs, name):
    service = service_type(arrivals.folder)
    arrivals.drive(
        lambda: service.start(*map(arrivals.data.stream, inputs)).awaitTermination()
    )
    arrivals.assert_matches(service.read(), name)


def test_end_to_end_pipeline_matches_batch_sql(arrivals):
    pipeline = StreamingPipeline(
        arrivals.data.topic("raw_messages"),
        arrivals.data.customer_table,
        arrivals.folder,
    )
    arrivals.drive(pipeline.catch_up)
    facts_df = pipeline.warehouse.facts.read()
    dimensions = pipeline.warehouse.tables
    arrivals.assert_matches(
        with_contact(facts_df, dimensions["dim_customer"].read()), "raw_to_warehouse"
    )
    for key in ("location", "transaction_type", "fraud_status"):
        assert values(dimensions[f"dim_{key}"].read(), key) == values(
            facts_df.select(key).dropna().distinct(), key
        )


def test_streaming_scorer_matches_batch_scoring(arrivals):
    sink = FolderTopic(arrivals.folder / "scored")
    flag = ChanceFlag(0.3, seed=7)
    scorer = Scorer(arrivals.data.topic("raw_messages"), sink, arrivals.folder, flag)
    arrivals.drive(lambda: scorer.start().awaitTermination())
    batch_scored_df = score_messages(arrivals.data.read("raw_messages"), flag)
    assert_same_rows(
        sink.read(),
        filter_accepted(batch_scored_df).select(MESSAGE_SCHEMA.fieldNames()),
    )
    assert_same_rows(
        scorer.quarantine(),
        filter_rejected(batch_scored_df).select(REJECTED_MESSAGE_SCHEMA.fieldNames()),
    )
    suspicious_df = filter_accepted(batch_scored_df).filter(
        "fraud_status = 'suspicious'"
    )
    assert_same_rows(
        scorer.flagged(), suspicious_df.select(FLAGGED_SCHEMA.fieldNames())
    )


def test_alerts_match_batch_sql(arrivals):
    feed = AlertFeed(arrivals.folder)
    dataset = arrivals.data
    arrivals.drive(
        lambda: feed.start(
            dataset.topic("scored_messages"), dataset.customer_table
        ).awaitTermination()
    )
    arrivals.assert_matches(feed.read(), "stream_alerts")


def test_model_scorer_matches_batch_scoring(spark, arrivals, data_dir):
    training_data = Dataset(spark, data_dir)
    service = ModelScorer(arrivals.folder)
    model = FraudModel.train(
        training_data.transactions, training_data.read("fraud_reviews")
    )
    model.save(service.model_folder)
    arrivals.drive(
        lambda: service.start(arrivals.data.stream("pending_txns")).awaitTermination()
    )
    assert_same_rows(service.read(), model.score(arrivals.data.read("pending_txns")))


def test_publisher_writes_each_keyed_row_exactly_once(arrivals):
    sink = FolderTopic(arrivals.folder / "raw")
    dataset = arrivals.data
    feeds = {
        platform: dataset.stream(table_name)
        for platform, table_name in CHANNEL_FEEDS.items()
    }
    arrivals.drive(
        lambda: start_publisher(feeds, sink, arrivals.folder).awaitTermination()
    )
    partition_offsets = values(sink.read(), "msg_partition", "msg_offset")
    keyed_row_count = sum(
        feed_df.dropna(subset="customer_id").count()
        for feed_df in dataset.feeds.values()
    )
    assert len(set(partition_offsets)) == len(partition_offsets) == keyed_row_count


def write_message_files(
    topic: FolderTopic, subdir: str, message_batches: list[list[dict]]
) -> None:
    """Write one file per batch, with increasing modification times regardless of message order."""
    directory = Path(topic.folder.path, subdir)
    directory.mkdir(parents=True, exist_ok=True)
    for rows in message_batches:
        pq.write_table(
            make_arrow_table(MESSAGE_SCHEMA, rows),
            directory / f"{rows[0]['msg_offset']}.parquet",
        )
        time.sleep(0.02)


@pytest.mark.parametrize(
    "max_files, deliveries",
    [(1, ("first", "second")), (2, ("", "")), (99, ("a b", "c%20"))],
)
def test_deduplication_keeps_first_record_regardless_of_batch_size(
    spark, folder, max_files, deliveries
):
    messages = make_messages(
        make_raw_payload(event_id, amount=amount)
        for event_id, amount in zip("aabbac", range(1, 7))
    )
    raw_topic = FolderTopic(folder / "raw")
    customers_df = make_customer_df(spark, "C1")
    write_message_files(
        raw_topic,
        deliveries[0],
        [[messages[3]], [messages[1]], [messages[2], messages[0]]],
    )
    write_message_files(raw_topic, deliveries[1], [[messages[5]], [messages[4]]])
    pipeline = StreamingPipeline(
        raw_topic,
        ParquetTable(folder / "customers", CUSTOMERS, inherited=customers_df),
        folder / "flow",
    )
    pipeline.catch_up(max_files)
    assert values(pipeline.warehouse.facts.read(), "event_id", "amount") == [
        ("a", 1),
        ("b", 3),
        ("c", 6),
    ]
    assert values(pipeline.scored.read(), "msg_offset") == list(range(6))
    assert sum(values(pipeline.loader.counts(), "attempted")) == 6


def test_subscribe_rejects_unsupported_batch_limits(spark, folder):
    with pytest.raises(ValueError, match="max_files and not max_rows"):
        FolderTopic(folder).subscribe(folder / "state", Batching(max_rows=10))
    with pytest.raises(ValueError, match="max_rows and not max_files"):
        KafkaTopic(spark, "one:9092", "raw").subscribe(
            folder / "state", Batching(max_files=10)
        )


def test_publish_scans_topic_only_if_populated_externally(spark, folder):
    topic = FolderTopic(folder / "raw")
    without_offsets_df = make_message_df(spark, [b"{}"] * 2).select(
        "msg_key", "payload"
    )
    write_message_files(topic, "foreign", [make_messages([b"{}"], first_offset=70)])
    topic.publish(without_offsets_df, "first")
    with patch.object(FolderTopic, "read", side_effect=AssertionError):
        topic.publish(make_message_df(spark, [b"{}"], first_offset=5), "relayed")
        topic.publish(without_offsets_df.limit(0), "empty")
        topic.publish(without_offsets_df, "second")
    offsets = values(topic.read(), "msg_offset")
    assert offsets[:3] == [5, 70, 71] and len(set(offsets)) == 6


def test_latest_starting_offsets_skip_only_preexisting_messages(spark, folder):
    source = FolderTopic(folder / "source")
    sink = FolderTopic(folder / "sink")
    for offset in range(3):
        source.publish(
            make_message_df(
                spark, [make_raw_payload("e", customer_id=f"C{offset}")], offset
            ),
            f"part-{offset}",
        )
        start_relay(
            source, sink, folder / "relay", start=Start.LATEST
        ).awaitTermination()
    assert values(sink.read(), "msg_offset", "msg_key") == [(1, b"C1"), (2, b"C2")]


def test_result_table_needs_only_latest_generation(spark, folder):
    schema = build_schema(key=LONG, value=LONG)
    table = ResultTable(
        folder / "table",
        schema,
        merge_latest_per_key(["key"]),
        batches_per_generation=2,
    )
    assert table.read().isEmpty()
    for batch_id in range(5):
        table.write(make_df(spark, schema, [(-1, batch_id), (batch_id, 0)]), batch_id)
        assert values(table.read(), "key", "value") == [
            (-1, batch_id),
            *((key, 0) for key in range(batch_id + 1)),
        ]


def test_kafka_source_and_sink_options(spark):
    topic = open_topic(spark, "kafka://one:9092,two:9092/scored")
    assert topic == KafkaTopic(spark, "one:9092,two:9092", "scored")
    assert topic.source_options(
        Batching(timedelta(seconds=5), max_rows=500, min_tasks=64), Start.LATEST
    ) == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "scored",
        "startingOffsets": "latest",
        "minOffsetsPerTrigger": "500",
        "maxOffsetsPerTrigger": "500",
        "minPartitions": "64",
        "maxTriggerDelay": "5000ms",
    }
    assert "minOffsetsPerTrigger" not in topic.source_options(
        Batching(max_rows=500), Start.EARLIEST
    )
    assert (
        topic.sink_options().items() >= {"topic": "scored", "kafka.acks": "all"}.items()
    )


def test_kafka_record_conversion_round_trips(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    messages_df = from_kafka_records(
        make_df(spark, kafka_schema, [(b"C1", b"{}", "raw", 2, 7, timestamp_at())])
    )
    assert messages_df.schema == MESSAGE_SCHEMA
    assert collect_dicts(to_kafka_records(messages_df)) == [
        {"key": b"C1", "value": b"{}"}
    ]


@pytest.fixture
def writes(monkeypatch) -> list[str]:
    """Record 'start' and 'end' events for each ``Folder.publish_once`` call in chronological order."""
    original_publish, events = Folder.publish_once, []

    def publish_spy(*args, **kwargs) -> bool:
        events.append("start")
        was_published = original_publish(*args, **kwargs)
        events.append("end")
        return was_published

    monkeypatch.setattr(Folder, "publish_once", publish_spy)
    return events


def test_scorer_materializes_batch_in_first_write_before_others_start(folder, writes):
    raw_topic = FolderTopic(folder / "raw")
    scored_topic = FolderTopic(folder / "scored")
    # Synthetic messages: a duplicate event, a missing event ID, a null payload and malformed JSON.
    write_message_files(
        raw_topic,
        "only",
        [
            make_messages(
                [
                    make_raw_payload("a"),
                    make_raw_payload("a"),
                    make_raw_payload(None),
                    None,
                    b"{",
                ]
            )
        ],
    )
    scorer = Scorer(raw_topic, scored_topic, folder / "scorer", ChanceFlag(1))
    scorer.start().awaitTermination()
    assert (
        values(scored_topic.read(), "msg_offset")
        == values(scorer.flagged(), "msg_offset")
        == [0, 1]
    )
    assert values(scorer.quarantine(), "reason") == [
        "malformed",
        "no_text:event_id",
        "null_payload",
    ]
    assert writes[:2] == ["start", "end"]
