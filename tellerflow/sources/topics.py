"""Topics of keyed messages, backed by a folder or a Kafka broker.

Both implementations produce rows with ``schemas.MESSAGE_SCHEMA``, so a service runs unchanged on either.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import StrEnum
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerflow.schemas import LONG, MESSAGE_SCHEMA, build_schema
from tellerflow.sources.batching import Batching
from tellerflow.sources.feeds import Feed, follow_folder
from tellerflow.sources.folders import Folder, is_hidden
from tellerflow.sources.journal import CommitLog
from tellerflow.sources.scratch import observe_row_count


class Start(StrEnum):
    """Where a consumer starts reading when it has no saved offsets."""

    EARLIEST = "earliest"
    LATEST = "latest"


class Topic(Protocol):
    def subscribe(
        self, consumer_folder: Folder, batching: Batching, start: Start = Start.EARLIEST
    ) -> Feed:
        """Return a message stream for the service that stores its state in ``consumer_folder``."""

    def publish(self, messages: DataFrame, delivery_name: str) -> None:
        """Publish rows with ``msg_key`` and ``payload``. Retries must pass the same ``delivery_name``."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet, with one subfolder per delivery. Retrying a delivery is idempotent."""

    folder: Folder
    partitions: int = 6

    def read(self) -> DataFrame:
        return self.folder.read_if_present(MESSAGE_SCHEMA)

    def subscribe(
        self, consumer_folder: Folder, batching: Batching, start: Start = Start.EARLIEST
    ) -> Feed:
        feed = follow_folder(self.folder, MESSAGE_SCHEMA, consumer_folder, batching)
        if Start(start) is Start.EARLIEST:
            return feed
        consumer_folder.publish_once(
            "start",
            self.read().groupBy("msg_partition").agg(F.max("msg_offset").alias("skip")),
        )
        skip_offsets_df = (consumer_folder / "start").read(
            build_schema(msg_partition=LONG, skip=LONG)
        )
        is_new = F.col("skip").isNull() | (F.col("msg_offset") > F.col("skip"))
        return feed.transformed(
            lambda batch_df: batch_df.join(skip_offsets_df, "msg_partition", "left")
            .filter(is_new)
            .drop("skip")
        )

    def publish(self, messages: DataFrame, delivery_name: str) -> None:
        """Publish messages, keeping any partitions and offsets from a source topic to preserve arrival order.

        The next offset is committed before the delivery becomes visible, so a crash in between only leaves an offset gap.
        """
        if "msg_offset" not in messages.columns:
            messages = self._with_positions(messages)
        observed_df, observation = observe_row_count(
            messages.select(MESSAGE_SCHEMA.fieldNames()),
            F.max("msg_offset").alias("last"),
        )

        def commit_offset() -> None:
            self._offsets.put(
                self._offsets.newest() + 1,
                max(self._free_offset(), (observation.get["last"] or 0) + 1),
            )

        self.folder.publish_once(delivery_name, observed_df, once_written=commit_offset)

    @property
    def _offsets(self) -> CommitLog:
        return CommitLog(self.folder / "_offsets")

    def _free_offset(self) -> int:
        """Return the next unused offset. Only the first publish to an externally populated folder scans its messages."""
        if (latest_entry := self._offsets.newest()) >= 0:
            return self._offsets.get(latest_entry)
        if all(is_hidden(child.name) for child in self.folder.children()):
            return 0
        return self.read().agg(F.zeroifnull(F.max("msg_offset") + 1)).first()[0]

    def _with_positions(self, messages: DataFrame) -> DataFrame:
        """Assign partitions by key hash and non-contiguous offsets above all existing ones, without a shuffle."""
        return messages.withColumns(
            {
                "msg_partition": F.pmod(F.xxhash64("msg_key"), F.lit(self.partitions)),
                "msg_offset": F.monotonically_increasing_id() + self._free_offset(),
                "received_at": F.current_timestamp(),
            }
        )


# Producer settings: acks from all in-sync replicas, idempotent retries, and a short linger to batch sends.
KAFKA_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "5",
    "kafka.enable.idempotence": "true",
    "kafka.linger.ms": "10",
}


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package on the classpath.

    Delivery is at-least-once: a retried batch is sent again, and the loader deduplicates the events. ``options``
    are passed to both the source and the sink, for example for authentication.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def source_options(self, batching: Batching, start: Start) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": Start(start).value,
            **batching.broker_options(),
            **self.options,
        }

    def sink_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **KAFKA_PRODUCER_OPTIONS,
            **self.options,
        }

    def subscribe(
        self, consumer_folder: Folder, batching: Batching, start: Start = Start.EARLIEST
    ) -> Feed:
        options = self.source_options(batching, start)
        return Feed(
            from_kafka_records(
                self.spark.readStream.format("kafka").options(**options).load()
            )
        )

    def publish(self, messages: DataFrame, delivery_name: str) -> None:
        to_kafka_records(messages).write.format("kafka").options(
            **self.sink_options()
        ).save()


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema."""
    return records.select(
        F.col("partition").cast("long").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("received_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("payload"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka sink records. The producer assigns partitions by key."""
    return messages.select(
        F.col("msg_key").alias("key"), F.col("payload").alias("value")
    )


def open_topic(
    spark: SparkSession, address: str, options: Mapping[str, str] | None = None
) -> Topic:
    """Open ``kafka://<servers>/<name>`` as a Kafka topic with ``options``, or any other ``address`` as a folder topic."""
    if not address.startswith("kafka://"):
        return FolderTopic(Folder(spark, address))
    servers, _, name = address.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise ValueError(f"expected kafka://<servers>/<name>, not {address}")
    return KafkaTopic(spark, servers, name, options or {})
