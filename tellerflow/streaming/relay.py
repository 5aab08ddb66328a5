"""Services that publish messages to a topic, from the channel feeds or from another topic."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tellerflow.operators.messages import decode
from tellerflow.plans.ingest.channels import merge_channels, publish_records
from tellerflow.schemas import MESSAGE_SCHEMA, RAW_PAYLOAD_SCHEMA, select_fields
from tellerflow.sources.batching import AVAILABLE_NOW, Batching
from tellerflow.sources.folders import Folder
from tellerflow.sources.topics import Start, Topic
from tellerflow.streaming.runner import delivery_name, start_foreach_batch


def start_publisher(
    feeds: Mapping[str, DataFrame],
    sink: Topic,
    folder: Folder,
    batching: Batching = AVAILABLE_NOW,
) -> StreamingQuery:
    """Publish streaming channel feeds, keyed by channel name, to the raw topic."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        publish_records(
            batch_df, sink, folder / "quarantine", delivery_name(batch_df, batch_id)
        )

    return start_foreach_batch(merge_channels(feeds), process_batch, folder, batching)


def start_relay(
    source: Topic,
    sink: Topic,
    folder: Folder,
    batching: Batching = AVAILABLE_NOW,
    start: Start = Start.EARLIEST,
) -> StreamingQuery:
    """Copy every message from ``source`` to ``sink``, to archive a Kafka topic in a folder or replay an archive to Kafka.

    Payloads are unchanged. Each message is rekeyed by its payload's ``customer_id``, falling back to its original key.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        decoded_df = decode(batch_df, select_fields(RAW_PAYLOAD_SCHEMA, "customer_id"))
        rekeyed_df = decoded_df.withColumn(
            "msg_key", F.coalesce(F.col("customer_id").cast("binary"), "msg_key")
        )
        sink.publish(
            rekeyed_df.select(MESSAGE_SCHEMA.fieldNames()),
            delivery_name(batch_df, batch_id),
        )

    return start_foreach_batch(
        source.subscribe(folder, batching, start), process_batch, folder, batching
    )
