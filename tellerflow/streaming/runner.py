"""Helpers for starting checkpointed streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tellerflow.session import STATE_SETTINGS, default_settings, is_local
from tellerflow.sources.batching import Batching
from tellerflow.sources.feeds import Feed
from tellerflow.sources.folders import Folder
from tellerflow.sources.scratch import temporary_snapshots

BatchHandler = Callable[[DataFrame, int], object]


def start_foreach_batch(
    source: Feed | DataFrame, handler: BatchHandler, folder: Folder, batching: Batching
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to ``handler``, which must be idempotent."""
    feed = source if isinstance(source, Feed) else Feed(source)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_snapshots():
            handler(feed.rows(batch, batch_id), batch_id)

    return _start_query(
        feed.stream.writeStream.outputMode("update").foreachBatch(process_batch),
        folder,
        batching,
    )


def start_file_sink(
    stream: DataFrame, output: Folder, folder: Folder, batching: Batching
) -> StreamingQuery:
    """Append a stream to ``output`` with Spark's file sink, whose commit log hides failed attempts."""
    return _start_query(
        stream.writeStream.format("parquet").option("path", output.path),
        folder,
        batching,
    )


def _start_query(
    writer: DataStreamWriter, folder: Folder, batching: Batching
) -> StreamingQuery:
    spark = folder.spark
    settings = dict(STATE_SETTINGS)
    if is_local(spark):
        # State partitions are never coalesced, and Spark's default of 200 only adds overhead in local mode.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with default_settings(spark, settings):
        return (
            writer.option("checkpointLocation", (folder / "checkpoint").path)
            .trigger(**batching.trigger())
            .start()
        )


def batch_name(batch_id: int) -> str:
    """Return the folder name for a batch's output. Names sort in batch order."""
    return f"batch-{batch_id:010d}"


def delivery_name(batch: DataFrame, batch_id: int) -> str:
    """Return ``batch_name`` plus the query ID, so it is unique across services publishing to the same topic."""
    query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{batch_name(batch_id)}-{query_id}"


def publish_batch(folder: Folder, df: DataFrame, batch_id: int) -> None:
    """Publish the output of a stateful batch idempotently.

    On a retry the output may already exist, but the batch must still be evaluated for Spark to commit its state.
    """
    if not folder.publish_once(batch_name(batch_id), df):
        df.write.format("noop").mode("append").save()
