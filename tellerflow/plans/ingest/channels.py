"""Publish the bank's channel feeds to the raw topic."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerflow.operators.constraints import conform_to_schema
from tellerflow.operators.keyed import union_all
from tellerflow.operators.messages import encode
from tellerflow.schemas import CHANNEL_FEED_SCHEMA
from tellerflow.sources.folders import Folder
from tellerflow.sources.topics import Topic


def merge_channels(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union batch or streaming feeds, setting ``source_platform`` to each row's feed name."""
    return union_all(
        conform_to_schema(feed, CHANNEL_FEED_SCHEMA).withColumn(
            "source_platform", F.lit(platform)
        )
        for platform, feed in feeds.items()
    )


def publish_records(
    records: DataFrame, topic: Topic, quarantine: Folder, batch_id: str
) -> None:
    """Publish records as JSON messages keyed by ``customer_id``, quarantining those with a null key.

    All other validation is left to the loader.
    """
    has_key = F.col("customer_id").isNotNull()
    quarantine.publish_once(
        batch_id,
        records.filter(~has_key).withColumn("reason", F.lit("null:customer_id")),
    )
    topic.publish(encode(records.filter(has_key), "customer_id"), batch_id)
