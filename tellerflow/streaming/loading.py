"""Streaming service that loads the scored topic into the transaction table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tellerflow.plans.ingest.loader import Loader
from tellerflow.session import get_parallelism
from tellerflow.sources.batching import AVAILABLE_NOW, Batching
from tellerflow.sources.feeds import Feed
from tellerflow.sources.topics import Start, Topic
from tellerflow.streaming.runner import batch_name, start_foreach_batch


def start_loader(
    source: Topic | Feed | DataFrame,
    loader: Loader,
    batching: Batching = AVAILABLE_NOW,
    start: Start = Start.EARLIEST,
) -> StreamingQuery:
    """Run ``loader`` on micro-batches from a topic, or from any stream in the loader's input format.

    Batches must be in arrival order. Topics and ``follow_folder`` guarantee this for any batch size.
    """
    loader.table.create()
    # The loader orders duplicates by source position, so a skewed partition can safely be split across tasks.
    batching = replace(
        batching, min_tasks=batching.min_tasks or get_parallelism(loader.folder.spark)
    )
    feed = (
        source
        if isinstance(source, Feed | DataFrame)
        else source.subscribe(loader.folder, batching, start)
    )

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        loader.load(batch_df, batch_name(batch_id))

    return start_foreach_batch(feed, load_batch, loader.folder, batching)
