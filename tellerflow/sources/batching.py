"""Micro-batch configuration and a streaming reader for Parquet folders."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tellerflow.functions.times import MILLISECOND
from tellerflow.sources.folders import Folder

POLL_INTERVAL = timedelta(milliseconds=500)


@dataclass(frozen=True)
class Batching:
    """Trigger interval and micro-batch size limits for a streaming service.

    With an ``interval``, the service runs until stopped. Without one, it processes the available data
    and exits, as at shutdown. ``max_rows`` limits batch size for Kafka sources and ``max_files`` for file
    sources. If both ``interval`` and ``max_rows`` are set, a Kafka batch triggers when it is full or the
    interval has elapsed since the previous batch. ``min_tasks`` splits Kafka partitions by offset to reduce
    skew from hot keys, at the cost of per-key ordering for services that publish back to Kafka.
    """

    interval: timedelta | None = None
    max_rows: int | None = None
    max_files: int | None = None
    min_tasks: int | None = None

    @property
    def _is_size_or_time(self) -> bool:
        return self.interval is not None and self.max_rows is not None

    def trigger(self) -> dict[str, object]:
        """Return keyword arguments for ``DataStreamWriter.trigger``."""
        if self.interval is None:
            return {"availableNow": True}
        trigger_interval = (
            min(self.interval, POLL_INTERVAL)
            if self._is_size_or_time
            else self.interval
        )
        return {"processingTime": f"{trigger_interval // MILLISECOND} milliseconds"}

    def broker_options(self) -> dict[str, str]:
        """Return Kafka source options that delay a batch until it is full or the interval has elapsed."""
        if self.max_files is not None:
            raise ValueError(
                "a broker topic has no files, so bound its batches by max_rows and not max_files"
            )
        limits = {
            "maxOffsetsPerTrigger": self.max_rows,
            "minPartitions": self.min_tasks,
        }
        options = {
            name: str(limit) for name, limit in limits.items() if limit is not None
        }
        if self._is_size_or_time:
            options["minOffsetsPerTrigger"] = str(self.max_rows)
            options["maxTriggerDelay"] = f"{self.interval // MILLISECOND}ms"
        return options


AVAILABLE_NOW = Batching()


def stream_folder(
    folder: Folder, schema: StructType, batch_config: Batching = AVAILABLE_NOW
) -> DataFrame:
    """Stream the Parquet files under ``folder`` recursively, oldest file first."""
    if batch_config.max_rows is not None:
        raise ValueError(
            "a folder is read in whole files, so bound its batches by max_files and not max_rows"
        )
    reader = folder.spark.readStream.schema(schema).option(
        "recursiveFileLookup", "true"
    )
    if batch_config.max_files is not None:
        reader = reader.option("maxFilesPerTrigger", batch_config.max_files)
    return reader.parquet(folder.path)
