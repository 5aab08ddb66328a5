"""Stream a folder with micro-batches aligned to delivery boundaries.

Rows are unordered across the files of a delivery, so processing a partial delivery could store a later duplicate
of an event before the original. Spark splits batches by file, so the first batch to include part of a delivery
reads its remaining files ahead, and later batches skip those files.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tellerflow.sources.batching import AVAILABLE_NOW, Batching, stream_folder
from tellerflow.sources.folders import Folder, read_files
from tellerflow.sources.journal import CommitLog

# Plan for batches with no file limit, which already contain complete deliveries.
_DEFAULT_BATCH_PLAN = {"files": None, "reached": 0, "ahead": {}}


@dataclass(frozen=True)
class Feed:
    """A ``stream`` and a ``rows`` function mapping a micro-batch and its ID to the rows to process.

    ``rows`` returns the same result when a batch is retried.
    """

    stream: DataFrame
    rows: Callable[[DataFrame, int], DataFrame] = lambda batch_df, _: batch_df

    def transformed(self, transform: Callable[[DataFrame], DataFrame]) -> Feed:
        return Feed(
            self.stream,
            lambda batch_df, batch_id: transform(self.rows(batch_df, batch_id)),
        )


def follow_folder(
    folder: Folder,
    schema: StructType,
    state_folder: Folder,
    batch_config: Batching = AVAILABLE_NOW,
) -> Feed:
    """Create a feed of the Parquet files under ``folder``, storing the consumer's state in ``state_folder``.

    A delivery is the set of pending files in one directory. ``max_files`` is rounded up to complete deliveries.
    """
    commit_log = CommitLog(state_folder / "deliveries")
    metadata_cols = {
        "_file": F.col("_metadata.file_path"),
        "_written": F.unix_millis("_metadata.file_modification_time"),
    }

    def plan_batch(batch_df: DataFrame, previous_plan: dict) -> dict:
        if batch_config.max_files is None and not previous_plan["ahead"]:
            return _DEFAULT_BATCH_PLAN
        batch_files = {
            unquote(file): mtime
            for file, mtime in batch_df.select(*metadata_cols).distinct().collect()
        }
        return _plan_batch_files(
            folder, batch_files, previous_plan["ahead"], previous_plan["reached"]
        )

    def read_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        if (plan := commit_log.get(batch_id)) is None:
            plan = plan_batch(
                batch_df, commit_log.get(batch_id - 1) or _DEFAULT_BATCH_PLAN
            )
            commit_log.put(batch_id, plan)
        return (
            batch_df.drop(*metadata_cols)
            if plan == _DEFAULT_BATCH_PLAN
            else read_files(batch_df.sparkSession, plan["files"], schema)
        )

    return Feed(
        stream_folder(folder, schema, batch_config).withColumns(metadata_cols),
        read_batch,
    )


def _plan_batch_files(
    folder: Folder,
    batch_files: dict[str, int],
    seen_files: dict[str, int],
    watermark: int,
) -> dict:
    """Return the ``files`` a batch should read, along with the updated read-ahead state.

    ``reached`` is the modification time high-water mark, and ``ahead`` tracks already-read files modified at or
    after it. The stream processes the oldest files first, so no file older than the mark is still pending.
    """
    watermark = max([watermark, *batch_files.values()])
    files = {
        file: mtime for file, mtime in batch_files.items() if file not in seen_files
    }
    for directory in (
        () if folder.is_file() else {file.rpartition("/")[0] for file in files}
    ):
        directory_files = Folder(folder.spark, directory).data_files()
        files |= {
            file: mtime
            for file, mtime in directory_files.items()
            if mtime >= watermark and file not in seen_files
        }
    seen_files = {
        file: mtime
        for file, mtime in (seen_files | files).items()
        if mtime >= watermark
    }
    return {"files": sorted(files), "reached": watermark, "ahead": seen_files}
