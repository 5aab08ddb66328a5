"""Scratch storage in the cluster's shared checkpoint folder, which survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tellerflow.session import is_local
from tellerflow.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SUMMARY_ROWS_PER_TASK = 50_000

_scoped_snapshots: ContextVar[list[Snapshot]] = ContextVar("scoped_snapshots")


def get_checkpoint_root(spark: SparkSession) -> Folder:
    """Return the session's checkpoint folder, which must be configured unless running in local mode."""
    path = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not path:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        path = _create_temp_folder()
        spark.sparkContext.setCheckpointDir(path)
    return Folder(spark, path) / "tellerflow"


def _create_temp_folder() -> str:
    """Create a local temporary folder that is deleted when the process exits."""
    path = tempfile.mkdtemp(prefix="tellerflow-")
    atexit.register(shutil.rmtree, path, ignore_errors=True)
    return path


def create_run_folder(spark: SparkSession, label: str) -> Folder:
    """Return a unique output folder for a single run."""
    return get_checkpoint_root(spark).unique_child(label)


def observe_row_count(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Attach a row count metric, ``observation.get["rows"]``, that is collected on write without an extra scan."""
    observation = Observation()
    return df.observe(observation, F.count("*").alias("rows"), *aggregates), observation


class ScratchFolder:
    """A uniquely named folder for the current run. The library deletes no other kind of folder."""

    def __init__(self, parent: Folder, label: str) -> None:
        self.folder = parent.unique_child(label)

    def clear(self) -> None:
        file_system, path = self.folder.hadoop()
        file_system.delete(path, True)


class Snapshot(ScratchFolder):
    """A DataFrame materialized to shared scratch storage, with its row ``count`` and aggregate ``totals``.

    Like ``checkpoint()``, this truncates lineage. It also gives the planner accurate sizes for choosing join
    strategies, whereas a checkpoint inherits estimates whose errors compound with each loop iteration.
    """

    def __init__(self, df: DataFrame, label: str, *aggregates: Column) -> None:
        super().__init__(get_checkpoint_root(df.sparkSession), label)
        _scoped_snapshots.get([]).append(self)
        observed_df, observation = observe_row_count(df, *aggregates)
        observed_df.write.parquet(self.folder.path)
        self.totals = observation.get
        self.count: int = self.totals["rows"]
        self.rows = self.folder.read(df.schema)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to avoid recomputing it in plans that read it several times."""
    return Snapshot(df, label).rows


def materialize_summary(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` and coalesce it based on row count, so small results can be grouped without a shuffle."""
    snapshot = Snapshot(df, label)
    return snapshot.rows.coalesce(snapshot.count // _SUMMARY_ROWS_PER_TASK + 1)


@contextmanager
def temporary_snapshots() -> Iterator[None]:
    """Delete snapshots created within the block on exit, so that micro-batches don't leak scratch files."""
    snapshots: list[Snapshot] = []
    token = _scoped_snapshots.set(snapshots)
    try:
        yield
    finally:
        _scoped_snapshots.reset(token)
        for snapshot in snapshots:
            snapshot.clear()
