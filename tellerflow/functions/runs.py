"""Expressions that determine which transactions are visible to a warehouse run."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellerflow.functions.times import window_end


def is_successful_run() -> Column:
    return F.col("run_state") == "success"


def is_stored_by(cutoff_column: str) -> Column:
    """Match transactions ingested at or before ``cutoff_column``. A null ingestion timestamp always matches."""
    return F.col("ingestion_timestamp").isNull() | (
        F.col("ingestion_timestamp") <= F.col(cutoff_column)
    )


def load_time() -> Column:
    """Return the ingestion time, falling back to the event time."""
    return F.coalesce("ingestion_timestamp", "timestamp")


def is_late() -> Column:
    """Match transactions ingested after their event-time run window had closed."""
    return load_time() >= window_end("timestamp")
