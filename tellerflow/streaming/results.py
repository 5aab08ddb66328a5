"""A result table that is updated incrementally by a streaming query."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tellerflow.operators.keyed import last_per_key
from tellerflow.schemas import LONG, build_schema
from tellerflow.sources.folders import Folder, empty_dataframe
from tellerflow.streaming.runner import publish_batch

MergeFunction = Callable[[DataFrame], DataFrame]


def merge_latest_per_key(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that upserts by key, keeping the row from the latest batch."""
    return lambda changes: last_per_key(changes, keys, ["batch_id"])


@dataclass(frozen=True)
class ResultTable:
    """A merge-on-read table: each batch writes only its changes, and ``merge`` combines them at read time.

    Parquet can't be updated in place, and rewriting the whole table for every batch would be expensive.
    Instead, only the first batch of each generation compacts all earlier changes, so readers need
    just the latest generation. Older generations can be cleaned up by a retention policy.
    """

    folder: Folder
    schema: StructType
    merge: MergeFunction
    batches_per_generation: int = 32

    def write(self, changes: DataFrame, batch_id: int) -> None:
        """Write a batch's changes, which must already be merged within the batch."""
        generation, position = divmod(batch_id, self.batches_per_generation)
        batch_id_col = F.lit(batch_id).cast("long")
        df = changes.withColumn("batch_id", batch_id_col)
        if generation and not position:
            previous_changes = self._changes(self._generation(generation - 1))
            df = self.merge(df.unionByName(previous_changes)).withColumn(
                "batch_id", batch_id_col
            )
        publish_batch(self._generation(generation), df, batch_id)

    def read(self) -> DataFrame:
        for generation in reversed(self.folder.children("generation-")):
            if batches := generation.children("batch-"):
                df = (
                    self._changes(batches[0])
                    if len(batches) == 1
                    else self.merge(self._changes(generation))
                )
                return df.select(self.schema.fieldNames())
        return empty_dataframe(self.folder.spark, self.schema)

    def _generation(self, number: int) -> Folder:
        return self.folder / f"generation-{number:010d}"

    def _changes(self, folder: Folder) -> DataFrame:
        return folder.read(build_schema(self.schema, batch_id=LONG))
