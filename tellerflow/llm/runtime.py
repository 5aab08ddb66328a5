"""Spark execution helpers for the text operators: Arrow kernels, materialized steps and size-aware joins."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tellerflow
from tellerflow.llm.arrays import slices_by_size
from tellerflow.operators.bloom import KEYS_PER_BLOCK, BloomTable
from tellerflow.session import SKEW_SETTINGS, apply_defaults, default_settings
from tellerflow.sources.scratch import Snapshot, get_checkpoint_root

# Target bytes of text per kernel call. Texts are never split, so an oversized text produces a larger block.
BLOCK_BYTES = 1 << 20

# Broadcast threshold, in measured row bytes. Anything larger uses a shuffle join.
BROADCAST_BYTES = 64 << 20

# A Bloom filter loaded to this multiple of its capacity still rejects six out of seven non-matching keys.
_MAX_OVERFILL = 4
_FILTER_ROW_BYTES = 88

_ARROW_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
_ARCHIVE_PREFIX = "tellerflow-code"

_STEP_SETTINGS = {
    **SKEW_SETTINGS,
    # A step's shuffle files are unused once its result is written, so keep only one step's files on disk at a time.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

Columns = Sequence[np.ndarray | pa.Array | list]


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors once, and limit the Arrow batch size unless it is already configured."""
    apply_defaults(spark, _ARROW_SETTINGS)
    if any(_ARCHIVE_PREFIX in name for name in spark.sparkContext.listFiles):
        return
    package_dir = Path(tellerflow.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    archive_path = (
        get_checkpoint_root(spark) / f"{_ARCHIVE_PREFIX}-{uuid.uuid4().hex}.zip"
    )
    archive_path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path.uri)


def temp_column_name() -> str:
    """Generate a unique column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(column, field.type) for column, field in zip(columns, schema)],
        schema=schema,
    )


def _iter_block_slices(column: pa.Array, target: int) -> Iterator[slice]:
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return slices_by_size(length_fn(column).fill_null(0).to_numpy(), target)


def with_computed_columns(
    df: DataFrame,
    input_cols: Sequence[str | Column],
    kernel: Callable[..., Columns],
    ddl: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns declared in ``ddl`` to ``df`` by applying ``kernel`` to blocks of ``input_cols``.

    Blocks are sized by the first input column. Non-input columns stay in the JVM, and an existing column with
    the same name as an output column is replaced.
    """
    prepare_workers(df.sparkSession)
    schema = _arrow_schema(ddl)

    def compute(*columns: pa.Array) -> pa.Array:
        outputs = [
            kernel(*(column[block] for column in columns))
            for block in _iter_block_slices(columns[0], block_bytes)
        ]
        structs = [
            _to_record_batch(output, schema).to_struct_array() for output in outputs
        ]
        return pa.chunked_array(structs, pa.struct(schema)).combine_chunks()

    # Mark the UDF nondeterministic so the optimizer doesn't re-evaluate it for each field or filter that uses it.
    kernel_udf = F.arrow_udf(compute, ddl).asNondeterministic()
    result_col = temp_column_name()
    output_cols = {name: F.col(result_col)[name] for name in schema.names}
    return (
        df.withColumn(result_col, kernel_udf(*input_cols))
        .withColumns(output_cols)
        .drop(result_col)
    )


def map_blocks(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Columns],
    ddl: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Flat-map ``kernel`` over blocks of ``df``, sized by the ``text`` column."""
    prepare_workers(df.sparkSession)
    schema = _arrow_schema(ddl)

    def compute(batches):
        for batch in batches:
            for block in _iter_block_slices(batch["text"], block_bytes):
                yield _to_record_batch(kernel(batch[block]), schema)

    return df.mapInArrow(compute, ddl)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.RecordBatch], Columns],
    ddl: str,
) -> DataFrame:
    """Flat-map ``kernel`` over the groups of ``df``. The caller must choose ``keys`` that keep group sizes bounded."""
    prepare_workers(df.sparkSession)
    schema = _arrow_schema(ddl)

    def compute(group):
        return pa.Table.from_batches(
            [_to_record_batch(kernel(pa.concat_batches(group.to_batches())), schema)]
        )

    return df.groupBy(*keys).applyInArrow(compute, ddl)


class Step(Snapshot):
    """The materialized result of a job step. ``payload`` is the size in bytes of a row's strings and arrays."""

    def __init__(self, df: DataFrame, label: str, payload: Column | int = 0) -> None:
        with default_settings(df.sparkSession, _STEP_SETTINGS):
            super().__init__(df, label, F.sum(F.lit(payload)).alias("payload"))
        self.bytes: int = self.count * (16 + 8 * len(df.columns)) + (
            self.totals["payload"] or 0
        )

    @property
    def lookup(self) -> DataFrame:
        """The rows as the right side of a join: broadcast if small enough, otherwise shuffled with skew handling."""
        return F.broadcast(self.rows) if self.bytes <= BROADCAST_BYTES else self.rows

    def screen(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into candidates whose ``key`` may be in this step's first column, and definite non-matches.

        A Bloom filter can be broadcast even when the keys are far too large, and lets non-matches skip the join's
        shuffle. If the join needs no shuffle, or no useful filter fits in a broadcast, all rows are candidates.
        """
        capacity = (BROADCAST_BYTES // _FILTER_ROW_BYTES - 1) * KEYS_PER_BLOCK
        if self.bytes <= BROADCAST_BYTES or self.count > _MAX_OVERFILL * capacity:
            return df, df.where(F.lit(False))
        keys_df = self.rows.select(self.rows[0].alias("key"))
        bloom = BloomTable.build(keys_df, "key", min(self.count, capacity))
        keyed_df = df.select(
            F.struct("*").alias("row"),
            key.try_cast(keys_df.schema[0].dataType).alias("key"),
        )
        probed_df = replace(bloom, blocks=F.broadcast(bloom.blocks)).probe(
            keyed_df, "key", "possible"
        )
        return probed_df.where("possible").select("row.*"), probed_df.where(
            ~F.col("possible")
        ).select("row.*")


def clear(*steps: Step) -> None:
    for step in steps:
        step.clear()


def semi_join(df: DataFrame, key: Column, keys: Step) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` is in the single column of ``keys``."""
    lookup_col, (candidates_df, _) = temp_column_name(), keys.screen(df, key)
    return candidates_df.join(
        keys.lookup.toDF(lookup_col), key == F.col(lookup_col), "left_semi"
    )


def anti_join(df: DataFrame, key: Column, keys: Step) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` is null or not in the single column of ``keys``."""
    lookup_col, (candidates_df, unmatched_df) = temp_column_name(), keys.screen(df, key)
    return candidates_df.join(
        keys.lookup.toDF(lookup_col), key == F.col(lookup_col), "left_anti"
    ).union(unmatched_df)


def deduplicate_by_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Keep the row with the greatest ``order_col`` for each ``key``. Rows with a null key are all kept.

    Ids are nearly always unique, so only the ids are shuffled to detect duplicates, and then only the duplicate rows.
    """
    key_counts_df = df.select(key).dropna().groupBy(key).count()
    duplicate_keys = Step(
        key_counts_df.where(F.col("count") > 1).select(key), "repeated-ids"
    )
    if not duplicate_keys.count:
        duplicate_keys.clear()
        return df
    max_row = F.max_by(F.struct("*"), F.struct(order_col)).alias("row")
    deduped_df = (
        semi_join(df, F.col(key), duplicate_keys)
        .groupBy(key)
        .agg(max_row)
        .select("row.*")
    )
    return anti_join(df, F.col(key), duplicate_keys).union(
        Step(deduped_df, "chosen-rows").rows
    )


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so other columns can't collide with an operator's internal columns."""
    return docs_df.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def row_key() -> Column:
    """Build a composite key that distinguishes documents with null or duplicate ids. Only duplicate rows share it."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def collect_bitmap(df: DataFrame, position: str, size: int) -> np.ndarray:
    """Return a ``size``-bit bitmap as bytes, LSB first, with each ``position`` set. Collects up to ``size / 64`` rows."""
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col(position).bitwiseAND(63).cast("int")
    )
    merged = (
        df.groupBy(F.shiftright(position, 6).alias("word"))
        .agg(F.bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(size // 64, "<i8")
    bitmap[merged["word"].to_numpy()] = merged["bits"].to_numpy()
    return bitmap.view(np.uint8)
