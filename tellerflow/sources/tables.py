"""Keyed tables stored as plain Parquet folders.

Parquet has no primary keys, so writers insert only keys that are not already in the table. That also makes
retries idempotent, even after a partially committed write, as long as each table has one writer at a time.
Any number of readers may run concurrently with the writer; they never modify a file or folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, Protocol
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from tellerflow.functions.times import TimeWindow, timestamp_literal, year_month
from tellerflow.operators.constraints import conform_to_schema, fill_defaults
from tellerflow.operators.keyed import exclude_existing_keys, prefilter_by_keys
from tellerflow.schemas import MONTH_COLUMN, STRING, TableSpec, build_schema
from tellerflow.sources.folders import (
    Folder,
    FolderSwap,
    is_hidden,
    empty_dataframe,
    read_files,
)
from tellerflow.sources.scratch import observe_row_count

# Maximum number of keys to push down as an IN list. Larger batches justify a scan of the key column.
MAX_LISTED_KEYS = 10_000

# Each row group has an adaptively sized Bloom filter on the key, up to 8 MB. The false positive rate must be
# far below 1 / MAX_LISTED_KEYS, since a match on any one key in a batch causes the row group to be read.
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#{key}": "true",
    "parquet.bloom.filter.fpp#{key}": "1e-8",
    "parquet.bloom.filter.candidates.number#{key}": "12",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.max.bytes": str(8 << 20),
    "parquet.enable.dictionary#{key}": "false",
}

_INHERITED_PART = "inherited"


class Table(Protocol):
    """The table interface used by the loaders, backed by either a folder or a database.

    Input columns are resolved by name. Missing columns are filled with their default, or null.
    """

    spec: TableSpec

    def create(self) -> None:
        """Create the table if it does not exist. Existing rows are left unchanged."""

    def read(self) -> DataFrame:
        """Return all rows in the table."""

    def written(self) -> DataFrame:
        """Return the rows written to the table itself, with the month column if it is partitioned by month."""

    def parts(self) -> list[str]:
        """List identifiers for the committed data. Rows committed later always belong to a new identifier."""

    def read_parts(self, parts: Sequence[str]) -> DataFrame:
        """Return the rows in the given ``parts``."""

    def absent(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` (unique by key) with keys not yet stored. Later appends don't affect the result."""

    def append(self, df: DataFrame) -> int:
        """Append rows returned by ``absent`` and return the row count."""

    def insert_absent(self, df: DataFrame) -> int:
        """Insert the rows of ``df`` (unique by key) with keys not yet stored, and return the number inserted."""


@dataclass(eq=False)
class ParquetTable:
    """A Parquet table in ``folder``, with each file sorted by key.

    ``inherited`` rows, such as an export from a legacy system, count as part of the table but are
    read in place and never copied or modified. If ``namespace`` is set, the table is also registered in
    the Spark catalog for SQL access.
    """

    folder: Folder
    spec: TableSpec
    inherited: DataFrame | None = None
    namespace: str | None = None

    partition_schema: ClassVar[StructType] = build_schema()

    @property
    def spark(self) -> SparkSession:
        return self.folder.spark

    @property
    def catalog_name(self) -> str:
        return f"{self.namespace}.{self.spec.name}"

    def create(self) -> None:
        self.finish_rewrite()
        if not self.folder.exists():
            self.folder.create()
        if self.namespace is None:
            return
        self.spark.sql(
            "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
            {"name": self.namespace, "location": self.folder.parent.uri},
        )
        partition_columns = ", ".join(self.partition_schema.fieldNames())
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self._stored_schema.toDDL()}) USING parquet "
            + (f"PARTITIONED BY ({partition_columns}) " if partition_columns else "")
            + "LOCATION :location",
            {"name": self.catalog_name, "location": self.folder.uri},
        )
        self._refresh_catalog()

    def describe(self) -> DataFrame:
        """Return a one-row summary of the catalog table: its name, declared columns and row count."""
        catalog_df = self.spark.table(self.catalog_name).drop(
            *self.partition_schema.fieldNames()
        )
        return catalog_df.agg(
            F.lit(self.spec.name).alias("table_name"),
            F.lit(catalog_df.columns).alias("column_names"),
            F.count("*").alias("row_count"),
        )

    def written(self) -> DataFrame:
        """Return the rows in the table's own folder, including any partition column.

        File listing is retried if a concurrent rewrite moves files. A rewrite that moves them after listing, but
        before the rows are read, causes the read to fail rather than return incomplete results.
        """
        while True:
            state = self._rewrite_state()
            try:
                df = self._read_in_place(*state)
            except (AnalysisException, Py4JJavaError):
                if self._rewrite_state() == state:
                    raise
                continue
            if self._rewrite_state() == state:
                return df

    def read(self) -> DataFrame:
        return self._with_inherited(self.written())

    def parts(self) -> list[str]:
        """List the committed files, plus a single identifier for any inherited rows."""
        return [_INHERITED_PART] * (self.inherited is not None) + sorted(
            map(unquote, self.written().inputFiles())
        )

    def read_parts(self, parts: Sequence[str]) -> DataFrame:
        df = read_files(
            self.spark,
            [part for part in parts if part != _INHERITED_PART],
            self.spec.schema,
        )
        return self._with_inherited(df) if _INHERITED_PART in parts else df

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the written rows whose key appears in ``df``, possibly with a few false positives.

        For a small batch, the keys are pushed down as an IN list so Bloom filters can skip non-matching row groups.
        """
        written_df = self._written_near(df)
        key = self._text_key
        if self.folder.is_empty():
            return written_df
        if key is not None:
            keys_df = (
                df.filter(F.col(key).isNotNull())
                .select(F.hex(key))
                .limit(MAX_LISTED_KEYS + 1)
            )
            if len(hex_keys := keys_df.toArrow()[0]) <= MAX_LISTED_KEYS:
                in_list = ", ".join(
                    f"CAST(X'{hex_key}' AS STRING)" for hex_key in hex_keys.to_pylist()
                )
                return written_df.filter(
                    f"`{key}` IN ({in_list})" if in_list else F.lit(False)
                )
        return prefilter_by_keys(written_df, df, self.spec.key)

    def absent(self, df: DataFrame) -> DataFrame:
        self.finish_rewrite()
        keys = list(self.spec.key)
        new_df = (
            df
            if self.inherited is None
            else exclude_existing_keys(df, self.inherited, keys)
        )
        if self.folder.is_empty():
            return new_df
        return new_df.join(
            self.matching(df).select(keys).distinct(), keys, "left_anti"
        ).select(df.columns)

    def append(self, df: DataFrame) -> int:
        self.finish_rewrite()
        row_count = self._write(df, self.folder)
        self._refresh_catalog()
        return row_count

    def insert_absent(self, df: DataFrame) -> int:
        return self.append(self.absent(df))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from this table.

        If the job is interrupted during the swap, readers see the new data and the next writer completes the swap.
        """
        self._require_own_rows()
        with self._table_swap.preparing() as staging_folder:
            self._write(df, staging_folder / self.folder.name)
            self.finish_rewrite()
        self.finish_rewrite()

    def finish_rewrite(self) -> None:
        """Swap in any fully staged replacements. Only the table's single writer may call this."""
        if self._rewrites.exists() and any(
            [self._table_swap.finish(), self._partition_swap.finish()]
        ):
            self._refresh_catalog()

    @property
    def _stored_schema(self) -> StructType:
        return build_schema(self.spec.schema, self.partition_schema)

    @property
    def _rewrites(self) -> Folder:
        return Folder(self.spark, f"{self.folder.path.rstrip('/')}_rewrites")

    @property
    def _table_swap(self) -> FolderSwap:
        return FolderSwap(self.folder.parent, self._rewrites / "table")

    @property
    def _partition_swap(self) -> FolderSwap:
        return FolderSwap(self.folder, self._rewrites / "partitions")

    def _with_inherited(self, written_df: DataFrame) -> DataFrame:
        df = written_df.select(self.spec.columns)
        return (
            df
            if self.inherited is None
            else self.inherited.select(self.spec.columns).unionByName(df)
        )

    def _written_near(self, df: DataFrame) -> DataFrame:
        """Return the written rows that could match a key in ``df``."""
        return self.written()

    def _require_own_rows(self) -> None:
        if self.inherited is not None:
            raise ValueError(
                "inherited rows can't be rewritten; append them to the table first"
            )

    def _rewrite_state(self) -> list[dict[Folder, list[Folder]]]:
        return (
            [self._table_swap.pending(), self._partition_swap.pending()]
            if self._rewrites.exists()
            else [{}, {}]
        )

    def _read_in_place(self, *state: dict[Folder, list[Folder]]) -> DataFrame:
        """Read the table as if all fully staged replacements had already been swapped in."""
        staged_tables, staged_partitions = (
            [part for parts in pending.values() for part in parts] for pending in state
        )
        root = staged_tables[0] if staged_tables else self.folder
        if not staged_partitions:
            return self._scan([] if root.is_empty() else [root])
        replaced_names = {part.name for part in staged_partitions}
        unchanged_partitions = [
            part
            for part in root.children()
            if part.name not in replaced_names and not is_hidden(part.name)
        ]
        staged_df = self._scan(
            staged_partitions, basePath=staged_partitions[0].parent.path
        )
        return self._scan(unchanged_partitions, basePath=root.path).unionByName(
            staged_df
        )

    def _scan(self, folders: Sequence[Folder], **options: str) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, self._stored_schema)
        # Without a unique option, Spark treats two reads of a path as identical, even with an append in between.
        reader = self.spark.read.schema(self._stored_schema).options(
            listing=uuid.uuid4().hex, **options
        )
        return reader.parquet(*(folder.path for folder in folders))

    @property
    def _text_key(self) -> str | None:
        key, *other_keys = self.spec.key
        return (
            key if self.spec.schema[key].dataType == STRING and not other_keys else None
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*self.spec.key)

    def _write(self, df: DataFrame, folder: Folder) -> int:
        observed_df, observation = observe_row_count(
            self._arranged(
                conform_to_schema(fill_defaults(df, self.spec), self.spec.schema)
            )
        )
        bloom_options = {
            name.format(key=self._text_key): value
            for name, value in _BLOOM_FILTER_OPTIONS.items()
        }
        writer = observed_df.write.mode("append").options(
            **(bloom_options if self._text_key else {})
        )
        writer.partitionBy(self.partition_schema.fieldNames()).parquet(folder.path)
        return observation.get["rows"]

    def _refresh_catalog(self) -> None:
        if self.namespace is None or not self.spark.catalog.tableExists(
            self.catalog_name
        ):
            return
        if self.partition_schema.fields:
            self.spark.catalog.recoverPartitions(self.catalog_name)
        else:
            self.spark.catalog.refreshTable(self.catalog_name)


@dataclass(eq=False)
class MonthlyTable(ParquetTable):
    """An event table partitioned by the month of ``timestamp`` in the time zone ``zone``.

    Appends don't shuffle: each task sorts its own rows and writes one file per month in its data,
    so a month is never bottlenecked on a single task.

    ``stable_times``, which no job enables automatically, assumes that a given key always has the same
    timestamp, as when every row in the folder was loaded from one source table with immutable rows. Key
    lookups are then limited to the batch's own time range, even for large loads.
    """

    zone: str = "UTC"
    stable_times: bool = False

    partition_schema: ClassVar[StructType] = build_schema(
        **{MONTH_COLUMN: IntegerType()}
    )

    def month_of(self, timestamp: Column | str = "timestamp") -> Column:
        return year_month(timestamp, self.zone)

    def read_window(self, window: TimeWindow) -> DataFrame:
        """Read the events in ``window``, pruning partitions explicitly since Spark can't infer them from a time filter."""
        pruned_df = self._written_in_months(
            timestamp_literal(window.start), timestamp_literal(window.end)
        )
        return self._with_inherited(pruned_df).filter(window.holds("timestamp"))

    def clustered(self, df: DataFrame) -> DataFrame:
        """Range-partition ``df`` by month and key, so that a key lookup reads one file per month."""
        return df.repartitionByRange(self.month_of(), *self.spec.key, "timestamp")

    def replace_months(self, months: Sequence[int], df: DataFrame) -> None:
        """Like ``replace``, but overwrite only the partitions for ``months``. Other partitions are left untouched."""
        self._require_own_rows()
        if not months:
            return
        with self._partition_swap.preparing() as staging_folder:
            self._write(df.filter(self.month_of().isin(list(months))), staging_folder)
            for month in months:
                (staging_folder / f"{MONTH_COLUMN}={month}").create()
            self.finish_rewrite()
        self.finish_rewrite()

    def _written_in_months(self, start_time: Column, end_time: Column) -> DataFrame:
        return self.written().filter(
            F.col(MONTH_COLUMN).between(
                self.month_of(start_time), self.month_of(end_time)
            )
        )

    def _written_near(self, df: DataFrame) -> DataFrame:
        if not self.stable_times or self.folder.is_empty():
            return self.written()
        bounds = df.agg(
            F.unix_micros(F.min("timestamp")), F.unix_micros(F.max("timestamp"))
        ).first()
        start_time, end_time = (
            F.timestamp_micros(F.lit(bound).cast("long")) for bound in bounds
        )
        return self._written_in_months(start_time, end_time).filter(
            F.col("timestamp").between(start_time, end_time)
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df.withColumn(MONTH_COLUMN, self.month_of()).sortWithinPartitions(
            MONTH_COLUMN, *self.spec.key, "timestamp"
        )
