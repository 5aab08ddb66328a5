"""Folder operations and Parquet I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty, so joins and unions with it are optimized away."""
    return (
        spark.range(0)
        .select(*(F.lit(None).cast(c.dataType).alias(c.name) for c in schema))
        .limit(0)
    )


def read_files(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read zero or more Parquet files, matching columns to ``schema`` by name."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_dataframe(spark, schema)
    )


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file or folder with this name."""
    return name.startswith(("_", "."))


@dataclass(frozen=True)
class Folder:
    """A path accessible to all executors. It may not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> Folder:
        return Folder(self.spark, self.uri.rpartition("/")[0])

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        file_system, path = self.hadoop()
        return file_system.makeQualified(path).toString()

    def unique_child(self, prefix: str) -> Folder:
        """Return a uniquely named subfolder path."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    def hadoop(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` via the JVM, since PySpark has no wrapper for them."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        file_system, path = self.hadoop()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self.hadoop()
        return file_system.isFile(path)

    def is_empty(self) -> bool:
        """Return whether the folder is missing or has no entries."""
        file_system, path = self.hadoop()
        return (
            not file_system.exists(path)
            or not file_system.listStatusIterator(path).hasNext()
        )

    def create(self) -> None:
        file_system, path = self.hadoop()
        file_system.mkdirs(path)

    def children(self, prefix: str = "") -> list[Folder]:
        """List the entries whose names start with ``prefix``, sorted by name."""
        file_system, path = self.hadoop()
        entries = file_system.listStatus(path) if file_system.exists(path) else []
        names = sorted(entry.getPath().getName() for entry in entries)
        return [self / name for name in names if name.startswith(prefix)]

    def data_files(self) -> dict[str, int]:
        """Map the paths of non-hidden files directly in this folder to modification times in epoch milliseconds."""
        file_system, path = self.hadoop()
        entries = (
            (entry.getPath().getName(), entry)
            for entry in file_system.listStatus(path)
            if entry.isFile()
        )
        return {
            (self / name).path: entry.getModificationTime()
            for name, entry in entries
            if not is_hidden(name)
        }

    def read_bytes(self) -> bytes:
        """Read the file at this path into memory. Intended for small files."""
        file_system, path = self.hadoop()
        with closing(file_system.open(path)) as stream:
            return bytes(stream.readAllBytes())

    def write_bytes(self, content: bytes) -> None:
        """Atomically write a small file to this path, which must not exist."""
        temp_file = self.parent.unique_child("_attempt")
        file_system, path = temp_file.hadoop()
        with closing(file_system.create(path)) as stream:
            stream.write(content)
        temp_file.rename(self)

    def rename(self, target: Folder) -> None:
        """Move this folder to ``target``, which must not exist."""
        file_system, path = self.hadoop()
        _, target_path = target.hadoop()
        file_system.mkdirs(target_path.getParent())
        if file_system.exists(target_path) or not file_system.rename(path, target_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def read(self, schema: StructType) -> DataFrame:
        """Read the Parquet files under this folder recursively, matching columns to ``schema`` by name."""
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", "true")
            .parquet(self.path)
        )

    def read_if_present(self, schema: StructType) -> DataFrame:
        """Like ``read``, but return an empty DataFrame if the folder does not exist yet."""
        return (
            self.read(schema) if self.exists() else empty_dataframe(self.spark, schema)
        )

    def publish_once(
        self, name: str, df: DataFrame, once_written: Callable[[], None] = lambda: None
    ) -> bool:
        """Write ``df`` to the subfolder ``name`` unless it already exists. Return whether it was written.

        Data is staged in an underscore-prefixed folder that Spark's readers skip, so the commit is atomic and
        streams reading this folder never see files from a failed attempt. The ``once_written`` callback runs
        just before the commit.
        """
        if (self / name).exists():
            return False
        staging_folder = self.unique_child("_attempt")
        df.write.parquet(staging_folder.path)
        once_written()
        staging_folder.rename(self / name)
        return True


@dataclass(frozen=True)
class FolderSwap:
    """Crash-safe replacement of the subfolders of ``live``.

    Replacements are staged under ``journal`` and swapped in only when all are complete. Nothing is
    deleted: old files stay in ``<journal>/<run>/replaced`` until a retention policy removes them.
    """

    live: Folder
    journal: Folder

    @contextmanager
    def preparing(self) -> Iterator[Folder]:
        """Yield a staging folder for replacements, and mark it ready for ``finish`` if the block succeeds."""
        run = self.journal.unique_child("run")
        yield run / "writing"
        (run / "writing").rename(run / "ready")

    def pending(self) -> dict[Folder, list[Folder]]:
        """Map each run marked ready to its replacements that have not been swapped in yet."""
        runs = [run for run in self.journal.children() if (run / "ready").exists()]
        return {
            run: [
                staged
                for staged in (run / "ready").children()
                if not is_hidden(staged.name)
            ]
            for run in runs
        }

    def finish(self) -> bool:
        """Commit all ready replacements, including those from interrupted runs. Return whether there were any.

        Only the single writer may call this. Readers read ``pending`` replacements from their staging location.
        """
        replacements = [
            (run, staged)
            for run, staged_folders in self.pending().items()
            for staged in staged_folders
        ]
        for run, staged in replacements:
            target = self.live / staged.name
            if target.exists():
                target.rename(run / "replaced" / staged.name)
            staged.rename(target)
        return bool(replacements)
