"""Write a corpus as binary files of token ids, ordered by document id, and read it back.

Each task writes uniquely named files, and Spark commits the ``manifest`` that lists them. Orphan files from failed
or retried tasks are not in the manifest, so they are never read. See ``token_format`` for the file format.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerflow.llm.arrays import binary_array, slices_by_size
from tellerflow.llm.runtime import select_id_and_text, prepare_workers
from tellerflow.llm.token_format import (
    DOCUMENT_DTYPE,
    TOKEN_ID_DTYPE,
    PlaneLayout,
    TokenFileReader,
    TokenFileWriter,
)
from tellerflow.llm.tokenizing import worker_tokenizer
from tellerflow.session import get_parallelism
from tellerflow.sources.folders import Folder

_MANIFEST = "manifest"
_IDS_PER_READ = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: Folder,
    tokenizer_file: str | Path,
    end_id: int,
    layout: PlaneLayout = PlaneLayout(),
    file_ids: int = 1 << 28,
) -> None:
    """Tokenize full texts with a ``tokenizers`` JSON file, append ``end_id`` to each, and write them to ``folder``.

    A file is rolled over once it has at least ``file_ids`` ids, and no document spans files. Executors access the
    folder through PyArrow, which supports mounted paths, HDFS, S3, GCS and Azure. A folder can be written only once.

    A null text is treated as empty and yields only the end id. Invalid UTF-8 is replaced with U+FFFD. Every row is
    written: null ids sort first, and duplicate ids are ordered by the hash of their text. Other columns are
    ignored. Empty input produces an empty manifest.
    """
    prepare_workers(docs.sparkSession)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write = partial(
        _write_partition,
        folder.uri,
        layout,
        file_ids,
        partial(_encode, definition, end_id),
    )
    folder.create()
    manifest = sorted_docs.withColumn("text", F.make_valid_utf8("text")).mapInArrow(
        write, "file string, n_ids long"
    )
    # File names sort in document order. The unpartitioned window is cheap, since there is only one row per file.
    start_offset = F.sum("n_ids").over(Window.orderBy("file")) - F.col("n_ids")
    manifest.withColumn("start", start_offset).write.parquet((folder / _MANIFEST).path)


def read_token_files(folder: Folder) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (its token offset in the corpus), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, including the end id, ready for ``numpy.frombuffer``.
    """
    prepare_workers(folder.spark)
    manifest = folder.spark.read.parquet((folder / _MANIFEST).path).repartition(
        get_parallelism(folder.spark)
    )
    return manifest.mapInArrow(
        partial(_read_files, folder.uri),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _resolve_path(folder_uri: str, file_name: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(f"{folder_uri}/{file_name}".replace("s3a://", "s3://"), safe=":/@")
    )


def _encode(
    definition: str, end_id: int, docs: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    encoded = worker_tokenizer(definition).encode(docs["text"])
    offsets = encoded.offsets.to_numpy()
    documents = np.empty(len(docs), DOCUMENT_DTYPE)
    documents["doc_id"], documents["has_id"] = (
        docs["doc_id"].fill_null(0),
        docs["doc_id"].is_valid(),
    )
    documents["n_tokens"] = np.diff(offsets) + 1
    return documents, np.insert(encoded.values.to_numpy(), offsets[1:], end_id)


def _write_partition(
    folder_uri: str, layout: PlaneLayout, file_ids: int, encode, batches
) -> Iterator[pa.RecordBatch]:
    encoded_batches = map(encode, batches)
    for file_index, first_batch in enumerate(encoded_batches):
        file_name = f"{TaskContext.get().partitionId():08d}-{file_index:06d}-{uuid.uuid4().hex}.tokens"
        file_system, path = _resolve_path(folder_uri, file_name)
        with file_system.open_output_stream(path) as stream:
            writer = TokenFileWriter(stream, layout)
            for documents, ids in chain([first_batch], encoded_batches):
                writer.append(documents, ids)
                if writer.n_ids >= file_ids:
                    break
            writer.finish()
        yield pa.record_batch({"file": [file_name], "n_ids": [writer.n_ids]})


def _read_files(folder_uri: str, batches) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        file_system, path = _resolve_path(folder_uri, entry["file"])
        with file_system.open_input_file(path) as file:
            reader = TokenFileReader(file)
            for doc_slice in slices_by_size(
                reader.documents["n_tokens"], _IDS_PER_READ
            ):
                documents, offsets = (
                    reader.documents[doc_slice],
                    reader.offsets[doc_slice.start : doc_slice.stop + 1],
                )
                columns = {
                    "doc_id": pa.array(
                        documents["doc_id"].copy(), mask=~documents["has_id"]
                    ),
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": binary_array(
                        (offsets - offsets[0]) * TOKEN_ID_DTYPE.itemsize,
                        reader.ids(offsets[0], offsets[-1]),
                    ),
                }
                yield pa.record_batch(columns)
