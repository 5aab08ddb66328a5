"""A byte- or bit-shuffled file format for token ids, which a training data loader can read without Spark.

    chunk ... | chunk index | document index | footer

Each chunk holds a fixed number of ids; only the last one in a file may be shorter. A chunk is transposed into planes,
one per byte or bit of an id, and each plane is stored as a zstandard frame with a checksum. High-order planes are
nearly constant and compress very well. The chunk index stores the size of every frame, so any range of ids can be
fetched in a single read. All numbers are little-endian.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from tellerflow.llm.arrays import sizes_to_offsets

TOKEN_ID_DTYPE = np.dtype("<u4")
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])

_MAGIC = b"TOKPLN01"
_FRAME_SIZE = np.dtype("<u4")
# Fields: total id count, document index size in bytes, ids per chunk, bits per plane, magic bytes.
_FOOTER = struct.Struct("<QQIB8s")


@dataclass(frozen=True)
class PlaneLayout:
    """Storage layout: ``chunk_ids`` ids per chunk, with ``plane_bits`` set to 8 for byte planes or 1 for bit planes."""

    chunk_ids: int = 1 << 16
    plane_bits: int = 8

    def __post_init__(self) -> None:
        if self.chunk_ids < 1 or self.plane_bits not in (1, 8):
            raise ValueError(
                f"need chunks of at least one id, in planes of 1 or 8 bits, not {self}"
            )

    @property
    def planes(self) -> int:
        return 8 * TOKEN_ID_DTYPE.itemsize // self.plane_bits

    def transpose(self, ids: np.ndarray) -> list[bytes]:
        planes = (
            ids.astype(TOKEN_ID_DTYPE)
            .view(np.uint8)
            .reshape(-1, TOKEN_ID_DTYPE.itemsize)
            .T
        )
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"), axis=1
            )
        return [plane.tobytes() for plane in planes]

    def restore(self, plane_buffers: list[bytes], n_ids: int) -> np.ndarray:
        planes = np.frombuffer(b"".join(plane_buffers), np.uint8).reshape(
            self.planes, -1
        )
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=1, count=n_ids), axis=0, bitorder="little"
            )
        return np.stack(list(planes), axis=1).reshape(-1).view(TOKEN_ID_DTYPE)


class TokenFileWriter:
    """Streaming token file writer. Between calls, it buffers only a partial chunk and the two indexes."""

    def __init__(self, stream: pa.NativeFile, layout: PlaneLayout) -> None:
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._pending = np.empty(0, TOKEN_ID_DTYPE)
        self._frame_sizes: list[int] = []
        self._documents = [np.empty(0, DOCUMENT_DTYPE)]
        self.n_ids = 0

    def append(self, documents: np.ndarray, ids: np.ndarray) -> None:
        """Append ``documents`` (``DOCUMENT_DTYPE`` records) and their concatenated token ``ids``."""
        self._documents.append(documents)
        self.n_ids += len(ids)
        self._pending = np.concatenate([self._pending, ids.astype(TOKEN_ID_DTYPE)])
        while len(self._pending) >= self._layout.chunk_ids:
            self._write_chunk()

    def finish(self) -> None:
        if len(self._pending):
            self._write_chunk()
        document_index = self._compressor.compress(
            np.concatenate(self._documents).tobytes()
        )
        footer = _FOOTER.pack(
            self.n_ids,
            len(document_index),
            self._layout.chunk_ids,
            self._layout.plane_bits,
            _MAGIC,
        )
        self._stream.write(
            np.array(self._frame_sizes, _FRAME_SIZE).tobytes() + document_index + footer
        )

    def _write_chunk(self) -> None:
        chunk, self._pending = np.split(self._pending, [self._layout.chunk_ids])
        frames = [
            self._compressor.compress(plane) for plane in self._layout.transpose(chunk)
        ]
        self._frame_sizes += map(len, frames)
        self._stream.write(b"".join(frames))


class TokenFileReader:
    """Random-access reader for a file's ``n_ids`` token ids. Document ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer_offset = file.size() - _FOOTER.size
        footer = (
            file.read_at(_FOOTER.size, footer_offset) if footer_offset >= 0 else b""
        )
        if not footer.endswith(_MAGIC):
            raise ValueError("not a complete token file")
        self.n_ids, doc_index_size, chunk_ids, plane_bits, _ = _FOOTER.unpack(footer)
        self._file = file
        self._layout = PlaneLayout(chunk_ids, plane_bits)
        self._decompressor = zstandard.ZstdDecompressor()

        chunk_index_size = (
            -(-self.n_ids // chunk_ids) * self._layout.planes * _FRAME_SIZE.itemsize
        )
        indexes = file.read_at(
            chunk_index_size + doc_index_size,
            footer_offset - doc_index_size - chunk_index_size,
        )
        self._frames = sizes_to_offsets(
            np.frombuffer(indexes[:chunk_index_size], _FRAME_SIZE)
        )
        self.documents = np.frombuffer(
            self._decompressor.decompress(indexes[chunk_index_size:]), DOCUMENT_DTYPE
        )
        self.offsets = sizes_to_offsets(self.documents["n_tokens"])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in the range ``[start, stop)``, reading only the chunks that contain them."""
        if not 0 <= start <= stop <= self.n_ids:
            raise IndexError(
                f"the file has {self.n_ids} ids, and none from {start} to {stop}"
            )
        chunk_size = self._layout.chunk_ids
        n_planes = self._layout.planes
        start_chunk = start // chunk_size
        stop_chunk = -(-stop // chunk_size)
        frame_offsets = self._frames[start_chunk * n_planes : stop_chunk * n_planes + 1]
        data = self._file.read_at(
            frame_offsets[-1] - frame_offsets[0], frame_offsets[0]
        )
        frames = [
            self._decompressor.decompress(data[begin:end])
            for begin, end in pairwise(frame_offsets - frame_offsets[0])
        ]
        chunks = [
            self._layout.restore(
                frames[first_frame : first_frame + n_planes],
                min(chunk_size, self.n_ids - chunk * chunk_size),
            )
            for chunk, first_frame in zip(
                range(start_chunk, stop_chunk), range(0, len(frames), n_planes)
            )
        ]
        return np.concatenate([np.empty(0, TOKEN_ID_DTYPE), *chunks])[
            start - start_chunk * chunk_size : stop - start_chunk * chunk_size
        ]
