"""A compressed file format for token ids that supports random access.

The ids are split into fixed-length chunks. Each chunk is transposed into four byte planes, least significant
first, and each plane is one zstandard frame. With a small vocabulary, the high planes take almost no space.

    frames    four per chunk
    index     the byte offset of every frame and of the index itself, as uint64
    trailer   the total id count and the ids per chunk, as uint64, followed by the magic bytes TOKPLNS1

All numbers are little-endian. Reading does not require Spark, so a training job can use `TokenFile` directly.
"""

import os
import struct
from itertools import pairwise
from typing import Self
from urllib.parse import urlsplit

import numpy as np
import pyarrow.fs
import zstandard

CHUNK_IDS = 1 << 16

_BYTE_PLANES = 4
_MAGIC = b"TOKPLNS1"
_TRAILER = struct.Struct("<QQ8s")


class TokenFileWriter:
    """Token file writer that buffers at most one chunk. A failed write leaves the file without a trailer."""

    def __init__(
        self, uri: str, chunk_ids: int = CHUNK_IDS, compression_level: int = 3
    ):
        fs, path = _resolve_filesystem(uri)
        fs.create_dir(path.rpartition("/")[0])
        self.n_ids, self.chunk_ids = 0, chunk_ids
        self._stream = fs.open_output_stream(path)
        self._compressor = zstandard.ZstdCompressor(
            compression_level, write_checksum=True
        )
        self._index = [0]
        self._pending = np.empty(0, "<u4")

    def append(self, ids: np.ndarray) -> None:
        self.n_ids += len(ids)
        self._pending = np.concatenate([self._pending, ids.astype("<u4")])
        while len(self._pending) >= self.chunk_ids:
            self._write_chunk()

    def _write_chunk(self) -> None:
        chunk, self._pending = np.split(self._pending, [self.chunk_ids])
        for plane in chunk.view(np.uint8).reshape(-1, _BYTE_PLANES).T:
            self._index.append(
                self._index[-1]
                + self._stream.write(self._compressor.compress(plane.tobytes()))
            )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type, *_) -> None:
        with self._stream:
            if exc_type is None:
                if len(self._pending):
                    self._write_chunk()
                self._stream.write(np.array(self._index, "<u8").tobytes())
                self._stream.write(_TRAILER.pack(self.n_ids, self.chunk_ids, _MAGIC))


class TokenFile:
    """Random-access reader that decompresses only the chunks containing the requested ids."""

    def __init__(self, uri: str):
        fs, path = _resolve_filesystem(uri)
        self._file = fs.open_input_file(path)
        trailer_offset = self._file.size() - _TRAILER.size
        trailer = (
            self._file.read_at(_TRAILER.size, trailer_offset)
            if trailer_offset >= 0
            else b""
        )
        if not trailer.endswith(_MAGIC):
            raise ValueError(f"{uri} is not a complete token file")
        self.n_ids, self.chunk_ids, _ = _TRAILER.unpack(trailer)
        index_bytes = 8 * (_BYTE_PLANES * -(-self.n_ids // self.chunk_ids) + 1)
        self._index = np.frombuffer(
            self._file.read_at(index_bytes, trailer_offset - index_bytes), "<u8"
        )
        self._decompressor = zstandard.ZstdDecompressor()
        self._held = -1, np.empty(0, "<u4")

    def read(self, start: int, count: int) -> np.ndarray:
        if not 0 <= start <= start + count <= self.n_ids:
            raise IndexError(f"the file has {self.n_ids} ids, not {count} from {start}")
        parts = [np.empty(0, "<u4")]
        while count:
            chunk_index, offset = divmod(start, self.chunk_ids)
            parts.append(self._chunk(chunk_index)[offset : offset + count])
            start = start + len(parts[-1])
            count = count - len(parts[-1])
        return np.concatenate(parts)

    def _chunk(self, chunk_index: int) -> np.ndarray:
        if self._held[0] != chunk_index:
            offsets = self._index[
                _BYTE_PLANES * chunk_index : _BYTE_PLANES * (chunk_index + 1) + 1
            ].tolist()
            compressed = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
            frames = (
                compressed[start - offsets[0] : end - offsets[0]]
                for start, end in pairwise(offsets)
            )
            planes = [
                np.frombuffer(self._decompressor.decompress(frame), np.uint8)
                for frame in frames
            ]
            self._held = chunk_index, np.stack(planes, axis=1).view("<u4").ravel()
        return self._held[1]

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._file.close()


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow filesystem and path."""
    parts = urlsplit(uri)
    if parts.scheme in ("", "file"):
        return pyarrow.fs.LocalFileSystem(), os.path.abspath(parts.path)
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
