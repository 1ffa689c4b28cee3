"""A compressed file format for token IDs that supports random access.

IDs are split into fixed-size blocks. Each block is transposed into byte planes or bit planes, and each
plane is stored as one checksummed zstandard frame. With a small vocabulary, the high-order planes
compress to almost nothing. A file contains, in little-endian byte order:

- the frames, block by block, least significant plane first;
- the chunk index: the offset of every frame and the end of the last one, as 64-bit integers;
- the trailer: the ID count, the three fields of ``Layout``, and a magic string.

This module does not depend on Spark, so a training loop can use it to read the files.
"""

from __future__ import annotations

import re
import struct
from dataclasses import astuple, dataclass

import numpy as np
import zstandard
from pyarrow import fs

_TRAILER_FORMAT = "<QIHH8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)
_MAGIC = b"IDPLANE1"


@dataclass(frozen=True)
class Layout:
    """Block layout: ``block_ids`` IDs per block, ``id_bytes`` bytes per ID, and planes of ``plane_bits`` (8 or 1) bits."""

    block_ids: int = 1 << 18
    id_bytes: int = 4
    plane_bits: int = 8

    def __post_init__(self):
        if (
            self.block_ids < 1
            or self.id_bytes not in (1, 2, 4)
            or self.plane_bits not in (1, 8)
        ):
            raise ValueError(f"{self} is not a possible layout")

    @property
    def planes(self) -> int:
        return 8 * self.id_bytes // self.plane_bits

    def to_planes(self, ids: np.ndarray) -> list[np.ndarray]:
        """Split a block of IDs into planes, least significant first."""
        byte_planes = (
            ids.astype(f"<u{self.id_bytes}")
            .view(np.uint8)
            .reshape(-1, self.id_bytes)
            .T.copy()
        )
        if self.plane_bits == 8:
            return list(byte_planes)
        return [
            np.packbits(plane & (1 << bit)) for plane in byte_planes for bit in range(8)
        ]

    def from_planes(self, planes: list[np.ndarray], count: int) -> np.ndarray:
        """Reassemble a block of ``count`` IDs from its planes."""
        ids = np.zeros(count, "<u4")
        for plane_idx, plane in enumerate(planes):
            values = (
                plane if self.plane_bits == 8 else np.unpackbits(plane, count=count)
            )
            ids |= values.astype(np.uint32) << plane_idx * self.plane_bits
        return ids


class TokenWriter:
    """Context manager that writes one token file, buffering at most one block plus the last appended IDs."""

    def __init__(self, uri: str, layout: Layout):
        file_system, path = _locate(uri)
        file_system.create_dir(path.rpartition("/")[0])
        self._stream = file_system.open_output_stream(path)
        self._layout = layout
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._pending = np.zeros(0, np.uint32)
        self._frame_ends = [0]
        self.count = 0

    def __enter__(self) -> TokenWriter:
        return self

    def __exit__(self, exc_type, *_) -> None:
        with self._stream:
            if exc_type is None:
                if len(self._pending):
                    self._write_block(self._pending)
                self._stream.write(np.array(self._frame_ends, "<u8").tobytes())
                self._stream.write(
                    struct.pack(
                        _TRAILER_FORMAT, self.count, *astuple(self._layout), _MAGIC
                    )
                )

    def append(self, ids: np.ndarray) -> None:
        """Append token IDs to the file."""
        if len(ids) and int(ids.max()) >= 256**self._layout.id_bytes:
            raise ValueError(
                f"the id {ids.max()} does not fit in {self._layout.id_bytes} bytes"
            )
        self.count += len(ids)
        self._pending = np.concatenate([self._pending, ids])
        while len(self._pending) >= self._layout.block_ids:
            block, self._pending = np.split(self._pending, [self._layout.block_ids])
            self._write_block(block)

    def _write_block(self, ids: np.ndarray) -> None:
        for plane in self._layout.to_planes(ids):
            self._frame_ends.append(
                self._frame_ends[-1]
                + self._stream.write(self._compressor.compress(plane))
            )


class TokenReader:
    """Context manager that reads ranges of IDs from one token file, decompressing only the blocks needed."""

    def __init__(self, uri: str):
        file_system, path = _locate(uri)
        self._file = file_system.open_input_file(path)
        index_end = self._file.size() - _TRAILER_BYTES
        trailer = self._file.read_at(_TRAILER_BYTES, max(index_end, 0))
        if not trailer.endswith(_MAGIC):
            raise ValueError(f"{uri} is not a complete token file")
        self.count, *layout_fields, _ = struct.unpack(_TRAILER_FORMAT, trailer)
        self.layout = Layout(*layout_fields)
        index_bytes = 8 * (
            -(-self.count // self.layout.block_ids) * self.layout.planes + 1
        )
        self._index = np.frombuffer(
            self._file.read_at(index_bytes, index_end - index_bytes), "<i8"
        )
        self._last_number, self._last_block = None, None

    def __enter__(self) -> TokenReader:
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def read(self, start: int, count: int) -> np.ndarray:
        """Read ``count`` IDs from position ``start`` as little-endian unsigned 32-bit integers."""
        if not 0 <= start <= start + count <= self.count:
            raise IndexError(
                f"{count} ids from {start} on are not among the file's {self.count}"
            )
        block_size = self.layout.block_ids
        chunks = [np.zeros(0, "<u4")]
        for block_start in range(start - start % block_size, start + count, block_size):
            chunks.append(
                self._block(block_start // block_size)[
                    max(start - block_start, 0) : start + count - block_start
                ]
            )
        return np.concatenate(chunks)

    def _block(self, block_idx: int) -> np.ndarray:
        if block_idx != self._last_number:
            layout = self.layout
            offsets = self._index[
                block_idx * layout.planes : (block_idx + 1) * layout.planes + 1
            ]
            compressed = np.frombuffer(
                self._file.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
            )
            frames = np.split(compressed, offsets[1:-1] - offsets[0])
            planes = [
                np.frombuffer(zstandard.decompress(frame), np.uint8) for frame in frames
            ]
            count = min(layout.block_ids, self.count - block_idx * layout.block_ids)
            self._last_number, self._last_block = block_idx, layout.from_planes(
                planes, count
            )
        return self._last_block


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    if local_match := re.fullmatch(r"(?:file:/*)?(/.*)", uri):
        return fs.LocalFileSystem(), local_match[1]
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
