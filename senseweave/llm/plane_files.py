"""A file format that stores blocks of token ids as compressed bit or byte planes.

Files are little-endian and contain these sections, in order:

- chunks: for each block of ids, one zstandard frame per plane, least significant plane first;
- chunk index: the size of every frame, as unsigned 32-bit integers;
- documents: an Arrow stream of ``doc_id`` and ``n_tokens``;
- footer: a fixed-size record with the layout and the offsets of the previous two sections.
"""

from __future__ import annotations

import struct
from dataclasses import astuple, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from senseweave.llm import ragged

_MAGIC = b"PLANES01"
# Bits per id, bits per plane, ids per block; id count, index offset, documents offset; magic bytes.
_FOOTER = "<3I3Q8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER)


@dataclass(frozen=True)
class Layout:
    """Block and plane sizes for ids. ``plane_bits`` is 1 for bit planes and 8 for byte planes."""

    id_bits: int
    plane_bits: int = 8
    block_ids: int = 65_536

    def __post_init__(self) -> None:
        if (
            self.plane_bits not in (1, 8)
            or not 0 < self.id_bits <= 32
            or self.block_ids < 1
        ):
            raise ValueError(f"Not a valid layout: {self}")

    @property
    def shifts(self) -> range:
        return range(0, self.id_bits, self.plane_bits)

    def to_planes(self, ids: np.ndarray) -> list[np.ndarray]:
        planes = [(ids >> shift).astype(np.uint8) for shift in self.shifts]
        return (
            planes
            if self.plane_bits == 8
            else [np.packbits(plane & 1) for plane in planes]
        )

    def from_planes(self, planes: list[bytes], count: int) -> np.ndarray:
        ids = np.zeros(count, "<u4")
        for shift, data in zip(self.shifts, planes):
            plane = np.frombuffer(data, np.uint8)
            values = (
                plane if self.plane_bits == 8 else np.unpackbits(plane, count=count)
            )
            ids |= values.astype(np.uint32) << shift
        return ids


class PlaneWriter:
    """Buffers token ids and writes them to a file one block at a time."""

    def __init__(self, file: pa.NativeFile, layout: Layout) -> None:
        self._file, self._layout = file, layout
        self._compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self._pending = np.empty(0, np.uint32)
        self._frame_sizes: list[int] = []
        self.n_ids = 0

    def append(self, ids: np.ndarray) -> None:
        self.n_ids += len(ids)
        pending = np.concatenate([self._pending, ids])
        block_size = self._layout.block_ids
        while len(pending) >= block_size:
            self._write_chunk(pending[:block_size])
            pending = pending[block_size:]
        self._pending = pending

    def finish(self, documents: pa.Table) -> None:
        """Flush any partial block, then write the chunk index, documents and footer."""
        if len(self._pending):
            self._write_chunk(self._pending)
        index_offset = self._file.tell()
        self._file.write(np.array(self._frame_sizes, "<u4").tobytes())
        docs_offset = self._file.tell()
        stream = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        with pa.ipc.new_stream(stream, documents.schema, options=options) as writer:
            writer.write_table(documents)
        self._file.write(stream.getvalue())
        self._file.write(
            struct.pack(
                _FOOTER,
                *astuple(self._layout),
                self.n_ids,
                index_offset,
                docs_offset,
                _MAGIC,
            )
        )

    def _write_chunk(self, ids: np.ndarray) -> None:
        for plane in self._layout.to_planes(ids):
            self._frame_sizes.append(self._file.write(self._compressor.compress(plane)))


class PlaneReader:
    """Provides random access to a file's token ids, reading only the required chunks."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._footer_at = max(0, file.size() - _FOOTER_BYTES)
        footer = file.read_at(_FOOTER_BYTES, self._footer_at)
        if len(footer) < _FOOTER_BYTES or not footer.endswith(_MAGIC):
            raise ValueError("Not a complete file of token planes.")
        *layout, self.n_ids, index_offset, self._documents_at, _ = struct.unpack(
            _FOOTER, footer
        )
        self.layout = Layout(*layout)
        index = file.read_at(self._documents_at - index_offset, index_offset)
        self._frames = ragged.lengths_to_offsets(np.frombuffer(index, "<u4"))
        self._decompressor = zstandard.ZstdDecompressor()
        self._held: tuple[int, np.ndarray] | None = None

    def documents(self) -> pa.Table:
        """Read each document's ``doc_id`` and ``n_tokens``, in the order its tokens are stored."""
        stream = self._file.read_at(
            self._footer_at - self._documents_at, self._documents_at
        )
        return pa.ipc.open_stream(stream).read_all()

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions ``[start, stop)``."""
        block_size = self.layout.block_ids
        parts = [
            self._chunk(i)[max(0, start - i * block_size) : stop - i * block_size]
            for i in range(start // block_size, -(-stop // block_size))
        ]
        return np.concatenate([np.empty(0, "<u4"), *parts])

    def _chunk(self, chunk_idx: int) -> np.ndarray:
        if self._held is None or self._held[0] != chunk_idx:
            n_planes = len(self.layout.shifts)
            block_size = self.layout.block_ids
            offsets = self._frames[
                chunk_idx * n_planes : (chunk_idx + 1) * n_planes + 1
            ]
            data = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
            frames = (
                data[start:stop] for start, stop in pairwise(offsets - offsets[0])
            )
            planes = [self._decompressor.decompress(frame) for frame in frames]
            count = min(block_size, self.n_ids - chunk_idx * block_size)
            self._held = chunk_idx, self.layout.from_planes(planes, count)
        return self._held[1]
