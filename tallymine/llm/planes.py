"""A compressed file format for token ids with random access.

The ids are split into fixed-size blocks. Each block is transposed into byte planes or bit planes, each holding the
same byte or bit of every id, and each plane is stored as one zstandard frame. High-order planes have low entropy and
compress well; all-zero planes take no space. All integers are little-endian::

    planes      the planes of block 0, least significant first, then those of block 1, ...
    index       the file offset of every plane and of the index itself, 64 bits each
    trailer     number of ids (64 bits), ids per block (32), bits per plane (32), the 8 magic bytes TMPLANE1
"""

import struct
from dataclasses import dataclass
from itertools import batched, pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard

from tallymine.llm.token_ids import PACKED_ID_DTYPE

_MAGIC = b"TMPLANE1"
_TRAILER_FORMAT = "<QII8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)
_OFFSET_DTYPE = np.dtype("<u8")


@dataclass(frozen=True)
class BlockLayout:
    """The number of ids per block and the plane width: 8 for byte planes or 1 for bit planes."""

    block_ids: int = 65_536
    plane_bits: int = 8

    def __post_init__(self) -> None:
        if self.block_ids < 1 or self.plane_bits not in (1, 8):
            raise ValueError("a block needs at least one id, and a plane 1 or 8 bits")

    @property
    def n_planes(self) -> int:
        """The number of planes per block."""
        return 8 * PACKED_ID_DTYPE.itemsize // self.plane_bits

    def to_planes(self, ids: np.ndarray) -> np.ndarray:
        """Transpose a block of ids into one row of bytes per plane."""
        planes = (
            ids.astype(PACKED_ID_DTYPE)
            .view(np.uint8)
            .reshape(-1, PACKED_ID_DTYPE.itemsize)
            .T
        )
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"),
                axis=1,
                bitorder="little",
            )
        return np.ascontiguousarray(planes)

    def from_planes(self, planes: list[bytes], n_ids: int) -> np.ndarray:
        """Reconstruct a block of ids from the output of ``to_planes``. An empty plane is treated as all zeros."""
        plane_bytes = (n_ids * self.plane_bits + 7) // 8
        rows = np.frombuffer(
            b"".join(plane or bytes(plane_bytes) for plane in planes), np.uint8
        ).reshape(-1, plane_bytes)
        if self.plane_bits == 1:
            rows = np.packbits(
                np.unpackbits(rows, axis=1, count=n_ids, bitorder="little"),
                axis=0,
                bitorder="little",
            )
        return np.stack(rows, axis=1).view(PACKED_ID_DTYPE).ravel()


class PlaneWriter:
    """Writes token ids to a new file, buffering less than one block between appends."""

    def __init__(self, stream: BinaryIO | pa.NativeFile, layout: BlockLayout) -> None:
        self.n_ids = 0
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._waiting = np.empty(0, PACKED_ID_DTYPE)
        self._index = [0]

    def append(self, ids: np.ndarray) -> None:
        """Append ids and flush any complete blocks."""
        self.n_ids += len(ids)
        buffered = np.concatenate((self._waiting, ids.astype(PACKED_ID_DTYPE)))
        n_to_flush = len(buffered) - len(buffered) % self._layout.block_ids
        for block in buffered[:n_to_flush].reshape(-1, self._layout.block_ids):
            self._write_block(block)
        self._waiting = buffered[n_to_flush:].copy()

    def finish(self) -> None:
        """Flush the final partial block, then write the index and the trailer."""
        if len(self._waiting):
            self._write_block(self._waiting)
        self._stream.write(np.array(self._index, _OFFSET_DTYPE).tobytes())
        self._stream.write(
            struct.pack(
                _TRAILER_FORMAT,
                self.n_ids,
                self._layout.block_ids,
                self._layout.plane_bits,
                _MAGIC,
            )
        )

    def _write_block(self, ids: np.ndarray) -> None:
        for plane in self._layout.to_planes(ids):
            frame = self._compressor.compress(plane) if plane.any() else b""
            self._stream.write(frame)
            self._index.append(self._index[-1] + len(frame))


class PlaneReader:
    """Reads a range of token ids from a file, fetching only the blocks that overlap the range."""

    def __init__(self, file: pa.NativeFile) -> None:
        trailer_offset = file.size() - _TRAILER_BYTES
        trailer = file.read_at(_TRAILER_BYTES, max(trailer_offset, 0))
        if trailer_offset < 0 or not trailer.endswith(_MAGIC):
            raise ValueError("not a complete file of token ids")
        self.n_ids, ids_per_block, plane_bits, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        self._file = file
        self._layout = BlockLayout(ids_per_block, plane_bits)
        index_bytes = (
            self._blocks_for(self.n_ids) * self._layout.n_planes + 1
        ) * _OFFSET_DTYPE.itemsize
        self._index = np.frombuffer(
            file.read_at(index_bytes, trailer_offset - index_bytes), _OFFSET_DTYPE
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the ids from position ``start`` (inclusive) to ``stop`` (exclusive)."""
        if not 0 <= start <= stop <= self.n_ids:
            raise IndexError(
                f"ids {start} to {stop} are not within the file's {self.n_ids}"
            )
        ids_per_block = self._layout.block_ids
        n_planes = self._layout.n_planes
        first_block = start // ids_per_block
        offsets = self._index[
            first_block * n_planes : self._blocks_for(stop) * n_planes + 1
        ].tolist()
        data = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
        frames = (
            data[begin - offsets[0] : end - offsets[0]]
            for begin, end in pairwise(offsets)
        )
        planes = (zstandard.decompress(frame) if frame else b"" for frame in frames)
        blocks = [
            self._layout.from_planes(
                block_planes, min(ids_per_block, self.n_ids - block_idx * ids_per_block)
            )
            for block_idx, block_planes in enumerate(
                batched(planes, n_planes), first_block
            )
        ]
        n_skipped = first_block * ids_per_block
        return np.concatenate([np.empty(0, PACKED_ID_DTYPE), *blocks])[
            start - n_skipped : stop - n_skipped
        ]

    def _blocks_for(self, n_ids: int) -> int:
        return -(-n_ids // self._layout.block_ids)
