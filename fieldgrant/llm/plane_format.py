"""A random-access file format for token ids, compressed by byte or bit plane.

Ids are split into fixed-size blocks. Each block is transposed into planes, one for every byte or
bit of an id, and each plane is stored as a zstandard frame. With a small vocabulary the high planes
are nearly constant and compress to almost nothing. All numbers are little-endian:

    frames    the planes of block 0, low to high, then those of block 1, and so on
    index     uint64: the file offset of every frame, and of the end of the last one
    trailer   uint64 ids in the file, uint32 ids per block, uint32 bits per plane, 8 magic bytes
"""

import struct
from typing import BinaryIO

import numpy as np
import zstandard

from fieldgrant.llm.tokens import ID_BYTES, ID_DTYPE

MAGIC = b"IDPLANE1"
TRAILER = struct.Struct("<QII8s")
OFFSET_DTYPE = np.dtype("<u8")
PLANE_BITS = (1, 8)


def to_planes(ids: np.ndarray, plane_bits: int) -> list[np.ndarray]:
    """Split a block of ids into 4 byte planes or 32 bit planes, least significant first."""
    byte_planes = np.ascontiguousarray(ids.view(np.uint8).reshape(-1, ID_BYTES).T)
    if plane_bits == 8:
        return list(byte_planes)
    return [
        np.packbits(plane & (1 << bit)) for plane in byte_planes for bit in range(8)
    ]


def from_planes(planes: list[np.ndarray], plane_bits: int, count: int) -> np.ndarray:
    """Reconstruct `count` ids from the planes produced by `to_planes`."""
    ids = np.zeros(count, ID_DTYPE)
    for plane_idx, plane in enumerate(planes):
        if plane.any():
            values = plane if plane_bits == 8 else np.unpackbits(plane, count=count)
            ids |= values.astype(ID_DTYPE) << (plane_idx * plane_bits)
    return ids


class PlaneWriter:
    """Streams ids to an open file, buffering less than one block between calls."""

    def __init__(self, file: BinaryIO, block_ids: int, plane_bits: int):
        self.count = 0
        self._file = file
        self._block_ids = block_ids
        self._plane_bits = plane_bits
        self._compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self._waiting = bytearray()
        self._offsets = [0]

    def append(self, ids: bytes) -> None:
        """Append ids encoded as little-endian unsigned 32-bit integers."""
        self.count += len(ids) // ID_BYTES
        self._waiting += ids
        while len(self._waiting) >= self._block_ids * ID_BYTES:
            self._write_block()

    def finish(self) -> None:
        """Flush the last block, then write the index and the trailer."""
        if self._waiting:
            self._write_block()
        self._file.write(np.array(self._offsets, OFFSET_DTYPE).tobytes())
        self._file.write(
            TRAILER.pack(self.count, self._block_ids, self._plane_bits, MAGIC)
        )

    def _write_block(self) -> None:
        block = self._waiting[: self._block_ids * ID_BYTES]
        del self._waiting[: len(block)]
        for plane in to_planes(np.frombuffer(block, ID_DTYPE), self._plane_bits):
            frame = self._compressor.compress(plane)
            self._file.write(frame)
            self._offsets.append(self._offsets[-1] + len(frame))


class PlaneReader:
    """Reads ranges of ids from an open, seekable file, decoding only the blocks needed."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._latest: tuple[int, np.ndarray] | None = None
        index_end = max(file.seek(0, 2) - TRAILER.size, 0)
        trailer = self._bytes(index_end, index_end + TRAILER.size)
        if len(trailer) < TRAILER.size or not trailer.endswith(MAGIC):
            raise ValueError("this is not a complete file of token ids")
        self.count, self._block_ids, self._plane_bits, _ = TRAILER.unpack(trailer)
        self._planes = 8 * ID_BYTES // self._plane_bits
        num_frames = -(-self.count // self._block_ids) * self._planes
        index = self._bytes(
            index_end - (num_frames + 1) * OFFSET_DTYPE.itemsize, index_end
        )
        self._offsets = np.frombuffer(index, OFFSET_DTYPE).tolist()

    def read(self, start: int, count: int) -> bytes:
        """Read `count` ids from position `start`, as little-endian unsigned 32-bit integers."""
        end = start + count
        if not 0 <= start <= end <= self.count:
            raise IndexError(
                f"ids {start} to {end} are not among the file's {self.count}"
            )
        parts = []
        while start < end:
            block_idx, offset = divmod(start, self._block_ids)
            parts.append(self._block(block_idx)[offset : offset + end - start])
            start += len(parts[-1])
        return b"".join(parts)

    def _block(self, block_idx: int) -> np.ndarray:
        if self._latest is None or self._latest[0] != block_idx:
            start, *ends = self._offsets[
                block_idx * self._planes : (block_idx + 1) * self._planes + 1
            ]
            compressed = np.frombuffer(self._bytes(start, ends[-1]), np.uint8)
            frames = np.split(compressed, [end - start for end in ends[:-1]])
            planes = [
                np.frombuffer(self._decompressor.decompress(f), np.uint8)
                for f in frames
            ]
            count = min(self._block_ids, self.count - block_idx * self._block_ids)
            self._latest = block_idx, from_planes(planes, self._plane_bits, count)
        return self._latest[1]

    def _bytes(self, start: int, end: int) -> bytes:
        self._file.seek(start)
        return self._file.read(end - start)
