"""Reader and writer for the Zstandard seekable format: independent frames plus a seek table.

The seek table is stored in a trailing skippable frame, so any Zstandard tool can still decompress
the whole file.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from hoopline.llm.arrays import lengths_to_offsets

# Constants from the format spec: the skippable frame and footer magic numbers, and the flag
# indicating that seek table entries include checksums.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_FOOTER_FORMAT = "<IBI"
_SEEK_ENTRY_DTYPE = np.dtype(
    [("compressed", "<u4"), ("decompressed", "<u4"), ("checksum", "<u4")]
)


class CorruptBundleError(ValueError):
    """Raised when a file has no valid seek table or a frame does not match its entry."""


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class SeekableWriter:
    """Writes records to a file in frames of about ``frame_bytes``. Records never span frames."""

    def __init__(self, file: BinaryIO, frame_bytes: int, level: int = 3) -> None:
        self._file, self._frame_bytes = file, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._pending, self._entries = bytearray(), []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        location = len(self._entries), len(self._pending)
        self._pending += record
        if len(self._pending) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        """Flush the last frame and write the seek table."""
        if self._pending:
            self._end_frame()
        seek_table = np.array(self._entries, _SEEK_ENTRY_DTYPE).tobytes()
        seek_table += struct.pack(
            _FOOTER_FORMAT, len(self._entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        self._file.write(
            struct.pack("<II", _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        frame = self._compressor.compress(self._pending)
        self._file.write(frame)
        self._entries.append((len(frame), len(self._pending), _checksum(self._pending)))
        self._pending = bytearray()


class SeekableReader:
    """Provides random access to a file's frames using its seek table."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = file.seek(0, 2) - struct.calcsize(_FOOTER_FORMAT)
        num_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, self._read(footer_offset, struct.calcsize(_FOOTER_FORMAT))
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _SEEKABLE_MAGIC):
            raise CorruptBundleError(
                "The file does not end in a seek table with checksums"
            )
        table_size = num_frames * _SEEK_ENTRY_DTYPE.itemsize
        self._entries = np.frombuffer(
            self._read(footer_offset - table_size, table_size), _SEEK_ENTRY_DTYPE
        )
        self._starts = lengths_to_offsets(self._entries["compressed"])

    def __len__(self) -> int:
        return len(self._entries)

    def frame(self, index: int) -> bytes:
        """Return the decompressed contents of a frame after verifying its checksum."""
        compressed_size, decompressed_size, checksum = self._entries[index].tolist()
        try:
            frame = self._read(int(self._starts[index]), compressed_size)
            data = self._decompressor.decompress(
                frame, max_output_size=decompressed_size
            )
        except zstandard.ZstdError as error:
            raise CorruptBundleError(f"Frame {index} cannot be decompressed") from error
        if _checksum(data) != checksum:
            raise CorruptBundleError(f"Frame {index} does not match its checksum")
        return data

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptBundleError("The file is shorter than its seek table")
        self._file.seek(offset)
        return self._file.read(size)
