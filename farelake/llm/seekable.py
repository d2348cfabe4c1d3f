"""The Zstandard seekable format: independent frames, then a seek table in a skippable frame.

Any Zstandard decoder can read these files sequentially. The seek table adds random access, so a
single frame can be read and decompressed on its own.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers and struct layouts defined by the format.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER, _ENTRY, _FOOTER = "<II", "<II", "<IBI"
_ENTRY_BYTES = struct.calcsize(_ENTRY)
_FOOTER_BYTES = struct.calcsize(_FOOTER)

# Each frame ends with its own checksum, so seek table entries omit it.
_PLAIN_ENTRIES = 0


class SeekableWriter:
    """Buffers records into frames of about `frame_bytes`. No record spans two frames."""

    def __init__(self, file: BinaryIO, frame_bytes: int, level: int):
        self._file = file
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._entries: list[bytes] = []
        self._pending = bytearray()

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        location = len(self._entries), len(self._pending)
        self._pending += record
        if len(self._pending) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self._pending:
            self._end_frame()
        footer = struct.pack(
            _FOOTER, len(self._entries), _PLAIN_ENTRIES, _SEEKABLE_MAGIC
        )
        seek_table = b"".join([*self._entries, footer])
        self._file.write(
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        frame = self._compressor.compress(self._pending)
        self._file.write(frame)
        self._entries.append(struct.pack(_ENTRY, len(frame), len(self._pending)))
        self._pending.clear()


class SeekableReader:
    """Reads individual frames from a file using its seek table."""

    def __init__(self, file: BinaryIO):
        self._file = file
        file.seek(-_FOOTER_BYTES, 2)
        num_frames, descriptor, magic = struct.unpack(_FOOTER, file.read(_FOOTER_BYTES))
        if (descriptor, magic) != (_PLAIN_ENTRIES, _SEEKABLE_MAGIC):
            raise ValueError("The file does not end in a seek table")
        file.seek(-_FOOTER_BYTES - num_frames * _ENTRY_BYTES, 2)
        entries = struct.iter_unpack(_ENTRY, file.read(num_frames * _ENTRY_BYTES))
        self._starts = list(
            accumulate((compressed_size for compressed_size, _ in entries), initial=0)
        )

    def frame(self, index: int) -> bytes:
        """Read and decompress one frame. Raises `zstandard.ZstdError` if it is corrupt."""
        start, end = self._starts[index : index + 2]
        self._file.seek(start)
        return zstandard.decompress(self._file.read(end - start))
