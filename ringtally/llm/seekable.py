"""The Zstandard seekable format: independent frames followed by a skippable frame listing their sizes and checksums.

Any Zstandard decoder can read these files sequentially. The seek table allows random access to individual frames.
"""

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

# Magic numbers and layouts from the format specification.
_SKIPPABLE_FRAME_MAGIC = 0x184D2A50
_SEEK_TABLE_FRAME_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_HEADER, _HEADER_BYTES = "<II", 8
_FOOTER, _FOOTER_BYTES = "<IBI", 9
_SEEK_ENTRY_DTYPE = np.dtype(
    [("frame_bytes", "<u4"), ("content_bytes", "<u4"), ("checksum", "<u4")]
)


class CorruptFileError(ValueError):
    """Raised when a file is truncated, corrupt or in an unexpected format."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def compress_frame(
    content: bytes, compressor: zstandard.ZstdCompressor
) -> tuple[bytes, int, int]:
    """Return an independent compressed frame, plus the uncompressed size and checksum for its seek table entry."""
    return compressor.compress(content), len(content), _checksum(content)


class FrameWriter:
    """Writes frames to a stream, keeping only their seek table entries in memory."""

    def __init__(self, stream: BinaryIO):
        self._stream, self._entries = stream, []

    def add(self, frame: bytes, content_bytes: int, checksum: int) -> None:
        self._stream.write(frame)
        self._entries.append((len(frame), content_bytes, checksum))

    def finish(self, metadata: bytes) -> None:
        """Write checksummed `metadata` in a skippable frame, then end the file with the seek table."""
        metadata = zstandard.ZstdCompressor(write_checksum=True).compress(metadata)
        self.add(
            struct.pack(_HEADER, _SKIPPABLE_FRAME_MAGIC, len(metadata)) + metadata,
            0,
            _checksum(b""),
        )
        footer = struct.pack(
            _FOOTER, len(self._entries), _CHECKSUM_FLAG, _SEEKABLE_MAGIC
        )
        seek_table = np.array(self._entries, _SEEK_ENTRY_DTYPE).tobytes() + footer
        self._stream.write(
            struct.pack(_HEADER, _SEEK_TABLE_FRAME_MAGIC, len(seek_table)) + seek_table
        )


class FrameReader:
    """Reads the seek table or individual frames from a file written by `FrameWriter`."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def _decompress(self, offset: int, size: int) -> bytes:
        try:
            return self._decompressor.decompress(self._file.read_at(size, offset))
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"the frame at byte {offset} is damaged: {error}"
            ) from None

    def table(self) -> tuple[np.ndarray, np.ndarray, bytes]:
        """Return the offsets and seek table entries of all content frames, plus the file's metadata."""
        file_size = self._file.size()
        footer = self._file.read_at(
            _FOOTER_BYTES, max(file_size - _FOOTER_BYTES, 0)
        ).rjust(_FOOTER_BYTES)
        n_frames, flags, magic = struct.unpack(_FOOTER, footer)
        entries_start = (
            file_size - _FOOTER_BYTES - n_frames * _SEEK_ENTRY_DTYPE.itemsize
        )
        if (
            magic != _SEEKABLE_MAGIC
            or flags != _CHECKSUM_FLAG
            or not n_frames
            or entries_start < _HEADER_BYTES
        ):
            raise CorruptFileError(
                "the file does not end in a seek table with checksums"
            )
        entries = np.frombuffer(
            self._file.read_at(n_frames * _SEEK_ENTRY_DTYPE.itemsize, entries_start),
            _SEEK_ENTRY_DTYPE,
        )
        offsets = np.concatenate(
            [[0], np.cumsum(entries["frame_bytes"], dtype=np.int64)]
        )
        if offsets[-1] != entries_start - _HEADER_BYTES:
            raise CorruptFileError(
                "the frames of the seek table do not add up to the file"
            )
        metadata_start = int(offsets[-2]) + _HEADER_BYTES
        return (
            offsets[:-2],
            entries[:-1],
            self._decompress(metadata_start, int(offsets[-1]) - metadata_start),
        )

    def frame(self, offset: int, frame_bytes: int, checksum: int) -> bytes:
        """Decompress one frame, verify its checksum and return its content."""
        content = self._decompress(offset, frame_bytes)
        if _checksum(content) != checksum:
            raise CorruptFileError(
                f"the frame at byte {offset} is damaged: its checksum differs"
            )
        return content
