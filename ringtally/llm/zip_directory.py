"""Listing and reading the members of a ZIP or ZIP64 archive with range reads."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class BadArchiveError(ValueError):
    """Raised when an archive is truncated, corrupt or in an unsupported format."""


class _RecordLayout(NamedTuple):
    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.fields)

    def unpack(self, data: bytes, offset: int = 0) -> tuple:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise BadArchiveError(f"a ZIP record {self.signature!r} is missing")
        return struct.unpack_from(self.fields, data, offset)

    def read(self, file: pa.NativeFile, offset: int) -> tuple:
        return self.unpack(file.read_at(self.size, min(offset, file.size())))


# Signatures and layouts from the ZIP specification; unused fields are skipped as padding.
_EOCD = _RecordLayout(b"PK\x05\x06", "<10xHIIH")
_ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<8xQ4x")
_ZIP64_EOCD = _RecordLayout(b"PK\x06\x06", "<32xQQQ")
_CENTRAL_HEADER = _RecordLayout(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<26xHH")
_ZIP64_EXTRA, _OVERFLOWED = 0x0001, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800
_MAX_COMMENT_BYTES = 0xFFFF
_BLOCK_BYTES = 1 << 18


class Member(NamedTuple):
    """An archive member. Its data starts at `offset` and occupies `stored_bytes` after compression with `method`."""

    name: str
    method: int
    offset: int
    stored_bytes: int
    content_bytes: int


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the entry count, size and offset of the central directory."""
    eocd_size = _EOCD.size
    locator_size = _ZIP64_LOCATOR.size
    tail_size = min(file.size(), locator_size + eocd_size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The archive comment may also contain the signature; the real EOCD record is the one whose comment ends at EOF.
    pos = tail.rfind(_EOCD.signature, 0, max(tail_size - eocd_size + 4, 0))
    while pos >= 0 and pos + eocd_size + _EOCD.unpack(tail, pos)[3] != tail_size:
        pos = tail.rfind(_EOCD.signature, 0, pos + 3)
    if pos < 0:
        raise BadArchiveError("the file does not end in a ZIP directory")
    if pos >= locator_size and tail.startswith(
        _ZIP64_LOCATOR.signature, pos - locator_size
    ):
        return _ZIP64_EOCD.read(file, *_ZIP64_LOCATOR.unpack(tail, pos - locator_size))
    return _EOCD.unpack(tail, pos)[:3]


def _apply_zip64_extra(values: tuple[int, ...], extra: bytes) -> list[int]:
    """Replace each overflowed 32-bit value with the next 64-bit value from the ZIP64 extra field."""
    while len(extra) >= 4:
        header_id, size = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_EXTRA:
            zip64_values = list(
                struct.unpack_from(f"<{values.count(_OVERFLOWED)}Q", extra, 4)
            )
            return [
                zip64_values.pop(0) if value == _OVERFLOWED else value
                for value in values
            ]
        extra = extra[4 + size :]
    return list(values)


def read_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield each member's metadata from the central directory and local headers, without reading its content."""
    n_entries, size, offset = _locate_central_directory(file)
    directory = file.read_at(size, min(offset, file.size()))
    pos = 0
    for _ in range(n_entries):
        entry = _CENTRAL_HEADER.unpack(directory, pos)
        (
            flags,
            method,
            stored_bytes,
            content_bytes,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = entry
        name_pos = pos + _CENTRAL_HEADER.size
        extra_pos = name_pos + name_size
        pos = extra_pos + extra_size + comment_size
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise BadArchiveError(f"{name} is encrypted")
        content_bytes, stored_bytes, header_offset = _apply_zip64_extra(
            (content_bytes, stored_bytes, header_offset),
            directory[extra_pos : extra_pos + extra_size],
        )
        # A local header's name and extra field may differ in length from those in the central directory.
        data_offset = (
            header_offset
            + _LOCAL_HEADER.size
            + sum(_LOCAL_HEADER.read(file, header_offset))
        )
        yield Member(name, method, data_offset, stored_bytes, content_bytes)


def read_blocks(file: pa.NativeFile, start: int, stop: int) -> Iterator[bytes]:
    """Lazily read a byte range of a file in blocks."""
    return (
        file.read_at(min(_BLOCK_BYTES, stop - offset), offset)
        for offset in range(start, stop, _BLOCK_BYTES)
    )


def inflate(blocks: Iterable[bytes], gzip: bool) -> Iterator[bytes]:
    """Decompress a raw deflate stream, or any number of gzip members."""
    wbits = 16 + zlib.MAX_WBITS if gzip else -zlib.MAX_WBITS
    decompressor = None
    for block in blocks:
        while block:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(wbits)
            yield decompressor.decompress(block)
            block = decompressor.unused_data
    if decompressor and not decompressor.eof:
        raise BadArchiveError("a compressed member is cut off")
