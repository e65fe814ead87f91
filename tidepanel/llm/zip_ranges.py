"""Read a ZIP file's central directory and member lines using byte-range reads.

Record layouts follow the ZIP application note, sections 4.3 and 4.5.3.
"""

from __future__ import annotations

import io
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs

STORED, DEFLATED = 0, 8

_ZIP64_SENTINEL = 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x1, 0x800
_CHUNK_BYTES = 2**20


class CorruptArchiveError(ValueError):
    """Raised for malformed archive data, but not for storage I/O failures."""


class Member(NamedTuple):
    name: str
    method: int
    start: int
    size: int


class _RecordFormat(NamedTuple):
    """A fixed-size record's signature and the `struct` layout of the fields we need."""

    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return len(self.signature) + struct.calcsize(self.layout)

    def unpack(self, data: bytes) -> tuple[int, ...]:
        if len(data) != self.size or not data.startswith(self.signature):
            raise CorruptArchiveError(
                f"expected a record with the signature {self.signature!r}"
            )
        return struct.unpack_from(self.layout, data, len(self.signature))


_END = _RecordFormat(b"PK\x05\x06", "<6xHIIH")
_ZIP64_LOCATOR = _RecordFormat(b"PK\x06\x07", "<4xQ4x")
_ZIP64_END = _RecordFormat(b"PK\x06\x06", "<28xQQQ")
_ENTRY = _RecordFormat(b"PK\x01\x02", "<4xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordFormat(b"PK\x03\x04", "<22xHH")


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow filesystem and path."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def open_package(uri: str) -> pa.NativeFile:
    filesystem, path = locate(uri)
    return filesystem.open_input_file(path)


def read_range(file: pa.NativeFile, start: int, size: int) -> bytes:
    if start < 0 or size < 0 or start + size > file.size():
        raise CorruptArchiveError("a byte range lies outside the file")
    return file.read_at(size, start)


def read_directory_entries(file: pa.NativeFile) -> Iterator[Member]:
    """Yield each central directory entry with the byte range of its data."""
    count, size, start = _locate_central_directory(file)
    if start + size > file.size():
        raise CorruptArchiveError("the central directory lies outside the file")
    directory = io.BufferedReader(file.get_stream(start, size), _CHUNK_BYTES)
    for _ in range(count):
        entry = _ENTRY.unpack(directory.read(_ENTRY.size))
        flags, method, stored_size, original_size, *lengths, header_offset = entry
        raw_name, extra, _ = map(directory.read, lengths)
        if flags & _ENCRYPTED:
            raise CorruptArchiveError("a member is encrypted")
        _, stored_size, header_offset = _resolve_zip64_values(
            [original_size, stored_size, header_offset], extra
        )
        local_lengths = _LOCAL_HEADER.unpack(
            read_range(file, header_offset, _LOCAL_HEADER.size)
        )
        name = raw_name.decode("utf-8" if flags & _UTF8_NAME else "cp437", "replace")
        data_offset = header_offset + _LOCAL_HEADER.size + sum(local_lengths)
        if data_offset + stored_size > file.size():
            raise CorruptArchiveError("a member lies outside the file")
        yield Member(name, method, data_offset, stored_size)


def read_member_lines(
    file: pa.NativeFile, member: Member, split_start: int, split_end: float
) -> Iterator[bytes]:
    """Yield the member's lines that start in the byte range `(split_start, split_end]`.

    A split starting at byte 0 also includes the first line. Deflated or gzipped members can only
    be read from byte 0.
    """
    member_end = member.start + member.size
    chunks = (
        read_range(file, offset, min(_CHUNK_BYTES, member_end - offset))
        for offset in range(member.start + split_start, member_end, _CHUNK_BYTES)
    )
    if member.method not in (STORED, DEFLATED):
        raise CorruptArchiveError(
            f"{member.name} has the unknown compression method {member.method}"
        )
    if member.method == DEFLATED:
        chunks = inflate(chunks, -zlib.MAX_WBITS)
    if member.name.endswith(".gz"):
        chunks = inflate(chunks)

    position, partial_line = split_start, b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        for line in lines:
            if position > split_start or not split_start:
                yield line
            position += len(line) + 1
            if position > split_end:
                return
    if position > split_start or not split_start:
        yield partial_line


def inflate(
    chunks: Iterable[bytes], window_bits: int = 16 + zlib.MAX_WBITS
) -> Iterator[bytes]:
    """Decompress concatenated streams (gzip members by default) into chunks of bounded size."""
    decompressor = None
    try:
        for chunk in chunks:
            output = b""
            while chunk or (decompressor and len(output) == _CHUNK_BYTES):
                decompressor = decompressor or zlib.decompressobj(window_bits)
                yield (output := decompressor.decompress(chunk, _CHUNK_BYTES))
                if decompressor.eof:
                    chunk, decompressor = decompressor.unused_data, None
                else:
                    chunk = decompressor.unconsumed_tail
    except zlib.error as error:
        raise CorruptArchiveError(str(error)) from error
    if decompressor:
        raise CorruptArchiveError("compressed data ends early")


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    tail_size = min(file.size(), _ZIP64_LOCATOR.size + _END.size + 0xFFFF)
    tail = read_range(file, file.size() - tail_size, tail_size)
    offset = len(tail) - _END.size + 1
    # The end record is followed by a comment, which may itself contain the signature.
    while offset > 0 and (offset := tail.rfind(_END.signature, 0, offset + 3)) >= 0:
        count, size, start, comment_size = _END.unpack(
            tail[offset : offset + _END.size]
        )
        if offset + _END.size + comment_size == len(tail):
            locator = tail[max(offset - _ZIP64_LOCATOR.size, 0) : offset]
            if not locator.startswith(_ZIP64_LOCATOR.signature):
                return count, size, start
            (zip64_end_offset,) = _ZIP64_LOCATOR.unpack(locator)
            return _ZIP64_END.unpack(
                read_range(file, zip64_end_offset, _ZIP64_END.size)
            )
    raise CorruptArchiveError("no end of central directory")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Read sizes and offsets that overflow 32 bits from the ZIP64 extra field."""
    overflow_count = values.count(_ZIP64_SENTINEL)
    while overflow_count and len(extra) >= 4:
        tag, size = struct.unpack_from("<HH", extra)
        if tag == 1 and min(size, len(extra) - 4) >= 8 * overflow_count:
            zip64_values = iter(struct.unpack_from(f"<{overflow_count}Q", extra, 4))
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        extra = extra[4 + size :]
    return values
