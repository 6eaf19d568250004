"""Encode and parse WARC records (ISO 28500), reading headers first so blocks can be skipped.

Archives are either uncompressed or have one gzip member per record. Members written by this module
store their length in the ``sl`` extra field of the gzip header, so readers can skip them without
decompressing them.
"""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with one extra field, "sl", holding the member size and the uncompressed size.
_SIZED_HEADER = struct.Struct("<4s6x6sII")
_HAS_EXTRA = _GZIP_MAGIC + b"\x08\x04"
_SKIP_FIELD = b"\x0c\x00sl\x08\x00"
_TRAILER = struct.Struct("<II")
_COMPRESSION_LEVEL = 4
_READ_BYTES = 4096
_INFLATE_BYTES = 1024


def encode_record(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Encode a record as a gzip member.

    Null headers are omitted, and line breaks in headers are percent-encoded.
    """
    fields = [f"{name}: {value}" for name, value in headers if value is not None]
    fields = [field.replace("\r", "%0D").replace("\n", "%0A") for field in fields]
    warc_header = "\r\n".join(
        ["WARC/1.1", *fields, f"Content-Length: {len(block)}", "", ""]
    )
    record = warc_header.encode() + block + b"\r\n\r\n"
    compressed = zlib.compress(record, _COMPRESSION_LEVEL, wbits=-zlib.MAX_WBITS)
    member_size = _SIZED_HEADER.size + len(compressed) + _TRAILER.size
    gzip_header = _SIZED_HEADER.pack(_HAS_EXTRA, _SKIP_FIELD, member_size, len(record))
    return gzip_header + compressed + _TRAILER.pack(zlib.crc32(record), len(record))


@dataclass(frozen=True)
class Record:
    """A WARC record with parsed headers and an unread block. Header names are lowercased."""

    offset: int
    headers: dict[str, str]
    _stream: BinaryIO

    def read_payload(self) -> bytes:
        """Read the block and strip any HTTP headers. Call before advancing to the next record."""
        length = int(self.headers["content-length"])
        block = self._stream.read(length)
        if len(block) < length:
            raise ValueError(f"The record at byte {self.offset} is cut short")
        if not self.headers.get("content-type", "").startswith("application/http"):
            return block
        message = io.BytesIO(block)
        while message.readline().rstrip(b"\r\n"):
            continue
        return message.read()


def scan(archive: io.BufferedReader) -> Iterator[Record]:
    """Yield the records of a seekable archive, raising ``ValueError`` if it is corrupt."""
    size = archive.seek(0, io.SEEK_END)
    archive.seek(0)
    is_compressed = archive.peek(2).startswith(_GZIP_MAGIC)
    while (offset := archive.tell()) < size:
        if is_compressed:
            yield from _scan_member(archive)
        elif headers := _read_headers(archive):
            block_start = archive.tell()
            yield Record(offset, headers, archive)
            if archive.seek(block_start + int(headers["content-length"])) > size:
                raise ValueError(f"The record at byte {offset} is cut short")
            while archive.peek(1)[:1] in (b"\r", b"\n"):
                archive.read(1)


def _scan_member(archive: io.BufferedReader) -> Iterator[Record]:
    offset = archive.tell()
    sizes = _read_declared_sizes(archive)
    member = io.BufferedReader(_GzipMemberReader(archive), _INFLATE_BYTES)
    while headers := _read_headers(member):
        block_end = member.tell() + int(headers["content-length"])
        yield Record(offset, headers, member)
        if sizes and member.tell() < block_end and sizes[1] <= block_end + 4:
            archive.seek(offset + sizes[0])
            return
        while (remaining := block_end - member.tell()) > 0:
            if not member.read(min(remaining, 1 << 20)):
                raise ValueError(f"The record at byte {offset} is cut short")


def _read_declared_sizes(archive: io.BufferedReader) -> tuple[int, int] | None:
    """Return ``(member size, uncompressed size)`` from the next gzip member's header.

    Return None if the sizes are missing or inconsistent with the member's trailer.
    """
    offset, sizes = archive.tell(), None
    header = archive.read(_SIZED_HEADER.size).ljust(_SIZED_HEADER.size)
    flags, extra_field, member_size, uncompressed_size = _SIZED_HEADER.unpack(header)
    if (flags, extra_field) == (
        _HAS_EXTRA,
        _SKIP_FIELD,
    ) and member_size > _SIZED_HEADER.size:
        archive.seek(offset + member_size - 4)
        if archive.read(4) == uncompressed_size.to_bytes(4, "little"):
            sizes = member_size, uncompressed_size
    archive.seek(offset)
    return sizes


def _read_headers(stream: BinaryIO) -> dict[str, str] | None:
    """Parse the next record's headers, or return None at EOF. Duplicates keep the last value."""
    version = next((line for line in stream if line.strip()), None)
    if version is None:
        return None
    if not version.startswith(b"WARC/"):
        raise ValueError(f"Expected a WARC record, not {version[:40]!r}")
    headers, name = {}, ""
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if name and line[0] in " \t":
            headers[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip()
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("A record has no valid Content-Length")
    return headers


class _GzipMemberReader(io.RawIOBase):
    """A stream that lazily decompresses one gzip member.

    Once the stream is exhausted, the archive is positioned at the end of the member.
    """

    def __init__(self, archive: BinaryIO) -> None:
        self._archive, self._position = archive, 0
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def readinto(self, buffer) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._archive.read(
                _READ_BYTES
            )
            try:
                data = self._inflater.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise ValueError(f"A gzip member is damaged: {error}") from error
            if not compressed and not data:
                raise ValueError("The last gzip member is cut short")
            self._archive.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)
