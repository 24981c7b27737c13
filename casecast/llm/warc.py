"""Locate and hash the WARC records that start in a byte range, even in a corrupt file.

An uncompressed record is delimited by its ``Content-Length``; in a ``.gz`` file, each record is a
gzip member. Unparseable bytes up to the start of the next record are hashed as a separate record,
so every byte of a file is covered by a digest. A range that starts inside a record with an embedded
archive also yields the embedded records, and does so consistently across replicas.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa

RECORD_SCHEMA = pa.schema(
    {
        "position": pa.int64(),
        "length": pa.int64(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
        "digest": pa.binary(),
    }
)

_WARC_VERSION_PATTERN = re.compile(rb"WARC/\d\.\d\d?\r\n")
_GZIP_MAGIC_PATTERN = re.compile(rb"\x1f\x8b\x08")
_MAX_SIGNATURE_BYTES = 16
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_CHUNK_BYTES = 2**14
_BUFFER_BYTES = 2**22


class WarcReader:
    """Reader for an open WARC file. Memory use is bounded regardless of record size."""

    def __init__(self, file: pa.NativeFile, size: int, compressed: bool) -> None:
        self._file = file
        self._size = size
        self._compressed = compressed
        self._marker = _GZIP_MAGIC_PATTERN if compressed else _WARC_VERSION_PATTERN
        self._buffer, self._buffered_at = b"", 0

    def records(self, start: int, end: int) -> Iterator[dict]:
        """Yield a ``RECORD_SCHEMA`` row for each record that starts in this range.

        Any unparseable bytes after the last record are yielded as well.
        """
        position = self._next_start(start, end) if start else 0
        if position >= end:
            return
        while position < self._size and (
            position < end or not self._starts_at(position)
        ):
            header = self._header(position)
            if self._compressed:
                parsed_end = self._member_end(position)
            else:
                parsed_end = self._block_end(position, header)
            record_end = parsed_end or self._next_start(position + 1, self._size)
            digest = hashlib.sha256()
            for offset in range(position, record_end, _READ_CHUNK_BYTES):
                digest.update(
                    self._read(offset, min(_READ_CHUNK_BYTES, record_end - offset))
                )
            yield {
                "position": position,
                "length": record_end - position,
                "record_id": _get_header_field(header, b"WARC-Record-ID"),
                "target_uri": _get_header_field(header, b"WARC-Target-URI"),
                "digest": digest.digest(),
            }
            position = record_end

    def _read(self, offset: int, length: int = _READ_CHUNK_BYTES) -> bytes:
        buffer_offset = offset - self._buffered_at
        if buffer_offset < 0 or buffer_offset + min(length, self._size - offset) > len(
            self._buffer
        ):
            self._buffer = self._file.read_at(
                min(_BUFFER_BYTES, self._size - offset), offset
            )
            self._buffered_at, buffer_offset = offset, 0
        return self._buffer[buffer_offset : buffer_offset + length]

    def _next_start(self, start: int, end: int) -> int:
        """Return the offset of the first record in this range, or ``end`` if there is none."""
        for offset in range(start, min(end, self._size), _READ_CHUNK_BYTES):
            for match in self._marker.finditer(
                self._read(offset, _READ_CHUNK_BYTES + _MAX_SIGNATURE_BYTES)
            ):
                if self._starts_at(offset + match.start()):
                    return min(offset + match.start(), end)
        return end

    def _starts_at(self, position: int) -> bool:
        return bool(
            _WARC_VERSION_PATTERN.match(self._opening(position, _MAX_SIGNATURE_BYTES))
        )

    def _opening(self, position: int, length: int) -> bytes:
        """Read up to ``length`` content bytes at ``position``, or fewer if decompression fails."""
        if not self._compressed:
            return self._read(position, length)
        while length:
            try:
                return zlib.decompressobj(_GZIP_WBITS).decompress(
                    self._read(position), length
                )
            except zlib.error:
                length //= 2
        return b""

    def _header(self, position: int) -> bytes:
        header, separator, _ = self._opening(position, _READ_CHUNK_BYTES).partition(
            _BLANK_LINE
        )
        return (
            header + separator
            if separator and _WARC_VERSION_PATTERN.match(header)
            else b""
        )

    def _block_end(self, position: int, header: bytes) -> int | None:
        length = _get_header_field(header, b"Content-Length") or ""
        if not re.fullmatch("[0-9]{1,18}", length):
            return None
        end = position + len(header) + int(length) + len(_BLANK_LINE)
        is_terminated = (
            end <= self._size and self._read(end - len(_BLANK_LINE), 4) == _BLANK_LINE
        )
        return end if is_terminated else None

    def _member_end(self, position: int) -> int | None:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        try:
            while not decompressor.eof and (chunk := self._read(position)):
                position += len(chunk)
                decompressor.decompress(chunk)
        except zlib.error:
            return None
        return position - len(decompressor.unused_data) if decompressor.eof else None


def _get_header_field(header: bytes, name: bytes) -> str | None:
    match = re.search(rb"\r\n" + name + rb":([^\r\n]*)", header, re.IGNORECASE)
    return match and match[1].strip().decode(errors="replace")
