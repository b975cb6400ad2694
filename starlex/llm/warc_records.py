"""Read and write WARC 1.1 records, one gzip member per record, with support for reading from any byte offset."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_VERSION_LINE_PATTERN = re.compile(rb"WARC/\d\.\d+\r\n")
_HEADER_TERMINATOR = b"\r\n\r\n"
# Deflate writes incompressible data verbatim, in stored blocks of at most this size.
_STORED_BLOCK_BYTES = 65_535
_FETCH_BYTES = 1 << 20
_STEP_BYTES = 1 << 13


class CorruptWarcError(ValueError):
    """Raised when a complete, valid WARC record is not found at an expected record boundary."""


class WarcRecord(NamedTuple):
    """A WARC record and the byte offsets of its gzip member. Header names in ``fields`` are lowercased."""

    offset: int
    end: int
    fields: dict[str, str]
    block: bytes


def format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, including the terminating blank line."""
    return (
        "\r\n".join(
            [first_line, *(f"{name}: {value}" for name, value in fields.items())]
        ).encode()
        + _HEADER_TERMINATOR
    )


def parse_header(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or HTTP message into its header fields and body."""
    header, _, body = message.partition(_HEADER_TERMINATOR)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def compress_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize one record as a gzip member at the given zlib compression ``level``."""
    header = format_header("WARC/1.1", {**fields, "Content-Length": len(block)})
    return zlib.compress(header + block + _HEADER_TERMINATOR, level, _GZIP_WBITS)


class WarcReader:
    """Reads records from any byte range of a WARC file."""

    def __init__(self, file: pa.NativeFile, name: str) -> None:
        self._file = file
        self._name = name
        self._size = file.size()
        self._fetched = b""
        self._fetched_from = 0

    def records(self, start: int, end: int) -> Iterator[WarcRecord]:
        """Yield the records that begin in the byte range ``[start, end)``. The last one may extend past ``end``.

        Splits that partition a file yield each record exactly once, or one of them raises ``CorruptWarcError``.
        """
        end = min(end, self._size)
        offset = self._first_record(start, end) if start else 0
        while offset < end:
            record = self._record_at(offset)
            # Validate the next split's first record too: its reader would silently skip it if corruption follows closely.
            if record is None or (
                record.end >= end and not self._starts_record(record.end)
            ):
                raise CorruptWarcError(
                    f"{self._name} is damaged at or shortly after byte {offset}"
                )
            yield record
            offset = record.end

    def _read(self, offset: int) -> bytes:
        """Return up to ``_STEP_BYTES`` bytes starting at ``offset``, refilling the read buffer if needed."""
        buffer_pos = offset - self._fetched_from
        if buffer_pos < 0 or min(
            offset + _STEP_BYTES, self._size
        ) > self._fetched_from + len(self._fetched):
            self._fetched = self._file.read_at(
                min(_FETCH_BYTES, self._size - offset), offset
            )
            self._fetched_from, buffer_pos = offset, 0
        return self._fetched[buffer_pos : buffer_pos + _STEP_BYTES]

    def _first_record(self, offset: int, end: int) -> int:
        """Scan for the gzip magic bytes of a valid record and return its offset, or ``end`` if the range has none."""
        while offset < end:
            magic_pos = self._read(offset).find(_GZIP_MAGIC)
            if magic_pos < 0:
                offset += _STEP_BYTES - len(_GZIP_MAGIC) + 1
            elif offset + magic_pos < end and self._starts_record(offset + magic_pos):
                return offset + magic_pos
            else:
                offset += magic_pos + 1
        return end

    def _starts_record(self, candidate_offset: int) -> bool:
        """Check that consecutive valid members run from this offset to EOF, or for more than one stored block.

        A payload may be a nested archive whose members appear verbatim in the file. Such a false match fails within
        one stored block, where the enclosing member inserts its own framing bytes.
        """
        offset = candidate_offset
        while offset < self._size and offset - candidate_offset <= _STORED_BLOCK_BYTES:
            record = self._record_at(offset)
            if record is None:
                return False
            offset = record.end
        return True

    def _record_at(self, offset: int) -> WarcRecord | None:
        """Parse the record at ``offset``. Return None if its gzip header, checksum, WARC header or length is invalid."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content, end = bytearray(), offset
        while not decompressor.eof:
            if end >= self._size or not b"WARC/".startswith(content[:5]):
                return None
            chunk = self._read(end)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return None
            end += len(chunk) - len(decompressor.unused_data)
        fields, body = parse_header(bytes(content))
        length = fields.get("content-length", "")
        if not (
            _VERSION_LINE_PATTERN.match(content)
            and length.isdecimal()
            and body[int(length) :] == _HEADER_TERMINATOR
        ):
            return None
        return WarcRecord(offset, end, fields, body[: int(length)])
