"""Serialize and parse individual WARC records, uncompressed or as gzip members."""

import re
import zlib
from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WINDOW = 16 + zlib.MAX_WBITS
GZIP_LEVEL = 3
BLANK_LINE = b"\r\n\r\n"
READ_CHUNK_BYTES = 2**13


class InvalidRecordError(ValueError):
    """Raised when the bytes at an offset are not a complete, well-formed record."""


def serialize_record(fields: dict[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a record with the given header fields, adding ``Content-Length``."""
    header_fields = fields | {"Content-Length": len(block)}
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in header_fields.items())]
    )
    record = header.encode() + BLANK_LINE + block + BLANK_LINE
    return zlib.compress(record, GZIP_LEVEL, GZIP_WINDOW) if compress else record


def payload(fields: dict[str, str], block: bytes) -> bytes:
    """Return the body if the block is an HTTP message, otherwise the whole block."""
    is_http = fields.get("content-type", "").startswith("application/http")
    return block.partition(BLANK_LINE)[2] if is_http else block


class WarcRangeReader:
    """Buffered reader for one byte range of an open file. Records may extend past the range."""

    def __init__(self, stream: pa.NativeFile, name: str, start: int, end: int):
        self.stream = stream
        self.name = name
        self.size = stream.size()
        self.compressed = name.endswith(".gz")
        self.start, self.end = start, end
        self.held = stream.read_at(
            min(end + READ_CHUNK_BYTES, self.size) - start, start
        )

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the (start, end) offsets of candidate records in the range, in ascending order."""
        magic = GZIP_MAGIC if self.compressed else PLAIN_MAGIC
        for match in re.finditer(re.escape(magic), self.held):
            offset = self.start + match.start()
            if offset < self.end:
                with suppress(InvalidRecordError):
                    yield offset, self._successor(offset)

    def record(self, offset: int) -> tuple[dict[str, str], bytes, int]:
        """Parse the record at ``offset`` into (header fields, block, next record offset)."""
        if self.compressed:
            chunks, end_offsets = zip(*self._inflate(offset))
            record = b"".join(chunks)
            next_offset = end_offsets[-1]
        else:
            next_offset = self._successor(offset)
            record = self._read(offset, next_offset - offset)
        header, _, rest = record.partition(BLANK_LINE)
        fields, length = self._fields(header, offset)
        if rest[length:] != BLANK_LINE:
            raise self._fault(offset, "its block does not have the stated length")
        return fields, rest[:length], next_offset

    def _successor(self, offset: int) -> int:
        if self.compressed:
            return max(end for _, end in self._inflate(offset))
        read_size = READ_CHUNK_BYTES
        while (
            BLANK_LINE not in (buffer := self._read(offset, read_size))
            and len(buffer) == read_size
        ):
            read_size *= 2
        header = buffer.partition(BLANK_LINE)[0]
        trailer_offset = (
            offset + len(header) + len(BLANK_LINE) + self._fields(header, offset)[1]
        )
        if self._read(trailer_offset, len(BLANK_LINE)) != BLANK_LINE:
            raise self._fault(offset, "its block does not have the stated length")
        return trailer_offset + len(BLANK_LINE)

    def _fields(self, header: bytes, offset: int) -> tuple[dict[str, str], int]:
        """Parse and validate a header, returning its fields and declared content length."""
        lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
            "\r\n"
        )
        pairs = (line.partition(":") for line in lines[1:])
        fields = {name.lower(): value.strip() for name, _, value in pairs}
        length_match = re.fullmatch(r"[0-9]{1,18}", fields.get("content-length", ""))
        if not (
            header.startswith(PLAIN_MAGIC) and "warc-type" in fields and length_match
        ):
            raise self._fault(offset, "its header lacks the version, type or length")
        return fields, int(length_match[0])

    def _inflate(self, offset: int) -> Iterator[tuple[bytes, int]]:
        """Decompress a gzip member, yielding each chunk and the file offset consumed so far."""
        decompressor = zlib.decompressobj(GZIP_WINDOW)
        position = offset
        while not decompressor.eof:
            chunk = self._read(position, READ_CHUNK_BYTES)
            if not chunk:
                raise self._fault(offset, "the file ends within it")
            position += len(chunk)
            try:
                yield decompressor.decompress(chunk), position - len(
                    decompressor.unused_data
                )
            except zlib.error as error:
                raise self._fault(offset, str(error)) from error

    def _read(self, offset: int, length: int) -> bytes:
        length = min(length, self.size - offset)
        buffer_offset = offset - self.start
        if length <= 0:
            return b""
        if buffer_offset + length <= len(self.held):
            return self.held[buffer_offset : buffer_offset + length]
        return self.stream.read_at(length, offset)

    def _fault(self, offset: int, reason: str) -> InvalidRecordError:
        return InvalidRecordError(
            f"no record at byte {offset} of {self.name}: {reason}"
        )
