"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

BLANK_LINE = b"\r\n\r\n"
GZIP_WBITS = 31
READ_BYTES = 1 << 14


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or a record does not match its declared length or digest."""


def build_message(start_line: str, headers: Mapping[str, object], body: bytes) -> bytes:
    """Serialize a WARC record or HTTP response: a start line, headers, a blank line and a body."""
    lines = [start_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + BLANK_LINE + body


def parse_message(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a message into its headers, keyed by lowercase name, and its body."""
    head, _, body = data.partition(BLANK_LINE)
    lines = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def pack_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    record = (
        build_message("WARC/1.1", {**headers, "Content-Length": len(block)}, block)
        + BLANK_LINE
    )
    return zlib.compress(record, level, GZIP_WBITS)


def unpack_records(
    stream: BinaryIO,
) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Yield each record's file offset, compressed length, headers and content block, loading one record at a time."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(READ_BYTES):
        decompressor = zlib.decompressobj(GZIP_WBITS)
        parts = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(READ_BYTES)):
                raise CorruptArchiveError(
                    f"The archive ends inside the record at offset {offset}"
                )
            parts.append(decompressor.decompress(buffer))
            length = length + len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data

        headers, body = parse_message(b"".join(parts))
        if headers.get("content-length") != str(len(body) - len(BLANK_LINE)):
            raise CorruptArchiveError(
                f"The gzip member at offset {offset} is not one record of the length it states"
            )
        yield offset, length, headers, body.removesuffix(BLANK_LINE)
        offset += length
