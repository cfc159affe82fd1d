"""Support for individual WARC (ISO 28500) records, uncompressed or as one gzip member each."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Mapping
from dataclasses import dataclass
from typing import BinaryIO

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"

_VERSIONS = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_BLANK_LINE = b"\r\n\r\n"
_FIELD_PATTERN = re.compile(r"([!-9;-~]+):(.*)\r\n", re.DOTALL)
_LENGTH_PATTERN = re.compile(r"[0-9]{1,18}")
_HTTP_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*([0-9]{1,18})\b", re.IGNORECASE | re.MULTILINE
)
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_READ_BYTES = 2**14


@dataclass(frozen=True)
class Record:
    """A WARC record: header fields by lowercase name, content block and exclusive end offset."""

    fields: Mapping[str, str]
    block: bytes
    end: int

    def payload(self) -> tuple[bytes | None, int | None, str | None]:
        """Return the payload, size and digest. Revisits have only a declared size and digest."""
        http_headers, body = b"", self.block
        if self.fields.get("content-type", "").startswith("application/http"):
            http_headers, _, body = self.block.partition(_BLANK_LINE)
        if self.fields.get("warc-type") != "revisit":
            return body, len(body), payload_digest(body)
        length_match = _HTTP_LENGTH_PATTERN.search(http_headers)
        digest = self.fields.get("warc-payload-digest")
        return (
            None,
            length_match and int(length_match[1]),
            digest and digest.removeprefix("sha1:"),
        )


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, as is conventional in web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_html_record(
    fields: Mapping[str, object], html: bytes, with_payload: bool
) -> bytes:
    """Build a record for an HTTP response, with or without its body. None fields are omitted."""
    block = (
        _HTTP_HEADER_TEMPLATE % len(html)
        + _BLANK_LINE
        + (html if with_payload else b"")
    )
    headers = {
        **fields,
        "WARC-Payload-Digest": f"sha1:{payload_digest(html)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return b"".join(
        [_VERSIONS[-1], "\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def read_record_at(
    stream: BinaryIO, offset: int, size: int, gzipped: bool, block: bool
) -> Record | None:
    """Read the record at `offset` in a file of `size` bytes. Return None if missing or malformed.

    The content block is left empty unless `block` is true.
    """
    # An uncompressed record must follow a blank line, so headers cannot overlap and no line is
    # parsed twice.
    delimiter = _BLANK_LINE if offset and not gzipped else b""
    stream.seek(max(offset - len(delimiter), 0))
    if stream.read(len(delimiter)) != delimiter:
        return None
    return (
        _read_gzipped_record(stream, block)
        if gzipped
        else _read_plain_record(stream, size, block)
    )


def _read_plain_record(stream: BinaryIO, size: int, with_block: bool) -> Record | None:
    if stream.read(len(_VERSIONS[0])) not in _VERSIONS:
        return None
    fields, name = {}, None
    while (line := stream.readline().decode(errors="replace")) != "\r\n":
        if field_match := _FIELD_PATTERN.fullmatch(line):
            name = field_match[1].lower()
            fields[name] = field_match[2].strip(" \t")
        elif name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip(" \t\r\n")
        else:
            return None
    length_match = _LENGTH_PATTERN.fullmatch(fields.get("content-length", ""))
    if (
        not length_match
        or (end := stream.tell() + int(length_match[0]) + len(_BLANK_LINE)) > size
    ):
        return None
    block = stream.read(int(length_match[0])) if with_block else b""
    stream.seek(end - len(_BLANK_LINE))
    return (
        Record(fields, block, end)
        if stream.read(len(_BLANK_LINE)) == _BLANK_LINE
        else None
    )


def _read_gzipped_record(stream: BinaryIO, with_block: bool) -> Record | None:
    decompressor = zlib.decompressobj(wbits=31)
    buffer = io.BytesIO()
    try:
        while not decompressor.eof and (chunk := stream.read(_READ_BYTES)):
            buffer.write(decompressor.decompress(chunk))
    except zlib.error:
        return None
    size = buffer.tell()
    buffer.seek(0)
    record = _read_plain_record(buffer, size, with_block)
    if not (decompressor.eof and record and record.end == size):
        return None
    return Record(
        record.fields, record.block, stream.tell() - len(decompressor.unused_data)
    )
