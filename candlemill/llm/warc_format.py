"""Serialization and parsing of WARC 1.1 records."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator, Mapping
from typing import NamedTuple

# Favor speed: higher levels take several times as long and save only a few percent.
_GZIP_LEVEL = 1
_HEADER_TERMINATOR = b"\r\n\r\n"


class Record(NamedTuple):
    """A WARC record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP header removed."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_HEADER_TERMINATOR)[2] if is_http else self.block


def compute_digest(data: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, without an algorithm prefix."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_http_header(payload_bytes: int) -> bytes:
    """Build an HTTP 200 response header for an HTML page."""
    return (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {payload_bytes}\r\n\r\n"
    ).encode()


def pack_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting null fields, as its own gzip member to allow random access."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{compute_digest(block)}",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip.compress(
        header + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR, _GZIP_LEVEL, mtime=0
    )


def parse_records(archive: bytes) -> Iterator[Record]:
    """Yield the records of a plain or gzipped archive, raising if one is truncated or malformed."""
    stream = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    for version in filter(bytes.strip, stream):
        if not version.startswith(b"WARC/"):
            raise ValueError(f"Not the start of a WARC record: {version[:40]!r}")
        fields: dict[str, str] = {}
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t" and fields:
                fields[next(reversed(fields))] += " " + line.strip()
            else:
                name, _, value = line.partition(":")
                fields[name.lower()] = value.strip(" \t")
        block = stream.read(length := int(fields.get("content-length", -1)))
        if len(block) != length:
            raise ValueError(f"Record {fields.get('warc-record-id')} is cut off")
        yield Record(fields, block)
