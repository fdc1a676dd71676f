"""Serialize and parse individual WARC records (ISO 28500), either uncompressed or as one gzip member each."""

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO
from urllib.parse import quote

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
PAGE_ID_PATTERN = r"^<urn:page:(-?\d+):"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_READ_AHEAD_BYTES = 4096
_UNKNOWN_URL = "urn:unknown"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER = re.compile(
    rb"WARC/1\.\d\r\n((?:(?:[\w-]++:|[ \t])[^\r\n]*+\r\n)*+)(?:(\r\n)|[^\r\n]*+\r?\Z)"
)
_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d{1,18})[ \t]*\r$")
_FIELD = re.compile(r"(?m)^([\w-]+):(.*(?:\n[ \t].*)*)")
_CONTROL_CHARS = re.compile(r"[\x00-\x20\x7f]")

ReadAt = Callable[[int, int], bytes]


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    date: str,
) -> bytes:
    """Serialize a page as a `response` record, or as a `revisit` of page `refers_to` with only the HTTP headers."""
    digest = payload_digest(payload)
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _format_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _CONTROL_CHARS.sub(
            lambda match: quote(match[0]), url or _UNKNOWN_URL
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if refers_to is None:
        block += payload
    else:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _format_record_id(refers_to, digest),
        }
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def compress_record(record: bytes, level: int) -> bytes:
    """Compress a record as its own gzip member so that readers can seek directly to it."""
    return zlib.compress(record, level, _GZIP_WBITS)


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest of a payload in uppercase base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def plain_successor(read: ReadAt, offset: int) -> int | None:
    """Return the offset of the next record, or None if no complete record starts at `offset`."""
    read_size = _READ_AHEAD_BYTES
    while (
        (header := _HEADER.match(chunk := read(offset, read_size)))
        and not header[2]
        and len(chunk) == read_size
    ):
        read_size *= 4
    if (
        not header
        or not header[2]
        or not (length_match := _CONTENT_LENGTH.search(header[1]))
    ):
        return None
    end = offset + header.end() + int(length_match[1])
    return (
        end + len(_BLANK_LINE) if read(end, len(_BLANK_LINE)) == _BLANK_LINE else None
    )


def gzip_successor(read: ReadAt, offset: int) -> int | None:
    """Return the offset of the next gzip member, or None if no member with a valid checksum starts at `offset`."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    while not decompressor.eof and (chunk := read(offset, _READ_AHEAD_BYTES)):
        try:
            decompressor.decompress(chunk)
        except zlib.error:
            return None
        offset += len(chunk)
    return offset - len(decompressor.unused_data) if decompressor.eof else None


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield the WARC records in an uncompressed stream. Raises ValueError on malformed input."""
    while version := stream.readline():
        if not version.startswith(PLAIN_MAGIC):
            raise ValueError(f"expected a WARC record and found {version[:20]!r}")
        lines = []
        while (line := stream.readline()).strip(b"\r\n"):
            lines.append(line)
        headers = _parse_header_fields(b"".join(lines))
        block = stream.read(int(headers.get("content-length", 0)))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(
                f"the record {headers.get('warc-record-id')} does not end where its length says"
            )
        yield _parse_record(headers, block)


def _parse_record(headers: dict[str, str], block: bytes) -> dict:
    http_headers, payload = b"", block
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = block.partition(_BLANK_LINE)
    url = headers.get("warc-target-uri", _UNKNOWN_URL)
    record = {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to": headers.get("warc-refers-to"),
        "url": None if url == _UNKNOWN_URL else url,
        "date": headers.get("warc-date"),
        "http_headers": http_headers.decode(errors="replace"),
    }
    if record["record_type"] != "revisit":
        return record | {
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": payload_digest(payload),
        }
    length_match = _CONTENT_LENGTH.search(http_headers + b"\r")
    declared_digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    return record | {
        "payload_bytes": length_match and int(length_match[1]),
        "payload_digest": declared_digest or None,
    }


def _parse_header_fields(raw_headers: bytes) -> dict[str, str]:
    return {
        name.lower(): value.strip(" \t\r")
        for name, value in _FIELD.findall(raw_headers.decode(errors="replace"))
    }


def _format_record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{digest}>"
