"""WARC record encoding and decoding. Each record is a separate gzip member, allowing random access by offset."""

from __future__ import annotations

import base64
import gzip
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

from skyledger.session import register_module_by_value

register_module_by_value(__name__)

RESPONSE, REVISIT = "response", "revisit"
VERSION = "WARC/1.1"
READABLE_VERSIONS = ("WARC/1.0", VERSION)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLANK_LINE = b"\r\n\r\n"
COMPRESSION_LEVEL = 1
GZIP_WBITS = 16 + zlib.MAX_WBITS
# Deflate's maximum compression ratio is about 1000:1, so a scan buffers about 16 MB regardless of record size.
SCAN_CHUNK_BYTES = 2**14
MAX_HEADER_BYTES = 2**24


def encode_record(page: dict, payload: bytes, date: str) -> bytes:
    """Encode a page as a gzipped WARC record. Revisits store only the HTTP headers, including the payload length."""
    is_revisit = page["record_type"] == REVISIT
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _encode_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    headers = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _make_record_id(page["page_id"], page["payload_digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _make_record_id(page["refers_to"], page["payload_digest"])
            if is_revisit
            else None
        ),
        "Page-ID": page["page_id"],
        "Refers-To-Page-ID": page["refers_to"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return gzip.compress(
        _encode_header(VERSION, headers) + block + BLANK_LINE,
        COMPRESSION_LEVEL,
        mtime=0,
    )


def decode_record(member: bytes) -> dict:
    """Decode a record into page metadata and payload. Raises `ValueError` if its declared length or digest is wrong."""
    version, headers, body = _parse_header(gzip.decompress(member))
    length = int(headers.get("content-length", 0))
    if version not in READABLE_VERSIONS or body[length:] != BLANK_LINE:
        raise ValueError("Not one whole WARC record.")
    page = _parse_page_metadata(headers)
    http_headers = {}
    payload = body[:length]
    if headers.get("content-type", "").startswith("application/http"):
        _, http_headers, payload = _parse_header(payload)
    if page["record_type"] == REVISIT:
        content_length = http_headers.get("content-length", "")
        return page | {
            "payload_bytes": (
                int(content_length) if content_length.isdecimal() else None
            ),
            "payload": None,
        }
    if "warc-payload-digest" in headers and not _matches_digest(
        payload, headers["warc-payload-digest"]
    ):
        raise ValueError(
            f"The payload of {headers.get('warc-record-id')} does not have its stated digest."
        )
    return page | {"payload_bytes": len(payload), "payload": payload}


def scan_records(archive: BinaryIO) -> Iterator[dict]:
    """Yield the page metadata, `offset` and `length` of each response and revisit record.

    Raises `ValueError` if the archive is truncated or corrupt, or if a gzip member is not exactly one record.
    """
    for offset, length, prefix, uncompressed_length in _iter_gzip_members(archive):
        version, headers, body = _parse_header(prefix)
        expected_length = (
            len(prefix)
            - len(body)
            + int(headers.get("content-length", 0))
            + len(BLANK_LINE)
        )
        if version not in READABLE_VERSIONS or expected_length != uncompressed_length:
            raise ValueError(
                f"The gzip member at offset {offset} is not one whole WARC record."
            )
        if headers.get("warc-type") in (RESPONSE, REVISIT):
            yield _parse_page_metadata(headers) | {"offset": offset, "length": length}


def _iter_gzip_members(archive: BinaryIO) -> Iterator[tuple[int, int, bytes, int]]:
    """Yield (offset, compressed length, content prefix, uncompressed length) for each gzip member.

    The prefix is buffered until it includes the first blank line or reaches `MAX_HEADER_BYTES`.
    """
    offset, pending = 0, b""
    while pending := pending or archive.read(SCAN_CHUNK_BYTES):
        decompressor = zlib.decompressobj(GZIP_WBITS)
        length = 0
        prefix = b""
        uncompressed_length = 0
        while not decompressor.eof:
            if not (pending := pending or archive.read(SCAN_CHUNK_BYTES)):
                raise ValueError(f"The gzip member at offset {offset} is cut off.")
            try:
                decompressed = decompressor.decompress(pending)
            except zlib.error as error:
                raise ValueError(
                    f"The gzip member at offset {offset} is damaged."
                ) from error
            if len(prefix) < MAX_HEADER_BYTES and BLANK_LINE not in prefix:
                prefix += decompressed
            length += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data
            uncompressed_length = uncompressed_length + len(decompressed)
        yield offset, length, prefix, uncompressed_length
        offset += length


def _parse_page_metadata(headers: dict[str, str]) -> dict:
    uri = headers.get("warc-target-uri", "")
    return {
        "page_id": int(headers["page-id"]) if "page-id" in headers else None,
        # The WARC 1.0 grammar wraps the URI in angle brackets.
        "target_uri": uri[1:-1] if uri.startswith("<") and uri.endswith(">") else uri,
        "record_type": headers.get("warc-type"),
        "refers_to": (
            int(headers["refers-to-page-id"])
            if "refers-to-page-id" in headers
            else None
        ),
        "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha256:")
        or None,
    }


def _matches_digest(payload: bytes, expected_digest: str) -> bool:
    """Return whether the payload matches `expected_digest`, given as `algorithm:value` with a hex or base32 value."""
    algorithm, _, value = expected_digest.lower().partition(":")
    digest = hashlib.new(algorithm.replace("-", ""), payload).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}:{digest}').urn}>"


def _encode_header(start_line: str, headers: dict) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE


def _parse_header(data: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split a message into its start line, headers keyed by lowercase name, and body."""
    header_bytes, _, body = data.partition(BLANK_LINE)
    start_line, *lines = header_bytes.decode(errors="replace").split("\r\n")
    headers = (line.partition(":") for line in lines)
    return start_line, {name.lower(): value.strip() for name, _, value in headers}, body
