"""Encoding and decoding of WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import gzip
import hashlib
import re
import uuid
from typing import NamedTuple
from urllib.parse import quote

# WARC-Profile of a revisit whose payload is identical to another record's.
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Placeholder for a missing URL, since every response requires a target URI.
NO_URL = "about:invalid"

_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_LEVEL = 4


class Capture(NamedTuple):
    """An archived page. A revisit has no `payload`, but carries the size and digest of the referenced payload."""

    page_id: int | None
    url: str | None
    record_type: str
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    refers_to_url: str | None
    payload: bytes | None


class CorruptRecordError(ValueError):
    """Raised when a record's payload does not match its digest."""


def digest(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_info(file_name: str, date: str) -> bytes:
    """Encode the warcinfo record that starts a WARC file."""
    headers = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    return _encode_record(
        "warcinfo",
        _record_id(file_name),
        date,
        headers,
        b"software: waxledger\r\nformat: WARC 1.1\r\n",
    )


def encode_capture(capture: Capture, date: str) -> bytes:
    """Encode a capture as a response or revisit record.

    Whitespace and control characters in URLs are percent-encoded. Page ids are stored in extension fields.
    """
    headers = {
        "WARC-Target-URI": _encode_target_uri(capture.url),
        "WARC-Payload-Digest": f"sha1:{capture.payload_digest}",
        "Page-ID": capture.page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    if capture.record_type == "revisit":
        headers |= {
            "WARC-Profile": IDENTICAL_PAYLOAD,
            "WARC-Refers-To": _record_id(
                capture.refers_to, capture.refers_to_url, capture.payload_digest, date
            ),
            "WARC-Refers-To-Target-URI": _encode_target_uri(capture.refers_to_url),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": capture.refers_to,
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": capture.payload_bytes,
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (capture.payload or b"")
    record_id = _record_id(capture.page_id, capture.url, capture.payload_digest, date)
    return _encode_record(capture.record_type, record_id, date, headers, block)


def decode_capture(member: bytes) -> Capture:
    """Decode a response or revisit record, validating a response's payload against its digest."""
    headers, body = _split_headers(gzip.decompress(member))
    http_headers, payload = _split_headers(body[: int(headers["Content-Length"])])
    record_type = headers["WARC-Type"]
    expected_digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if record_type == "response" and digest(payload) != expected_digest:
        raise CorruptRecordError(
            f"The payload of {headers['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    target_uris = (
        headers.get(name) for name in ("WARC-Target-URI", "WARC-Refers-To-Target-URI")
    )
    url, refers_to_url = (None if uri == NO_URL else uri for uri in target_uris)
    stored_payload = payload if record_type == "response" else None
    return Capture(
        page_id,
        url,
        record_type,
        int(http_headers["Content-Length"]),
        expected_digest,
        refers_to,
        refers_to_url,
        stored_payload,
    )


def _encode_record(
    record_type: str, record_id: str, date: str, headers: dict, block: bytes
) -> bytes:
    required_headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
    }
    raw_headers = _encode_headers(
        "WARC/1.1", required_headers | headers | {"Content-Length": len(block)}
    )
    return gzip.compress(raw_headers + block + _BLANK_LINE, _LEVEL, mtime=0)


def _encode_headers(start_line: str, fields: dict) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = message.partition(_BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]),
        body,
    )


def _encode_target_uri(url: str | None) -> str:
    return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url) if url else NO_URL


def _record_id(*key_parts: object) -> str:
    """Build a deterministic record id, so that a revisit can reference its response without a lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"
