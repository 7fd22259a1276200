"""Serialize and parse WARC 1.1 response and revisit records for web pages.

Three extension fields make the round trip lossless: ``Page-ID``, ``Refers-To-Page-ID``, and ``Page-URL``, which holds
the JSON-encoded URL when it is not usable as a target URI.
"""

import base64
import hashlib
import json
import string
from collections.abc import Iterator, Mapping
from typing import Any
from urllib.parse import quote

from strataloom.llm.seekable import CorruptBundleError

RESPONSE = "response"
REVISIT = "revisit"

_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_BLANK_LINE = b"\r\n\r\n"
_NO_URL = "about:blank"


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def format_record(page: Mapping[str, Any], date: str) -> bytes:
    """Serialize a page as a revisit record if it has an ``original``, otherwise as a response with its ``payload``."""
    original = page["original"]
    target_uri = _target_uri(page["url"])
    block = (
        _HTTP_HEADER_TEMPLATE % page["payload_bytes"]
        + _BLANK_LINE
        + (b"" if original else page["payload"])
    )
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": f"sha1:{page['payload_digest']}",
        "Page-ID": page["page_id"],
        "Page-URL": None if target_uri == page["url"] else json.dumps(page["url"]),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{original['record_id']}>",
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            _VERSION,
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(record: bytes) -> dict[str, Any]:
    """Parse a record into page fields, validating a response's payload against its declared length and digest."""
    header, _, body = record.partition(_BLANK_LINE)
    fields = _parse_headers(header)
    if not header.startswith(b"WARC/") or fields.get("content-length") != str(
        len(body) - len(_BLANK_LINE)
    ):
        raise CorruptBundleError("These bytes are not one whole WARC record.")
    http_header, _, payload = body[: -len(_BLANK_LINE)].partition(_BLANK_LINE)
    size = int(_parse_headers(http_header)["content-length"])
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    is_response = fields["warc-type"] == RESPONSE
    if is_response and (size, digest) != (len(payload), payload_digest(payload)):
        raise CorruptBundleError(
            f"The payload of {fields['warc-record-id']} does not match its digest."
        )
    return {
        "record_id": fields["warc-record-id"].strip("<>"),
        "page_id": json.loads(fields.get("page-id", "null")),
        "url": (
            json.loads(fields["page-url"])
            if "page-url" in fields
            else fields["warc-target-uri"]
        ),
        "record_type": fields["warc-type"],
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to_record": (
            None if is_response else fields["warc-refers-to"].strip("<>")
        ),
        "refers_to": json.loads(fields.get("refers-to-page-id", "null")),
        "payload": payload if is_response else None,
    }


def record_spans(content: bytes) -> Iterator[tuple[int, int]]:
    """Yield ``(offset, length)`` for each record. Boundaries come from ``Content-Length``, never from payload text."""
    offset = 0
    while offset < len(content):
        header_end = content.find(_BLANK_LINE, offset)
        content_length = (
            _parse_headers(content[offset:header_end]).get("content-length", "")
            if header_end >= 0
            else ""
        )
        if not content_length.isdecimal():
            raise CorruptBundleError(f"No WARC record begins at offset {offset}.")
        length = header_end - offset + int(content_length) + 2 * len(_BLANK_LINE)
        yield offset, length
        offset += length


def _parse_headers(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}


def _target_uri(url: str | None) -> str:
    return quote(url, string.punctuation) if url else _NO_URL
