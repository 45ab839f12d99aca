"""Serialize pages to individual WARC 1.1 records (ISO 28500) and parse them back.

Page ids are stored in two extension fields, ``WARC-Page-ID`` and ``WARC-Refers-To-Page-ID``.
"""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Non-alphanumeric characters that may appear in a URI without percent-encoding.
_URI_SAFE_CHARACTERS = "!#$%&'()*+,/:;=?@[]"


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the compressed warcinfo record that starts each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _compress_record(
        fields, b"software: tapledger\r\nformat: WARC File Format 1.1\r\n"
    )


def page_record(page: dict, repeat: int, date: str) -> bytes:
    """Build the compressed record for a page, where ``repeat`` is the number of preceding identical rows.

    The record is a revisit of the page's ``original`` if it has no ``payload`` or an identical row already stored it.
    """
    original = page["original"]
    payload = page["payload"]
    is_revisit = original is not None and (payload is None or repeat > 0)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(
            page["page_id"], page["url"], page["content"], repeat, date
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": (
            _format_digest(bytes.fromhex(page["sha1"]))
            if payload is None
            else _compute_digest(payload)
        ),
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % page["payload_bytes"]
    )
    if not is_revisit:
        return _compress_record(fields, http_header + _BLANK_LINE + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            original["page_id"], original["url"], page["content"], 0, date
        ),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original["page_id"],
    }
    return _compress_record(fields | revisit_fields, http_header + _BLANK_LINE)


def parse_pages(stream: BinaryIO) -> Iterator[dict]:
    """Yield response and revisit records from an uncompressed archive, raising on truncation or a digest mismatch."""
    while version := stream.readline():
        if version != _VERSION:
            raise ValueError(f"a WARC record cannot start with {version[:20]!r}")
        fields = _parse_headers(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        block = stream.read(int(fields["content-length"]))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE or fields[
            "warc-block-digest"
        ] != _compute_digest(block):
            raise ValueError(f"record {fields['warc-record-id']} is damaged")
        if fields["warc-type"] in ("response", "revisit"):
            yield _parse_page(fields, block)


def _parse_page(fields: dict[str, str], block: bytes) -> dict:
    http_header, _, payload = block.partition(_BLANK_LINE)
    is_response = fields["warc-type"] == "response"
    if is_response and fields["warc-payload-digest"] != _compute_digest(payload):
        raise ValueError(f"the payload of record {fields['warc-record-id']} is damaged")
    page_ids = {
        name: int(fields[name])
        for name in ("warc-page-id", "warc-refers-to-page-id")
        if name in fields
    }
    return {
        "page_id": page_ids.get("warc-page-id"),
        "url": fields["warc-target-uri"],
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to": page_ids.get("warc-refers-to-page-id"),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_bytes": (
            len(payload)
            if is_response
            else int(_parse_headers(http_header.splitlines()[1:])["content-length"])
        ),
        "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:"),
        "payload": payload if is_response else None,
    }


def _parse_headers(lines: Iterator[bytes]) -> dict[str, str]:
    return {
        name.lower(): value.strip()
        for name, _, value in (line.decode().partition(":") for line in lines)
    }


def _compress_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member with no timestamp, omitting fields whose value is None."""
    fields = fields | {
        "WARC-Block-Digest": _compute_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        b"".join([_VERSION, header.encode(), _BLANK_LINE, block, _BLANK_LINE]), wbits=31
    )


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _encode_target_uri(url: str | None) -> str:
    return quote(url, safe=_URI_SAFE_CHARACTERS) if url else "about:blank"


def _compute_digest(data: bytes) -> str:
    return _format_digest(hashlib.sha1(data).digest())


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"
