"""Encoding and decoding of individual WARC 1.1 records, and formatting of their CDXJ index lines."""

import base64
import hashlib
import json
import re
import uuid
import zlib
from urllib.parse import quote

from rimcast.llm.zip_directory import CorruptArchiveError

GZIP_WBITS = 16 + zlib.MAX_WBITS

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DEFAULT_URL = "about:blank"
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_BLANK_LINE = b"\r\n\r\n"
_HOST_AND_PATH = re.compile(r"(?:\w+://)?(?:www\.)?([^/?#]*)([^#]*)")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_page(page: dict, date: str) -> tuple[bytes, dict]:
    """Return a page's gzipped WARC record and index fields. A page with ``refers_to`` becomes a revisit record."""
    payload = page["payload"]
    url = _escape_url(page["url"])
    digest = payload_digest(payload)
    is_revisit = page["refers_to"] is not None
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        original_url = _escape_url(page["original_url"])
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(page["refers_to"], original_url, digest),
            "WARC-Refers-To-Target-URI": original_url,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": page["refers_to"],
        }
    else:
        block += payload
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in headers.items()
                if value is not None
            ),
        ]
    )
    index_fields = {
        "url": url,
        "mime": "warc/revisit" if is_revisit else "text/html",
        "digest": f"sha1:{digest}",
    }
    return (
        zlib.compress(
            header_text.encode() + _BLANK_LINE + block + _BLANK_LINE, wbits=GZIP_WBITS
        ),
        index_fields,
    )


def format_cdxj_line(fields: dict, date: str) -> str:
    """Format a CDXJ line: the URL (host reversed so that a site's pages sort together), timestamp and JSON fields."""
    host, path = _HOST_AND_PATH.match(fields["url"].lower()).groups()
    return f"{','.join(reversed(host.split('.')))}){path or '/'} {re.sub('[^0-9]', '', date)} {json.dumps(fields)}\n"


def decode_record(raw_record: bytes) -> dict:
    """Parse a plain or gzipped WARC record into fields, validating the payload against its declared SHA-1 digest.

    A revisit record has no payload, so its digest and length are taken from its headers.
    """
    record = (
        zlib.decompress(raw_record, GZIP_WBITS)
        if raw_record.startswith(b"\x1f\x8b")
        else raw_record
    )
    headers, body = _split_headers(record)
    length = _int_or_none(headers.get("content-length"))
    if not record.startswith(b"WARC/") or length is None or len(body) < length:
        raise CorruptArchiveError("not a complete WARC record")
    http_headers, payload = {}, body[:length]
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, payload = _split_headers(payload)
    algorithm, _, declared_digest = (
        headers.get("warc-payload-digest", "").upper().partition(":")
    )
    if headers.get("warc-type") == "revisit":
        payload = None
        size = _int_or_none(http_headers.get("content-length"))
        digest = declared_digest if algorithm == "SHA1" else None
    else:
        size = len(payload)
        digest = payload_digest(payload)
        if (
            algorithm == "SHA1"
            and declared_digest != digest
            and declared_digest != base64.b32decode(digest).hex().upper()
        ):
            raise CorruptArchiveError("the payload does not match its digest")
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "page_id": _int_or_none(headers.get("page-id")),
        "refers_to": _int_or_none(headers.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its headers, keyed by lowercase name, and its body, skipping the start line."""
    header_bytes, _, body = message.partition(_BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    return {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }, body


def _record_id(page_id: int | None, url: str, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {digest}').urn}>"


def _escape_url(url: str | None) -> str:
    return quote(url or _DEFAULT_URL, safe=_URL_SAFE_CHARS)


def _int_or_none(value: str | None) -> int | None:
    if value is not None and not -(1 << 63) <= int(value) < 1 << 63:
        raise CorruptArchiveError("a number in the record's header exceeds 64 bits")
    return None if value is None else int(value)
