"""Serialize and parse WARC 1.1 records. Each record is a separate gzip member."""

import base64
import gzip
import hashlib
import string
import uuid
from urllib.parse import quote

COMPRESSION_LEVEL = 3
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The placeholder target URI for pages without a URL, and the extension field for the page id.
NO_URI = "about:blank"
PAGE_ID_FIELD = "WARC-Page-ID"
_BLANK_LINE = b"\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def target_uri(url: str | None) -> str:
    """Percent-encode spaces, control characters and non-ASCII characters in the URL."""
    return quote(url, safe=string.punctuation) if url else NO_URI


def info_record(date: str, first_record: bytes) -> bytes:
    """Build an archive's leading ``warcinfo`` record, with an id derived from ``first_record``."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id("warcinfo", payload_digest(first_record)),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _encode_record(
        fields, b"software: textmatrix\r\nformat: WARC File Format 1.1\r\n"
    )


def page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    date: str,
    original: tuple[int, str | None] | None = None,
) -> bytes:
    """Build a ``response`` record, or a bodyless ``revisit`` if ``original`` (id, URL) is given."""
    digest = payload_digest(payload)
    uri = target_uri(url)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, uri, date, digest),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        fields[PAGE_ID_FIELD] = page_id
    if original:
        original_id = original[0]
        original_uri = target_uri(original[1])
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original_id, original_uri, date, digest),
            "WARC-Refers-To-Target-URI": original_uri,
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original_id,
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return _encode_record(
        fields,
        _format_header("HTTP/1.1 200 OK", http_headers)
        + (b"" if original else payload),
    )


def parse_page_record(member: bytes) -> dict:
    """Parse the output of ``page_record``. Raises ``ValueError`` on a length or digest mismatch."""
    fields, body = _parse_header(gzip.decompress(member))
    length = int(fields["Content-Length"])
    if body[length:] != _BLANK_LINE:
        raise ValueError(
            f"record {fields['WARC-Record-ID']} does not have its stated length"
        )
    http_headers, payload = _parse_header(body[:length])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and payload_digest(payload) != digest:
        raise ValueError(
            f"record {fields['WARC-Record-ID']} does not have its stated digest"
        )
    page_id = fields.get(PAGE_ID_FIELD)
    refers_to = fields.get("WARC-Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def _record_id(*key_parts) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_header(data: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = data.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _encode_record(fields: dict, block: bytes) -> bytes:
    header = _format_header("WARC/1.1", {**fields, "Content-Length": len(block)})
    return gzip.compress(header + block + _BLANK_LINE, COMPRESSION_LEVEL, mtime=0)
