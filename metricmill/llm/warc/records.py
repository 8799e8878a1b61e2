"""Encode and decode pages as WARC 1.1 records."""

import hashlib
import string
from collections.abc import Mapping
from urllib.parse import quote

VERSION_LINE = "WARC/1.1"
STATUS_LINE = "HTTP/1.1 200 OK"
HEADER_TERMINATOR = b"\r\n\r\n"

# The standard WARC profile for a revisit whose payload is identical to an earlier record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URI = "about:invalid"


def encode_record(page: Mapping, warc_date: str) -> bytes:
    """Encode a page as a response record, or as a revisit if it has an ``original_record_id``.

    A revisit keeps the HTTP headers, so the payload length is available without the original.
    """
    payload = page["payload"]
    is_revisit = page["original_record_id"] is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _encode_headers(STATUS_LINE, http_headers) + (
        b"" if is_revisit else payload
    )
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or UNKNOWN_URI, safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": page["original_record_id"],
        "Page-ID": page["page_id"],
        "Refers-To-Page-ID": page["original_page_id"] if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _encode_headers(VERSION_LINE, warc_headers) + block + HEADER_TERMINATOR


def decode_record(record: bytes) -> dict:
    """Decode a record into a page. For a response, measure the payload and verify its digest."""
    warc_headers, body = _split_headers_and_body(record)
    http_headers, payload = _split_headers_and_body(
        body[: int(warc_headers["Content-Length"])]
    )
    is_revisit = warc_headers["WARC-Type"] == "revisit"
    digest = warc_headers["WARC-Payload-Digest"].removeprefix("sha256:")
    if not is_revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise OSError(
            f"the payload of record {warc_headers['WARC-Record-ID']} does not fit its digest"
        )

    def get_int_header(name: str) -> int | None:
        return int(warc_headers[name]) if name in warc_headers else None

    return {
        "page_id": get_int_header("Page-ID"),
        "url": (
            None
            if warc_headers["WARC-Target-URI"] == UNKNOWN_URI
            else warc_headers["WARC-Target-URI"]
        ),
        "record_id": warc_headers["WARC-Record-ID"],
        "record_type": warc_headers["WARC-Type"],
        "refers_to": get_int_header("Refers-To-Page-ID"),
        "refers_to_record": warc_headers.get("WARC-Refers-To"),
        "payload_bytes": (
            int(http_headers["Content-Length"]) if is_revisit else len(payload)
        ),
        "payload_digest": digest,
        "payload": None if is_revisit else payload,
    }


def _encode_headers(start_line: str, headers: Mapping) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + HEADER_TERMINATOR


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = message.partition(HEADER_TERMINATOR)
    return (
        dict(line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]),
        body,
    )
