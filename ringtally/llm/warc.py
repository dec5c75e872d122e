"""Serialisation and parsing of individual WARC 1.1 records, and formatting of their CDXJ index lines."""

import gzip
import json
import re
import uuid
from typing import NamedTuple
from urllib.parse import quote

from ringtally.llm.zip_directory import BadArchiveError

# Standard WARC profile for revisit records with an identical payload digest.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_URL = re.compile(r"(?:\w+://)?(?:www\.)?([^/?#:]*)([^/?#]*)/?([^#]*).*")


class Record(NamedTuple):
    """A WARC record. `payload` is the raw HTTP body, or the entire content block for non-HTTP records."""

    record_type: str | None
    record_id: str | None
    refers_to: str | None
    page_id: str | None
    url: str | None
    date: str | None
    declared_digest: str | None
    payload: bytes


def record_id(page_id: int | None, digest: str) -> str:
    """Derive a deterministic id from the page id and digest, so a revisit can reference another task's record."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}:{digest}').urn}>"


def target_uri(url: str | None) -> str:
    """Percent-encode any URL characters that could break a header or an index line."""
    return quote(url, safe="!#$%&'()*+,/:;=?@[]") if url else "about:blank"


def format_record(record: Record, payload_bytes: int) -> bytes:
    """Serialise a response or revisit record as one gzip member. `payload_bytes` is the size of the full payload."""
    block = _HTTP_HEAD % payload_bytes + record.payload
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": record.record_id,
        "WARC-Date": record.date,
        "WARC-Target-URI": record.url,
        "WARC-Page-ID": record.page_id,
        "WARC-Payload-Digest": record.declared_digest,
        "WARC-Refers-To": record.refers_to,
        "WARC-Profile": record.refers_to and _REVISIT_PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return gzip.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block),
        compresslevel=3,
        mtime=0,
    )


def parse_record(raw: bytes) -> Record:
    """Parse a single WARC record, decompressing it first if it is gzipped."""
    data = gzip.decompress(raw) if raw.startswith(b"\x1f\x8b") else raw
    header, _, body = data.partition(b"\r\n\r\n")
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = fields.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdecimal()
        or len(body) < int(length)
    ):
        raise BadArchiveError("the index does not point at a whole WARC record")
    payload = body[: int(length)]
    if fields.get("content-type", "").lower().startswith("application/http"):
        payload = (
            payload[separator.end() :]
            if (separator := _BLANK_LINE.search(payload))
            else b""
        )
    field_names = (
        "type",
        "record-id",
        "refers-to",
        "page-id",
        "target-uri",
        "date",
        "payload-digest",
    )
    return Record(*(fields.get(f"warc-{name}") for name in field_names), payload)


def format_index_line(record: Record, filename: str, offset: int, length: int) -> str:
    """Format a record's CDXJ line: SURT key (URL with the host reversed), timestamp, and JSON with its location."""
    host, port, path = _URL.fullmatch(record.url.lower()).groups()
    fields = {
        "url": record.url,
        "mime": "warc/revisit" if record.refers_to else "text/html",
        "status": "200",
        "digest": record.declared_digest,
        "length": str(length),
        "offset": str(offset),
        "filename": filename,
    }
    timestamp = re.sub("[^0-9]", "", record.date)
    return f"{','.join(reversed(host.split('.')))}{port})/{path} {timestamp} {json.dumps(fields)}\n"
