"""Serialization and parsing of WARC 1.1 ``response`` and ``revisit`` records."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

RESPONSE, REVISIT = "response", "revisit"

# Maps record attributes to WARC header fields. Page-ID is a custom field; the rest are standard.
_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "digest": "WARC-Payload-Digest",
    "refers_to_record": "WARC-Refers-To",
    "page_id": "Page-ID",
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_BLANK_LINE = b"\r\n\r\n"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")


class WarcRecord(NamedTuple):
    """A WARC record. A revisit has an empty ``payload`` but keeps the original's digest and size."""

    record_type: str
    record_id: str
    date: str
    url: str | None
    digest: str
    refers_to_record: str | None
    page_id: int | None
    payload_bytes: int
    payload: bytes

    def to_bytes(self) -> bytes:
        """Serialize the record with its trailing blank line, escaping header-unsafe URL characters."""
        url = _INVALID_URI_CHARS.sub(
            lambda match: f"%{ord(match[0]):02X}", self.url or "about:blank"
        )
        values = self._asdict() | {"url": url, "digest": f"sha256:{self.digest}"}
        non_null_fields = [name for name in _HEADER_FIELDS if values[name] is not None]
        block = _HTTP_HEADER_TEMPLATE % self.payload_bytes + _BLANK_LINE + self.payload
        lines = [
            "WARC/1.1",
            *(f"{_HEADER_FIELDS[name]}: {values[name]}" for name in non_null_fields),
            *(
                [f"WARC-Profile: {_REVISIT_PROFILE}"]
                if self.record_type == REVISIT
                else []
            ),
            "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}",
        ]
        return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(data: bytes, offset: int) -> tuple[WarcRecord, int]:
    """Parse the record at ``offset`` and return it with the offset of the next record."""
    header_end = data.index(_BLANK_LINE, offset)
    version, *lines = data[offset:header_end].decode().split("\r\n")
    if not version.startswith("WARC/1."):
        raise ValueError(f"No WARC record begins at offset {offset}")
    headers = dict(line.split(": ", 1) for line in lines)
    block_start = header_end + len(_BLANK_LINE)
    block_end = block_start + int(headers["Content-Length"])
    http_header, _, payload = data[block_start:block_end].partition(_BLANK_LINE)
    values = {name: headers.get(field) for name, field in _HEADER_FIELDS.items()}
    values["digest"] = values["digest"].removeprefix("sha256:")
    values["page_id"] = values["page_id"] and int(values["page_id"])
    content_length = int(re.search(rb"Content-Length: (\d+)", http_header)[1])
    return WarcRecord(
        **values, payload_bytes=content_length, payload=payload
    ), block_end + len(_BLANK_LINE)


def parse_records(data: bytes) -> Iterator[WarcRecord]:
    """Yield every record in a decompressed frame or file."""
    offset = 0
    while offset < len(data):
        record, offset = parse_record(data, offset)
        yield record
