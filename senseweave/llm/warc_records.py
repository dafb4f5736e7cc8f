"""Incremental parsing of WARC (ISO 28500) records: header, HTTP head, then payload."""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from datetime import UTC, datetime
from http.client import responses
from typing import Any, BinaryIO
from urllib.parse import quote

Record = dict[str, Any]

# WARC header fields exposed as dedicated string columns.
NAMED_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
HTTP_RESPONSE = "application/http; msgtype=response"

_MAX_LINE_BYTES = 16 * 1024**2
_CONTROL = re.compile(r"[\x00-\x1f\x7f]")
_STATUS_LINE = re.compile(rb"HTTP/\S+ +(\d{3})")


def read_headers(stream: BinaryIO) -> Iterator[Record]:
    """Yield each record's header. To read its content, open a :class:`Block` before advancing.

    Unread content is skipped by seeking. Header names are lowercased.
    Raises ``ValueError`` if the archive is malformed or truncated mid-record.
    """
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.strip():
            continue
        fields = _read_fields(stream.readline) if line.startswith(b"WARC/") else {}
        if not fields.get("content-length", "").isdecimal():
            raise ValueError(
                f"Expected a WARC header with a length, found {line[:40]!r}"
            )
        length = int(fields["content-length"])
        end_offset = stream.tell() + length
        record = {
            column: fields.get(name.lower()) for column, name in NAMED_FIELDS.items()
        }
        yield record | {
            "date": _parse_date(fields),
            "content_length": length,
            "headers": fields,
        }
        stream.seek(end_offset)
        if stream.readline(2) not in (b"\r\n", b"\n"):
            raise ValueError(
                f"Record {record['record_id']} doesn't end where its header says"
            )


class Block:
    """The content block following the header just read. Construction reads at most the HTTP head.

    ``head`` holds ``http_status`` and ``http_headers``, which are null unless the block is an
    HTTP response.
    """

    def __init__(self, stream: BinaryIO, header: Record) -> None:
        self._stream = stream
        self._header = header
        self._unread = header["content_length"]
        is_http = (header["content_type"] or "").startswith("application/http")
        self._opening = self._read_line(_MAX_LINE_BYTES) if is_http else b""
        self.head: Record = {"http_status": None, "http_headers": None}
        if status_match := _STATUS_LINE.match(self._opening):
            fields = _read_fields(self._read_line)
            self._opening = b""
            self.head = {"http_status": int(status_match[1]), "http_headers": fields}

    def read_payload(self) -> bytes:
        """Read the rest of the block.

        Chunked, gzip and deflate encodings of an HTTP payload are decoded. If decoding fails, the
        payload is returned as recorded.
        """
        body = self._stream.read(self._unread)
        if len(body) < self._unread:
            raise ValueError(
                f"The archive ends inside record {self._header['record_id']}"
            )
        return _decode_body(self._opening + body, self.head["http_headers"] or {})

    def _read_line(self, max_bytes: int) -> bytes:
        line = self._stream.readline(min(max_bytes, self._unread))
        self._unread -= len(line)
        return line


def format_record(record: Record) -> bytes:
    """Serialize a record to bytes, with an HTTP response block if ``http_status`` is set.

    Null fields are omitted, and control characters in a field are percent-encoded.
    """
    block, fields = record.get("payload") or b"", {}
    if (status := record.get("http_status")) is not None:
        status_line = f"HTTP/1.1 {status} {responses.get(status, '')}"
        block = (
            _format_head(status_line, dict(record.get("http_headers") or {})) + block
        )
        fields["Content-Type"] = HTTP_RESPONSE
    fields |= {
        name: record[key] for key, name in NAMED_FIELDS.items() if record.get(key)
    }
    if date := record.get("date"):
        fields["WARC-Date"] = date.astimezone(UTC).isoformat().replace("+00:00", "Z")
    fields["Content-Length"] = str(len(block))
    existing_names = {name.lower() for name in fields}
    headers = dict(record.get("headers") or {})
    fields |= {
        name: value
        for name, value in headers.items()
        if name.lower() not in existing_names
    }
    return _format_head("WARC/1.1", fields) + block + b"\r\n\r\n"


def _format_head(first_line: str, fields: Mapping[str, str | None]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    escaped = (_CONTROL.sub(lambda match: quote(match[0]), line) for line in lines)
    return "\r\n".join([first_line, *escaped, "", ""]).encode()


def _read_fields(read_line: Callable[[int], bytes]) -> dict[str, str]:
    """Parse header fields up to an empty line, joining continuation lines and repeated fields."""
    fields, name = {}, None
    while line := read_line(_MAX_LINE_BYTES).rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and name:
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name, value = name.strip().lower(), value.strip()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _parse_date(fields: Mapping[str, str]) -> datetime | None:
    try:
        date = datetime.fromisoformat(fields.get("warc-date", ""))
    except ValueError:
        return None
    return date if date.tzinfo else date.replace(tzinfo=UTC)


def _decode_body(body: bytes, headers: Mapping[str, str]) -> bytes:
    try:
        if "chunked" in headers.get("transfer-encoding", "").lower():
            stream, chunks = io.BytesIO(body), []
            while size := int(stream.readline().partition(b";")[0], 16):
                chunks.append(stream.read(size))
                stream.readline()
            body = b"".join(chunks)
        if headers.get("content-encoding", "").lower() in ("gzip", "x-gzip", "deflate"):
            return zlib.decompress(body, zlib.MAX_WBITS + 32)
        return body
    except (ValueError, OverflowError, zlib.error):
        return body
