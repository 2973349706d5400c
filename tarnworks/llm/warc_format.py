"""Serialisation and parsing of WARC 1.1 records (ISO 28500)."""

import base64
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from tarnworks.functions.numbers import MIB

# Defined by the standard, except for the custom page id header.
VERSION, BLANK_LINE = "WARC/1.1", b"\r\n\r\n"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
PAGE_ID_HEADER = "WARC-Page-ID"


class WarcRecord(NamedTuple):
    """A record's raw header, its fields keyed by lower-case name, and its content block."""

    header: bytes
    fields: dict[str, str]
    block: bytes

    def to_bytes(self) -> bytes:
        """Serialise the record in WARC format."""
        return self.header + self.block + BLANK_LINE

    def payload(self) -> bytes:
        """Return the content block with any HTTP headers removed."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    sha1: str,
    original: int | None,
    date: str,
) -> bytes:
    """Build a response record, or a revisit if ``original`` names a page with the same payload."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block += b"Content-Length: %d\r\n\r\n" % len(payload)
    is_revisit = original is not None
    block += b"" if is_revisit else payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page_id, sha1),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;="),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}",
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": _make_record_id(original, sha1) if is_revisit else None,
        PAGE_ID_HEADER: page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([VERSION, *lines]).encode() + BLANK_LINE + block + BLANK_LINE


def parse_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield records from an uncompressed stream, raising ValueError if one is malformed."""
    while line := stream.readline(MIB):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record begins with {line[:20]!r}")
        header_lines, fields = [line], {}
        while (line := stream.readline(MIB)).strip():
            header_lines.append(line)
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        if not line or not fields.get("content-length", "").isdecimal():
            raise ValueError("a record's header is cut off or gives no length")
        block = _read(stream, int(fields["content-length"]))
        yield WarcRecord(b"".join([*header_lines, line]), fields, block)


def _read(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes in chunks, so a corrupt length can't cause an oversized allocation."""
    chunks = []
    while length:
        if not (chunk := stream.read(min(length, MIB))):
            raise ValueError("a record's content is cut off")
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _make_record_id(page_id: int | None, sha1: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {sha1}').urn}>"
