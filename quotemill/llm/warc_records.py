"""Serialize and parse WARC 1.1 response and revisit records (ISO 28500)."""

import hashlib
import re
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)
_DIGEST_PREFIX = "sha256:"
# Placeholder for a null URL, since response records require a target URI.
_NO_URL = "about:invalid#no-url"
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


class Capture(NamedTuple):
    """A record's identity: page id, URL and SHA-256 payload digest."""

    page_id: int | None
    url: str | None
    digest: str

    def record_id(self, repeat_index: int = 0) -> str:
        name = f"{self.page_id} {self.target()} {self.digest} {repeat_index}"
        return f"<urn:uuid:{uuid5(NAMESPACE_URL, name)}>"

    def target(self) -> str:
        if self.url is None:
            return _NO_URL
        return _INVALID_HEADER_CHARS.sub(lambda match: quote(match[0]), self.url)


class Record(NamedTuple):
    """A parsed record. A revisit has the payload's length and digest but no `payload`."""

    page_id: int | None
    url: str | None
    record_id: str
    record_type: str
    payload: bytes | None
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    refers_to_record: str | None


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def format_record(
    capture: Capture,
    payload: bytes,
    date: str,
    original: Capture | None,
    repeat_index: int,
) -> bytes:
    """Serialize a response record, or a revisit if given an `original` with the same payload."""
    block = (
        _HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
        + _BLANK_LINE
        + (b"" if original else payload)
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id(repeat_index),
        "WARC-Date": date,
        "WARC-Target-URI": capture.target(),
        "Page-ID": capture.page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(),
            "WARC-Refers-To-Target-URI": original.target(),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    fields |= {
        "WARC-Payload-Digest": _DIGEST_PREFIX + capture.digest,
        "WARC-Block-Digest": _DIGEST_PREFIX + sha256(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join([_VERSION, header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream. Raise ValueError on length or digest mismatch."""
    while version := stream.readline():
        if version != _VERSION:
            raise ValueError(f"Expected the start of a record, found {version[:40]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        has_terminator = stream.read(len(_BLANK_LINE)) == _BLANK_LINE
        if not has_terminator or fields["WARC-Block-Digest"] != _DIGEST_PREFIX + sha256(
            block
        ):
            raise ValueError(f"The block of {fields['WARC-Record-ID']} is damaged")
        yield _build_record(fields, block)


def _build_record(fields: dict[str, str], block: bytes) -> Record:
    http_header, _, payload = block.partition(_BLANK_LINE)
    length = int(http_header.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix(_DIGEST_PREFIX)
    is_response = fields["WARC-Type"] == "response"
    if is_response and (len(payload), sha256(payload)) != (length, digest):
        raise ValueError(f"The payload of {fields['WARC-Record-ID']} is damaged")
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return Record(
        page_id=page_id,
        url=None if fields["WARC-Target-URI"] == _NO_URL else fields["WARC-Target-URI"],
        record_id=fields["WARC-Record-ID"],
        record_type=fields["WARC-Type"],
        payload=payload if is_response else None,
        payload_bytes=length,
        payload_digest=digest,
        refers_to=refers_to,
        refers_to_record=fields.get("WARC-Refers-To"),
    )
