"""Read and write WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

RESPONSE = "response"
REVISIT = "revisit"
WARCINFO = "warcinfo"

_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_NO_URL = "urn:cupel:no-url"
_PAGE_ID = "Cupel-Page-ID"
_REFERS_TO_PAGE_ID = "Cupel-Refers-To-Page-ID"


class PageRef(NamedTuple):
    """The ID and URL of the page a record belongs to."""

    page_id: int | None
    url: str | None


class Capture(NamedTuple):
    """A parsed record. A revisit has no ``payload``, only the original's size and hex SHA-1."""

    page_id: int | None
    url: str | None
    record_id: str
    record_type: str
    refers_to: int | None
    payload_bytes: int | None
    payload_digest: str | None
    payload: bytes | None


def build_page_record(
    page: PageRef, payload: bytes, date: str, original: PageRef | None = None
) -> bytes:
    """Build a response record, or a revisit record if given an ``original`` with the same payload.

    The output is deterministic because every header is derived only from the arguments.
    """
    digest = _compute_digest(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers)
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _make_record_id(*page, date, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(page.url),
        "WARC-Payload-Digest": digest,
        _PAGE_ID: page.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None:
        return _build_gzip_member(fields, block + payload)
    fields |= {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _make_record_id(*original, date, digest),
        "WARC-Refers-To-Target-URI": _escape_uri(original.url),
        "WARC-Refers-To-Date": date,
        _REFERS_TO_PAGE_ID: original.page_id,
    }
    return _build_gzip_member(fields, block)


def build_warcinfo_record(label: str, date: str) -> bytes:
    """Build the warcinfo record that starts a WARC file."""
    fields = {
        "WARC-Type": WARCINFO,
        "WARC-Record-ID": _make_record_id(label, date),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: cupel\r\nformat: WARC File Format 1.1\r\n"
    )


def read_captures(compressed: BinaryIO) -> Iterator[Capture]:
    """Stream a file's response and revisit records. Raises ``ValueError`` on a corrupt record."""
    with gzip.GzipFile(fileobj=compressed, mode="rb") as stream:
        while version := stream.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError(f"a record starts with {version[:20]!r}")
            fields = _fields(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
            block = stream.read(int(fields["content-length"]))
            if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
                raise ValueError(
                    f"record {fields.get('warc-record-id')} has a wrong length"
                )
            _verify_digest(fields, "warc-block-digest", block)
            if fields["warc-type"] in (RESPONSE, REVISIT):
                yield _parse_capture(fields, block)


def _parse_capture(fields: Mapping[str, str], block: bytes) -> Capture:
    http_headers, _, payload = block.partition(_BLANK_LINE)
    if fields["warc-type"] == RESPONSE:
        size = len(payload)
        digest = _verify_digest(fields, "warc-payload-digest", payload)
    else:
        size = _parse_int_field(
            _fields(http_headers.splitlines()[1:]), "Content-Length"
        )
        payload = None
        digest = fields.get("warc-payload-digest", "")
    algorithm, _, value = digest.partition(":")
    uri = fields.get("warc-target-uri")
    return Capture(
        _parse_int_field(fields, _PAGE_ID),
        None if uri == _NO_URL else uri,
        fields["warc-record-id"],
        fields["warc-type"],
        _parse_int_field(fields, _REFERS_TO_PAGE_ID),
        size,
        base64.b32decode(value).hex() if algorithm == "sha1" else None,
        payload,
    )


def _build_gzip_member(fields: Mapping[str, object], block: bytes) -> bytes:
    fields = {
        **fields,
        "WARC-Block-Digest": _compute_digest(block),
        "Content-Length": len(block),
    }
    return gzip.compress(
        _serialize_headers(_VERSION, fields) + block + _BLANK_LINE,
        compresslevel=6,
        mtime=0,
    )


def _serialize_headers(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _fields(lines: Iterator[bytes]) -> dict[str, str]:
    parts = (line.decode(errors="replace").partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in parts}


def _parse_int_field(fields: Mapping[str, str], name: str) -> int | None:
    value = fields.get(name.lower())
    return None if value is None else int(value)


def _compute_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _verify_digest(fields: Mapping[str, str], name: str, content: bytes) -> str:
    digest = _compute_digest(content)
    expected = fields.get(name, "")
    if expected.startswith("sha1:") and expected != digest:
        raise ValueError(
            f"record {fields.get('warc-record-id')} does not match its {name}"
        )
    return digest


def _make_record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(parts)).urn}>"


def _escape_uri(url: str | None) -> str:
    """Percent-encode whitespace and non-ASCII characters so a URL cannot corrupt a header."""
    return quote(url, safe=string.punctuation) if url else _NO_URL
