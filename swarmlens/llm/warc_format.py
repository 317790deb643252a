"""Serialize and parse WARC 1.1 records, framed according to the IIPC's "Zstandard Compression for WARC Files"."""

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import zstandard

# Magic numbers of the skippable dictionary frame and of a standard Zstandard frame.
DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_BLANK_LINE = b"\r\n\r\n"


class Capture(NamedTuple):
    """A response or revisit record. A revisit has the payload's size and digest, but not the payload itself."""

    page_id: int | None
    payload_bytes: int
    payload_digest: str
    record_type: str
    refers_to: int | None
    url: str
    payload: bytes | None


CAPTURE_SCHEMA = (
    "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, "
    "url string, payload binary"
)


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, as is conventional in web archives."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_page_record(page: dict, date: str) -> bytes:
    """Serialize ``page_id, url, payload`` as a revisit record if the page has an ``original``, else as a response."""
    payload = page["payload"]
    original = page.get("original")
    payload_digest = digest(payload)
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(
            page["page_id"], page["url"], payload_digest, date
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _serialize_record(fields, http_headers + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(
            original["page_id"], original["url"], payload_digest, date
        ),
        "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return _serialize_record(fields | revisit_fields, http_headers)


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record, the first record in each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: swarmlens\r\nformat: WARC File Format 1.1\r\n"
    )


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build a file's leading skippable frame, which contains the compressed dictionary."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return struct.pack("<II", DICTIONARY_MAGIC, len(compressed)) + compressed


def read_dictionary_frame(file: BinaryIO) -> zstandard.ZstdDecompressor:
    """Consume the leading frame of a file, and return a decompressor for the records that follow it."""
    magic, size = struct.unpack("<II", file.read(8).ljust(8))
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive doesn't begin with a dictionary")
    dictionary = file.read(size)
    if dictionary.startswith(_FRAME_MAGIC):
        dictionary = zstandard.decompress(dictionary)
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )


def read_captures(
    frames: BinaryIO | bytes, decompressor: zstandard.ZstdDecompressor
) -> Iterator[Capture]:
    """Yield the response and revisit records in a sequence of frames. A corrupt record raises ``ValueError``."""
    stream = io.BufferedReader(
        decompressor.stream_reader(frames, read_across_frames=True)
    )
    while version := stream.readline():
        if not version.startswith(b"WARC/1."):
            raise ValueError(f"a record begins with {version[:20]!r}")
        fields = _read_fields(stream)
        block = stream.read(int(fields["content-length"]))
        if (
            stream.read(4) != _BLANK_LINE
            or fields["warc-block-digest"] != f"sha1:{digest(block)}"
        ):
            raise ValueError(f"record {fields['warc-record-id']} is cut off or damaged")
        if fields["warc-type"] in ("response", "revisit"):
            yield _parse_capture(fields, io.BytesIO(block))


def _parse_capture(fields: dict[str, str], block: BinaryIO) -> Capture:
    block.readline()
    content_length = int(_read_fields(block)["content-length"])
    payload = block.read() if fields["warc-type"] == "response" else None
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("page-id", "refers-to-page-id")
    )
    return Capture(
        page_id=page_id,
        payload_bytes=content_length if payload is None else len(payload),
        payload_digest=(
            fields["warc-payload-digest"].removeprefix("sha1:")
            if payload is None
            else digest(payload)
        ),
        record_type=fields["warc-type"],
        refers_to=refers_to,
        url=fields["warc-target-uri"],
        payload=payload,
    )


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields = {}
    while line := stream.readline().strip():
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _serialize_record(fields: dict, block: bytes) -> bytes:
    fields = fields | {
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def _make_record_id(*key_parts) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _encode_uri(url: str | None) -> str:
    return quote(url, safe=_URI_PUNCTUATION) if url else "about:blank"
