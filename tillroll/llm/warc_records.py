"""Encode and parse WARC 1.1 records (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

CHUNK_BYTES = 2**14
MAX_HEADER_BYTES = 2**24

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"


class _CorruptRecordError(Exception):
    """Raised when a record violates the WARC format or does not match its own headers."""


@dataclass(frozen=True)
class Record:
    """The record at byte ``offset`` of an archive, or the ``error`` found there. Header names are lower-cased."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    http_headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    payload_digest: bytes | None = None
    error: str | None = None


def labelled_digest(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` in the WARC header format, ``sha1:<Base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_gzip_member(
    headers: Mapping[str, str | None], block: bytes, level: int
) -> bytes:
    """Encode one record as a gzip member, omitting ``None`` headers and adding the block's length and digest."""
    fields = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return zlib.compress(
        "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE,
        level,
        _GZIP_WBITS,
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Read an archive sequentially, holding one record in memory at a time.

    A corrupt byte range yields one record with an ``error``, and reading resumes at the next gzip member.
    """
    pending, is_resyncing = b"", False
    while pending := pending or stream.read(CHUNK_BYTES):
        offset = stream.tell() - len(pending)
        reader = _GzipMemberReader(stream, pending)
        try:
            headers, block = _parse_record(reader)
        except (_CorruptRecordError, zlib.error) as error:
            if not is_resyncing:
                yield Record(offset, error=str(error))
            pending, is_resyncing = _find_next_member(stream, offset + 1), True
        else:
            yield _verified(offset, headers, block)
            pending, is_resyncing = reader.pending, False


class _GzipMemberReader:
    """Incrementally decompresses one gzip member. ``pending`` holds input that was read but not yet consumed."""

    def __init__(self, stream: BinaryIO, pending: bytes):
        self.stream = stream
        self.pending = pending
        self.inflater = zlib.decompressobj(_GZIP_WBITS)

    def read(self, size: int) -> bytes:
        chunks = []
        while size > 0 and not self.inflater.eof:
            compressed = self.pending or self.stream.read(CHUNK_BYTES)
            if not compressed:
                raise _CorruptRecordError("the file ends within a record")
            chunks.append(self.inflater.decompress(compressed, min(size, 2**24)))
            self.pending = (
                self.inflater.unused_data
                if self.inflater.eof
                else self.inflater.unconsumed_tail
            )
            size -= len(chunks[-1])
        return b"".join(chunks)


def _parse_record(reader: _GzipMemberReader) -> tuple[dict[str, str], bytes]:
    buffer = reader.read(1024)
    if not buffer.startswith(b"WARC/"):
        raise _CorruptRecordError("no WARC version line")
    while _BLANK_LINE not in buffer:
        if len(buffer) > MAX_HEADER_BYTES or not (chunk := reader.read(len(buffer))):
            raise _CorruptRecordError("the header does not end")
        buffer += chunk
    raw_headers, _, body = buffer.partition(_BLANK_LINE)
    headers = _parse_header_fields(raw_headers)
    if (length := content_length(headers)) is None:
        raise _CorruptRecordError("no valid Content-Length")
    body += reader.read(length + len(_BLANK_LINE) + 1 - len(body))
    if body[length:] != _BLANK_LINE:
        raise _CorruptRecordError(
            "the record does not end where its Content-Length says"
        )
    return headers, body[:length]


def content_length(headers: Mapping[str, str]) -> int | None:
    """The Content-Length among lower-cased headers, if it is a plausible number."""
    value = headers.get("content-length", "")
    return int(value) if value.isdecimal() and len(value) < 19 else None


def _parse_header_fields(raw_headers: bytes) -> dict[str, str]:
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}


def _verified(offset: int, headers: dict[str, str], block: bytes) -> Record:
    http_headers, payload = {}, block
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(_BLANK_LINE)
        http_headers = _parse_header_fields(http_head)
    if headers.get("warc-type") == "revisit":
        payload = None
    try:
        _verify_digest(headers, "warc-block-digest", block)
        return Record(
            offset,
            headers,
            http_headers,
            payload,
            _verify_digest(headers, "warc-payload-digest", payload),
        )
    except _CorruptRecordError as error:
        return Record(offset, headers, error=str(error))


def _verify_digest(
    headers: Mapping[str, str], name: str, content: bytes | None
) -> bytes | None:
    """Decode and return the Base32 or hex digest in header ``name``, verifying it against ``content`` if given."""
    if name not in headers:
        return None
    algorithm, _, value = headers[name].partition(":")
    try:
        actual = hashlib.new(
            algorithm.lower().replace("-", ""), content or b""
        ).digest()
        is_hex = len(value) == 2 * len(actual) and "=" not in value
        expected = (
            bytes.fromhex(value)
            if is_hex
            else base64.b32decode(value + "=" * (-len(value) % 8), casefold=True)
        )
    except (ValueError, TypeError) as error:
        raise _CorruptRecordError(f"{name} cannot be read") from error
    if content is not None and expected != actual:
        raise _CorruptRecordError(f"{name} does not match")
    return expected


def _find_next_member(stream: BinaryIO, start: int) -> bytes:
    stream.seek(start)
    window = b""
    while chunk := stream.read(CHUNK_BYTES):
        window = window[1 - len(_GZIP_MAGIC) :] + chunk
        if (magic_offset := window.find(_GZIP_MAGIC)) >= 0:
            return window[magic_offset:]
    return b""
