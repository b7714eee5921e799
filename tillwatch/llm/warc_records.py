"""Serialization and sequential parsing of WARC records (ISO 28500) stored as gzip members."""

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_LINE_END = b"\r\n"
_BLANK_LINE = 2 * _LINE_END
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_GZIP_LEVEL = 4
_READ_BYTES = 2**16


class WarcError(ValueError):
    """Raised when a record is truncated, has invalid framing, or fails digest verification."""


class Record(NamedTuple):
    """A verified record at byte ``offset`` in its file, or a read error described by ``problem``.

    Header names are lowercase. For HTTP messages, ``payload`` is the message body.
    """

    offset: int
    headers: Mapping[str, str]
    http_headers: Mapping[str, str]
    payload: bytes | None
    problem: str | None = None


def pack_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as one gzip member, adding the block's length and digest.

    Headers whose value is ``None`` are omitted.
    """
    digest_header = {"WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}"}
    fields = {**headers, **digest_header, "Content-Length": len(block)}
    lines = [
        f"{name}: {value}".encode()
        for name, value in fields.items()
        if value is not None
    ]
    record = _LINE_END.join([b"WARC/1.1", *lines, b"", block]) + _BLANK_LINE
    return zlib.compress(record, _GZIP_LEVEL, _GZIP_WINDOW)


def read_records(source: BinaryIO) -> Iterator[Record]:
    """Yield a file's records in order. After corruption, resume at the next intact record."""
    pending, is_resyncing = b"", False
    while pending := pending or source.read(_READ_BYTES):
        offset = source.tell() - len(pending)
        member = _GzipMemberReader(source, pending)
        try:
            headers, block = _read_headers_and_block(io.BufferedReader(member))
        except (WarcError, zlib.error) as error:
            if not is_resyncing:
                yield Record(offset, {}, {}, None, str(error))
            pending, is_resyncing = _seek_next_member(source, offset + 1), True
        else:
            yield _verify_record(offset, headers, block)
            pending, is_resyncing = member.pending, False


def parse_digest(labelled_digest: str) -> tuple[str, bytes]:
    """Parse a hex or Base32 digest such as ``sha1:...`` into its algorithm and raw bytes."""
    algorithm, _, value = labelled_digest.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if len(value.rstrip("=")) == 2 * hashlib.new(algorithm).digest_size:
        return algorithm, bytes.fromhex(value)
    return algorithm, base64.b32decode(value + "=" * (-len(value) % 8), casefold=True)


class _GzipMemberReader(io.RawIOBase):
    """Streaming decompressor for one gzip member. ``pending`` holds the unconsumed input."""

    def __init__(self, source: BinaryIO, pending: bytes):
        self._source, self.pending = source, pending
        self._inflater = zlib.decompressobj(_GZIP_WINDOW)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        inflater, decompressed = self._inflater, b""
        while not decompressed and not inflater.eof:
            compressed = self.pending or self._source.read(_READ_BYTES)
            if not compressed:
                raise WarcError("the file ends inside a record")
            decompressed = inflater.decompress(compressed, len(buffer))
            self.pending = (
                inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            )
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)


def _read_headers_and_block(member: BinaryIO) -> tuple[dict[str, str], bytes]:
    if not member.readline(_READ_BYTES).startswith(b"WARC/"):
        raise WarcError("the gzip member does not start with a WARC version")
    headers = _read_headers(member)
    if not headers.get("content-length", "").isdecimal():
        raise WarcError("Content-Length is missing or not a number")
    length = int(headers["content-length"])
    block = bytearray()
    while chunk := member.read(min(length - len(block), _READ_BYTES)):
        block += chunk
    if member.read(len(_BLANK_LINE) + 1) != _BLANK_LINE:
        raise WarcError("the gzip member does not end where Content-Length says")
    return headers, bytes(block)


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name in headers:
            headers[name] = f"{headers[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip()
    return headers


def _verify_record(offset: int, headers: dict[str, str], block: bytes) -> Record:
    message, http_headers = io.BytesIO(block), {}
    if headers.get("content-type", "").startswith("application/http"):
        message.readline()
        http_headers = _read_headers(message)
    payload = message.read()
    digest_inputs = {"warc-block-digest": block}
    # Revisit and truncated records lack the full payload, so its digest cannot be verified.
    if headers.get("warc-type") != "revisit" and "warc-truncated" not in headers:
        digest_inputs["warc-payload-digest"] = payload
    for name, content in digest_inputs.items():
        if name in headers and not _matches_digest(content, headers[name]):
            return Record(offset, headers, http_headers, None, f"{name} does not match")
    return Record(offset, headers, http_headers, payload)


def _matches_digest(content: bytes, labelled_digest: str) -> bool:
    try:
        algorithm, expected = parse_digest(labelled_digest)
    except ValueError:
        return False
    return hashlib.new(algorithm, content).digest() == expected


def _seek_next_member(source: BinaryIO, offset: int) -> bytes:
    """Scan to the next gzip magic number and return the bytes read from there, or empty at EOF."""
    source.seek(offset)
    window = b""
    while chunk := source.read(_READ_BYTES):
        window = window[1 - len(_GZIP_MAGIC) :] + chunk
        if _GZIP_MAGIC in window:
            return window[window.index(_GZIP_MAGIC) :]
    return b""
