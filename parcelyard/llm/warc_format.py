"""Read and write WARC 1.1 records in Zstandard archives, following the IIPC specification.

An archive may begin with a skippable frame containing an optionally compressed dictionary.
Each record is then stored in its own frame, which allows random access by offset.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

import zstandard

# Magic number of the dictionary frame; other skippable frames differ only in the last hex digit.
DICTIONARY_MAGIC = 0x184D2A5D
VERSIONS = ("WARC/1.0", "WARC/1.1")
REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
MAX_RECORD_BYTES = 1 << 30

_MAGIC_AND_SIZE, _HEADER_BYTES = "<II", 8
_HEADER_TERMINATOR = b"\r\n\r\n"
# A frame can expand about 30,000x, so small reads bound the output of each decompression step.
_READ_BYTES = 4096


class CorruptArchiveError(ValueError):
    """Raised when an archive or one of its records is malformed."""


@dataclass(frozen=True)
class Record:
    """A WARC record: its headers, keyed by lowercase name, and its content block."""

    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP headers stripped and no decoding applied."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(_HEADER_TERMINATOR)[2] if is_http else self.block


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that stores the dictionary at the start of an archive."""
    compressed = zstandard.compress(dictionary)
    return struct.pack(_MAGIC_AND_SIZE, DICTIONARY_MAGIC, len(compressed)) + compressed


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_text = "\r\n".join([VERSIONS[-1], *lines, f"Content-Length: {len(block)}"])
    return b"".join(
        [header_text.encode(), _HEADER_TERMINATOR, block, _HEADER_TERMINATOR]
    )


def parse_record(data: bytes) -> Record:
    """Parse the record in a frame, validating its version, headers, length and digests."""
    raw_headers, _, body = data.partition(_HEADER_TERMINATOR)
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    if version not in VERSIONS:
        raise CorruptArchiveError(f"unknown version line {version[:20]!r}")
    fields = [line.partition(":") for line in lines]
    if not all(name and colon for name, colon, _ in fields):
        raise CorruptArchiveError("a header line has no name")
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    if missing := [name for name in REQUIRED_HEADERS if not headers.get(name)]:
        raise CorruptArchiveError(f"missing headers: {', '.join(missing)}")

    record = Record(headers, body[: -len(_HEADER_TERMINATOR)])
    content_length = headers["content-length"]
    if content_length.lstrip("0") != str(len(record.block)).lstrip(
        "0"
    ) or not body.endswith(_HEADER_TERMINATOR):
        raise CorruptArchiveError(
            f"the frame does not end after Content-Length {content_length[:20]}"
        )
    _verify_digest(headers, "warc-block-digest", record.block)
    if headers["warc-type"] == "response" and "warc-truncated" not in headers:
        _verify_digest(headers, "warc-payload-digest", record.payload)
    return record


class FrameReader:
    """Iterate over an archive's decompressed record frames, holding one in memory at a time.

    ``offset`` is the start of the most recent frame and ``position`` is the current read position.
    """

    def __init__(self, stream: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES):
        self.offset = self.position = 0
        self._stream = stream
        self._limit = max_record_bytes
        self._unread = b""
        self._decoder = zstandard.ZstdDecompressor()

    def __iter__(self) -> Iterator[bytes]:
        try:
            while header := self._read(_HEADER_BYTES):
                self.offset = self.position - len(header)
                if header.startswith(zstandard.FRAME_HEADER):
                    yield self._decode_frame(header)
                else:
                    self._skip_frame(header)
        except zstandard.ZstdError as error:
            raise CorruptArchiveError(str(error)) from error

    def _read(self, size: int) -> bytes:
        if len(self._unread) < size:
            self._unread += self._stream.read(size - len(self._unread))
        data, self._unread = self._unread[:size], self._unread[size:]
        self.position += len(data)
        return data

    def _decode_frame(self, data: bytes) -> bytes:
        decompressor = self._decoder.decompressobj()
        record = bytearray()
        while data:
            record += decompressor.decompress(data)
            if len(record) > self._limit:
                raise CorruptArchiveError(f"a record has more than {self._limit} bytes")
            if decompressor.eof:
                self._unread = decompressor.unused_data + self._unread
                self.position -= len(decompressor.unused_data)
                return bytes(record)
            data = self._read(_READ_BYTES)
        raise CorruptArchiveError("the archive ends inside a frame")

    def _skip_frame(self, header: bytes) -> None:
        magic, size = struct.unpack(
            _MAGIC_AND_SIZE, header.ljust(_HEADER_BYTES, b"\xff")
        )
        if magic >> 4 != DICTIONARY_MAGIC >> 4 or size > self._limit:
            raise CorruptArchiveError("no Zstandard frame starts here")
        content = self._read(size)
        if len(content) < size:
            raise CorruptArchiveError("the archive ends inside a skippable frame")
        if magic == DICTIONARY_MAGIC:
            if content.startswith(zstandard.FRAME_HEADER):
                content = zstandard.decompress(content, max_output_size=self._limit)
            self._decoder = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(content)
            )


def _verify_digest(headers: Mapping[str, str], name: str, content: bytes) -> None:
    """Verify an ``algorithm:value`` digest in hex or Base32. Unknown algorithms are skipped."""
    algorithm, _, expected = headers.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected != digest.hex() and expected.rstrip("=") != _encode_base32(digest):
            raise CorruptArchiveError(f"the content does not match {name}")


def _encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().lower().rstrip("=")
