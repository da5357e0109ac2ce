"""The WARC record format (ISO 28500): serialize records and scan for them from any file offset."""

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

# Reads up to ``size`` bytes at ``offset``.
ReadAt = Callable[[int, int], bytes]

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = rb"WARC/1\.[01]\r\n"
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE)
_MAX_RECORD_START_BYTES = len(b"WARC/1.1\r\n")
_HEADER = re.compile(_VERSION_LINE + rb"((?:[^\r\n]++\r\n)++)\r\n")
_PARTIAL_HEADER = re.compile(_VERSION_LINE + rb"(?:[^\r\n]++\r\n)*+[^\r\n]*+\r?\Z")
_GZIP_WBITS = 31
_INITIAL_READ_BYTES = 2**13


class Record(NamedTuple):
    """A WARC record: its file offset, raw bytes, header fields keyed by lowercase name, and content block."""

    offset: int
    stored: bytes
    fields: Mapping[str, str]
    block: bytes

    @property
    def is_intact(self) -> bool:
        """False if the block does not match the record's digest, which may be base32- or hex-encoded."""
        algorithm, _, expected = (
            self.fields.get("warc-block-digest", "").lower().partition(":")
        )
        if algorithm not in ("md5", "sha1", "sha256", "sha512"):
            return True
        digest = hashlib.new(algorithm, self.block).digest()
        return expected == digest.hex() or expected.rstrip("=") == base64.b32encode(
            digest
        ).decode().lower().rstrip("=")


def serialize_record(
    fields: Mapping[str, str], block: bytes, compression_level: int | None
) -> bytes:
    """Serialize a record with its length and digest, as a separate gzip member unless the level is ``None``."""
    header_fields = {
        **fields,
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in header_fields.items())
    record = (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}".encode()
        + _BLANK_LINE
        + block
        + _BLANK_LINE
    )
    return (
        record
        if compression_level is None
        else zlib.compress(record, compression_level, _GZIP_WBITS)
    )


def scan_records(read_at: ReadAt, start: int, end: int) -> Iterator[Record]:
    """Yield the well-formed records, uncompressed or individually gzipped, that begin in ``[start, end)``.

    Bytes that do not begin a record are skipped, so a scan can start at any offset and recover from corruption.
    """
    buffer = read_at(start, end - start + _MAX_RECORD_START_BYTES - 1)

    def read_buffered(offset: int, size: int) -> bytes:
        stop = offset - start + size
        return (
            buffer[offset - start : stop]
            if stop <= len(buffer)
            else read_at(offset, size)
        )

    pos = 0
    while (match := _RECORD_START.search(buffer, pos)) and match.start() < end - start:
        record = (
            _read_gzipped_record if match[0] == _GZIP_MAGIC else _read_plain_record
        )(read_buffered, start + match.start())
        pos = match.start() + (len(record.stored) if record else 1)
        if record:
            yield record


def _parse_header(content: bytes | bytearray) -> tuple[dict[str, str], slice] | None:
    """Return the header fields and block slice, or ``None`` unless ``content`` starts with a complete, valid header."""
    if not (header := _HEADER.match(content)):
        return None
    unfolded = (
        header[1].decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    lines = (line.partition(":") for line in unfolded.split("\r\n")[:-1])
    fields = {name.lower(): value.strip(" \t") for name, _, value in lines}
    if not re.fullmatch(r"[0-9]{1,18}", length := fields.get("content-length", "")):
        return None
    return fields, slice(header.end(), header.end() + int(length))


def _read_plain_record(read: ReadAt, offset: int) -> Record | None:
    size = _INITIAL_READ_BYTES
    while not (header := _parse_header(prefix := read(offset, size))):
        if len(prefix) < size or not _PARTIAL_HEADER.match(prefix):
            return None
        size *= 2
    fields, block_slice = header
    # Check the record terminator first, so a corrupt length cannot trigger a read of the rest of the file.
    if read(offset + block_slice.stop, len(_BLANK_LINE)) != _BLANK_LINE:
        return None
    raw_bytes = read(offset, block_slice.stop + len(_BLANK_LINE))
    return Record(offset, raw_bytes, fields, raw_bytes[block_slice])


def _read_gzipped_record(read: ReadAt, offset: int) -> Record | None:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    bytes_consumed = 0
    header = None
    while not decompressor.eof:
        chunk = read(
            offset + bytes_consumed, max(_INITIAL_READ_BYTES, bytes_consumed // 4)
        )
        try:
            content += decompressor.decompress(chunk)
        except zlib.error:
            return None
        bytes_consumed += len(chunk) - len(decompressor.unused_data)
        header = header or _parse_header(content)
        is_malformed = (
            len(content) > header[1].stop + len(_BLANK_LINE)
            if header
            else not _PARTIAL_HEADER.match(content)
        )
        if is_malformed or not chunk:
            return None
    if not header or content[header[1].stop :] != _BLANK_LINE:
        return None
    return Record(
        offset, read(offset, bytes_consumed), header[0], bytes(content[header[1]])
    )
