"""Serialization and parsing of WARC records, stored one per Zstandard frame.

A file may begin with a skippable frame containing the compression dictionary for all other frames.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain
from typing import BinaryIO

import zstandard

_FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_SKIPPABLE_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
_SKIPPABLE_HEADER = "<II"
_HEADER_BYTES = struct.calcsize(_SKIPPABLE_HEADER)

_DICTIONARY_BYTES = 1 << 16
_TRAINING_BYTES = 1 << 20
_READ_BYTES = 1 << 12

_BLANK_LINE = b"\r\n\r\n"
_SUPPORTED_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_REQUIRED_HEADERS_BY_TYPE = {
    "request": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
_HEADER_FIELD_PATTERN = re.compile(r"([\w!#$%&'*+.^`|~-]+):(.*)", re.ASCII | re.DOTALL)
_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")


class InvalidRecord(ValueError):
    """A frame or the record it contains is corrupt."""


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, adding the length and digest of its block."""
    fields = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        _SUPPORTED_VERSIONS[-1],
        *(f"{name}: {value}" for name, value in fields.items()),
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def labelled_digest(content: bytes) -> str:
    """Return the SHA-1 digest in WARC header format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Validate a single record and return its headers (keyed by lower-case name) and payload."""
    raw_headers, separator, body = record.partition(_BLANK_LINE)
    version, *lines = _HEADER_FOLD_PATTERN.sub(
        " ", raw_headers.decode(errors="replace")
    ).split("\r\n")
    if version not in _SUPPORTED_VERSIONS:
        raise InvalidRecord("unknown version")
    fields = [_HEADER_FIELD_PATTERN.fullmatch(line) for line in lines]
    if not separator or not all(fields):
        raise InvalidRecord("malformed header")
    headers = {field[1].lower(): field[2].strip(" \t") for field in fields}
    for name in _REQUIRED_HEADERS + _REQUIRED_HEADERS_BY_TYPE.get(
        headers.get("warc-type"), ()
    ):
        if not headers.get(name):
            raise InvalidRecord(f"missing {name}")
    if not _DATE_PATTERN.fullmatch(headers["warc-date"]):
        raise InvalidRecord("malformed warc-date")

    block = body.removesuffix(_BLANK_LINE)
    if len(block) == len(body):
        raise InvalidRecord("missing end of record")
    if (headers["content-length"].lstrip("0") or "0") != str(len(block)):
        raise InvalidRecord("wrong content-length")
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    _check_digest(headers, "warc-block-digest", block)
    if headers["warc-type"] != "revisit" and "warc-truncated" not in headers:
        _check_digest(headers, "warc-payload-digest", payload)
    return headers, payload


def write_frames(file: BinaryIO, records: Iterable[bytes], level: int) -> int:
    """Write a dictionary trained on the first records, then all records. Return their count."""
    records = iter(records)
    samples = []
    sample_bytes = 0
    while (
        sample_bytes < _TRAINING_BYTES and (record := next(records, None)) is not None
    ):
        samples.append(record)
        sample_bytes += len(record)
    dictionary = _train_dictionary(samples)
    if dictionary:
        compressed = zstandard.compress(dictionary.as_bytes())
        file.write(
            struct.pack(_SKIPPABLE_HEADER, _DICTIONARY_FRAME_MAGIC, len(compressed))
            + compressed
        )
    compressor = zstandard.ZstdCompressor(
        level, dict_data=dictionary, write_checksum=True
    )
    count = 0
    for record in chain(samples, records):
        file.write(compressor.compress(record))
        count += 1
    return count


def read_frames(
    file: BinaryIO, size: int, max_bytes: int
) -> Iterator[tuple[int, int, bytes | InvalidRecord]]:
    """Yield the start offset, end offset and content of each record frame, one frame at a time.

    A corrupt byte range yields an ``InvalidRecord`` as its content, and reading resumes at the
    next frame.
    """
    decompressor = zstandard.ZstdDecompressor()
    start = 0
    while start < size:
        file.seek(start)
        header = file.read(_HEADER_BYTES).ljust(_HEADER_BYTES, b"\0")
        magic, length = struct.unpack(_SKIPPABLE_HEADER, header)
        try:
            if magic not in _SKIPPABLE_MAGIC_RANGE:
                end, content = _decode_frame(file, start, decompressor, max_bytes)
                yield start, end, content
            elif (end := start + len(header) + length) > size:
                raise InvalidRecord("truncated frame")
            elif magic == _DICTIONARY_FRAME_MAGIC:
                decompressor = _load_dictionary(file, end - length, length, max_bytes)
        except (InvalidRecord, zstandard.ZstdError) as error:
            end = _find_next_frame(file, start + 1, size)
            yield start, end, InvalidRecord(str(error))
        start = end


def _train_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train the optional compression dictionary, or return None if there are too few samples."""
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        return None


def _load_dictionary(
    file: BinaryIO, start: int, length: int, max_bytes: int
) -> zstandard.ZstdDecompressor:
    """Build a decompressor from a dictionary stored raw or as a single compressed frame."""
    if length > max_bytes:
        raise InvalidRecord("oversized dictionary")
    content = file.read(length)
    if content.startswith(_FRAME_MAGIC):
        _, content = _decode_frame(file, start, zstandard.ZstdDecompressor(), max_bytes)
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))


def _decode_frame(
    file: BinaryIO, start: int, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> tuple[int, bytes]:
    file.seek(start)
    decoder = decompressor.decompressobj()
    content = bytearray()
    while not decoder.eof:
        if not (chunk := file.read(_READ_BYTES)):
            raise InvalidRecord("truncated frame")
        content += decoder.decompress(chunk)
        if len(content) > max_bytes:
            raise InvalidRecord("oversized record")
    return file.tell() - len(decoder.unused_data), bytes(content)


def _find_next_frame(file: BinaryIO, start: int, size: int) -> int:
    for offset in range(start, size, _READ_BYTES):
        file.seek(offset)
        if (
            index := file.read(_READ_BYTES + len(_FRAME_MAGIC)).find(_FRAME_MAGIC)
        ) >= 0:
            return offset + index
    return size


def _check_digest(headers: Mapping[str, str], name: str, content: bytes) -> None:
    """Validate a base32 or hex digest header, if present and its algorithm is supported."""
    algorithm, _, expected = headers.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        encodings = (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        )
        if expected.rstrip("=") not in encodings:
            raise InvalidRecord(f"wrong {name}")
