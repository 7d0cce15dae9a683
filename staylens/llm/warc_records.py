"""Read and write WARC 1.1 records in archives with one Zstandard frame per record.

An archive may begin with a skippable frame containing the dictionary, raw or compressed, used by
all other frames. Other skippable frames are extensions and are ignored.
"""

import base64
import hashlib
import struct
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

import zstandard

_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_SKIPPABLE_FRAME_MAGICS = range(0x184D2A50, 0x184D2A60)
_RLE_BLOCK_TYPE = 1
_BLANK_LINE = b"\r\n\r\n"
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_TYPES_REQUIRING_TARGET_URI = ("request", "resource", "response", "revisit")


class CorruptArchiveError(ValueError):
    """Raised when a frame or record is malformed."""


@dataclass(frozen=True)
class WarcRecord:
    """A parsed record. Header names are lowercase, and ``payload`` excludes any HTTP headers."""

    headers: dict[str, str]
    payload: bytes


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a WARC record, omitting null headers and setting Content-Length."""
    fields = {**headers, "Content-Length": len(block)}
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def build_dictionary_frame(dictionary: bytes) -> bytes:
    compressed = zstandard.compress(dictionary)
    return struct.pack("<II", _DICTIONARY_FRAME_MAGIC, len(compressed)) + compressed


def read_records(
    stream: BinaryIO,
) -> Iterator[tuple[int, WarcRecord | CorruptArchiveError]]:
    """Yield ``(offset, record)`` for each record, or ``(offset, error)`` if it is corrupt.

    Reading continues after a corrupt record. A framing error makes later records impossible to
    locate, so it is yielded as the last item.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while magic := stream.read(4):
            if magic == zstandard.FRAME_HEADER:
                frame = _read_frame(stream)
                try:
                    yield offset, parse_record(
                        decompressor.decompressobj().decompress(frame)
                    )
                except (CorruptArchiveError, zstandard.ZstdError) as error:
                    yield offset, CorruptArchiveError(str(error))
            elif (
                magic_number := int.from_bytes(magic, "little")
            ) in _SKIPPABLE_FRAME_MAGICS:
                content = _read_exactly(
                    stream, int.from_bytes(_read_exactly(stream, 4), "little")
                )
                if magic_number == _DICTIONARY_FRAME_MAGIC and offset == 0:
                    decompressor = _build_decompressor(content)
            else:
                raise CorruptArchiveError("no Zstandard frame starts here")
            offset = stream.tell()
    except (CorruptArchiveError, zstandard.ZstdError) as error:
        yield offset, CorruptArchiveError(
            f"{error}; the rest of the archive cannot be read"
        )


def parse_record(content: bytes) -> WarcRecord:
    """Parse a record, validating its version, required headers, length, terminator and digests."""
    raw_headers, _, body = content.partition(_BLANK_LINE)
    unfolded = raw_headers.replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ")
    version, *lines = unfolded.decode(errors="replace").split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise CorruptArchiveError("the record does not begin with a WARC version")
    if not all(":" in line for line in lines):
        raise CorruptArchiveError("a header line has no colon")
    fields = (line.split(":", 1) for line in lines)
    headers = {name.strip().lower(): value.strip() for name, value in fields}
    required = [
        *_REQUIRED_HEADERS,
        *["warc-target-uri"]
        * (headers.get("warc-type") in _TYPES_REQUIRING_TARGET_URI),
    ]
    if missing := [name for name in required if name not in headers]:
        raise CorruptArchiveError(f"the record lacks {', '.join(missing)}")

    block = body[: -len(_BLANK_LINE)]
    length = headers["content-length"]
    if not body.endswith(_BLANK_LINE) or length.lstrip("0") != str(len(block)).lstrip(
        "0"
    ):
        raise CorruptArchiveError(
            f"Content-Length is {length}, but the block has {len(block)} bytes"
        )
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    _check_digest(headers.get("warc-block-digest"), block, "block")
    if headers["warc-type"] != "revisit" and "warc-truncated" not in headers:
        _check_digest(headers.get("warc-payload-digest"), payload, "payload")
    return WarcRecord(headers, payload)


def _check_digest(declared_digest: str | None, content: bytes, part_name: str) -> None:
    algorithm, _, value = (
        (declared_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        encoded_digests = (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        )
        if value.rstrip("=") not in encoded_digests:
            raise CorruptArchiveError(f"the {part_name} does not match its digest")


def _build_decompressor(content: bytes) -> zstandard.ZstdDecompressor:
    if content.startswith(zstandard.FRAME_HEADER):
        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))


def _read_frame(stream: BinaryIO) -> bytes:
    """Return the frame whose magic number was just read, using block headers to find its end."""
    header = zstandard.FRAME_HEADER + _read_exactly(stream, 1)
    header += _read_exactly(stream, zstandard.frame_header_size(header) - len(header))
    parts, is_last = [header], False
    while not is_last:
        parts.append(_read_exactly(stream, 3))
        block_header = int.from_bytes(parts[-1], "little")
        is_last = block_header & 1
        block_type = block_header >> 1 & 3
        size = block_header >> 3
        parts.append(
            _read_exactly(stream, 1 if block_type == _RLE_BLOCK_TYPE else size)
        )
    if zstandard.get_frame_parameters(header).has_checksum:
        parts.append(_read_exactly(stream, 4))
    return b"".join(parts)


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    content = stream.read(size)
    if len(content) < size:
        raise CorruptArchiveError("the archive ends inside a frame")
    return content
