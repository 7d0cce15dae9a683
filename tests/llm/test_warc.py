import base64
import hashlib
import io
import random
import struct
from collections import Counter

import pytest
import zstandard
from pyspark.errors import PythonException

from staylens.errors import OutputExistsError
from staylens.llm.jobs import archived_pages
from staylens.llm.warc import read_archives, resolve_revisits, write_archives
from staylens.llm.warc_records import (
    WarcRecord,
    build_dictionary_frame,
    format_record,
    read_records,
)
from tests.llm.corpora import generate_text, table

PAGES_SCHEMA = "page_id bigint, url string, html string"
# The records and their corrupted variants are synthetic test data.
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:uuid:0>",
    "WARC-Date": "2020-01-01T00:00:00Z",
    "WARC-Target-URI": "https://example.com/",
    "WARC-Block-Digest": "sha1:"
    + base64.b32encode(hashlib.sha1(b"hello").digest()).decode(),
}
VALID_RECORD = format_record(HEADERS, b"hello")


def read_payloads_or_errors(archive: bytes) -> list[bytes | str]:
    records = (record for _, record in read_records(io.BytesIO(archive)))
    return [
        record.payload if isinstance(record, WarcRecord) else str(record)
        for record in records
    ]


@pytest.mark.parametrize(
    "record, complaint",
    [
        (VALID_RECORD.replace(b"WARC/1.1", b"HTTP/1.1"), "version"),
        (VALID_RECORD.replace(b"Length: 5", b"Length: 6"), "Content-Length"),
        (VALID_RECORD[:-2], "Content-Length"),
        (VALID_RECORD.replace(b"hello", b"jello"), "digest"),
        (VALID_RECORD.replace(b"WARC-Type:", b"WARC-Type"), "colon"),
        (format_record({**HEADERS, "WARC-Date": None}, b"hello"), "warc-date"),
        (VALID_RECORD + VALID_RECORD, "Content-Length"),
    ],
)
def test_corrupt_record_does_not_affect_adjacent_records(record, complaint):
    first, error, last = read_payloads_or_errors(
        b"".join(map(zstandard.compress, [VALID_RECORD, record, VALID_RECORD]))
    )
    assert first == last == b"hello" and complaint in error


def test_corrupt_frames_are_reported():
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(VALID_RECORD)
    assert "ends inside a frame" in read_payloads_or_errors(frame + frame[:-9])[1]
    assert (
        "no Zstandard frame" in read_payloads_or_errors(frame + b"rubbish" + frame)[1]
    )
    error, next_payload = read_payloads_or_errors(frame[:-4] + b"\0\0\0\0" + frame)
    assert "checksum" in error and next_payload == b"hello"


def test_reader_accepts_raw_or_compressed_dictionary_and_skips_extension_frames():
    samples = [
        format_record(HEADERS, generate_text(n, 80).encode()) for n in range(200)
    ]
    dictionary = zstandard.train_dictionary(4096, samples)
    payloads = [b"", bytes(400_000), random.Random(0).randbytes(300_000)]
    compress = zstandard.ZstdCompressor(dict_data=dictionary).compress
    extension_frame = struct.pack("<II", 0x184D2A50, 3) + b"abc"
    frames = extension_frame.join(
        compress(format_record({**HEADERS, "WARC-Block-Digest": None}, payload))
        for payload in payloads
    )
    raw_dictionary_frame = (
        struct.pack("<II", 0x184D2A5D, len(dictionary)) + dictionary.as_bytes()
    )
    assert read_payloads_or_errors(raw_dictionary_frame + frames) == payloads
    assert (
        read_payloads_or_errors(build_dictionary_frame(dictionary.as_bytes()) + frames)
        == payloads
    )
    assert all(isinstance(error, str) for error in read_payloads_or_errors(frames))


def test_pages_round_trip_with_payload_deduplication(spark, tmp_path, either_size):
    duplicate_page = "é" * 50
    short_page = "x" * 99
    long_page = generate_text("long", 200_000)
    responses = [(n, generate_text(n, 150)) for n in range(100, 300)] + [
        *[(1, duplicate_page)] * 2,
        *[
            (5, short_page),
            (6, short_page),
            (7, None),
            (8, ""),
            (None, "WARC/1.1\r\n\r\n"),
            (9, long_page),
        ],
    ]
    revisits = [(2, duplicate_page), (2, duplicate_page), (None, duplicate_page)]
    url = "http://example.com/a b\r\n"
    rows = [
        (page_id, url if page_id else None, html)
        for page_id, html in revisits + responses
    ]
    archive_dir = tmp_path / "web archives"
    write_archives(
        table(spark, rows, PAGES_SCHEMA), str(archive_dir), archive_bytes=20_000
    )

    files = list(archive_dir.glob("*.warc.zst"))
    assert len(files) > 4 and all(
        file.read_bytes()[:4] == b"\x5d\x2a\x4d\x18" for file in files
    )
    records = resolve_revisits(read_archives(spark, str(archive_dir), strict=True))
    expected = [
        (page_id, (html or "").encode(), "response", None)
        for page_id, html in responses
    ]
    expected += [(page_id, html.encode(), "revisit", 1) for page_id, html in revisits]
    actual = records.select(
        "page_id", "payload", "record_type", "refers_to", "url"
    ).collect()
    assert Counter(row[:4] for row in actual) == Counter(expected)
    assert {row.url for row in actual} == {
        "http://example.com/a%20b%0D%0A",
        "about:blank",
    }
    with pytest.raises(OutputExistsError):
        write_archives(table(spark, rows, PAGES_SCHEMA), str(archive_dir))


def test_corrupt_record_yields_error_row_or_raises_in_strict_mode(spark, tmp_path):
    frames = [zstandard.compress(VALID_RECORD), zstandard.compress(VALID_RECORD[:-1])]
    (tmp_path / "one.warc.zst").write_bytes(b"".join(frames))
    records = read_archives(spark, str(tmp_path)).selectExpr(
        "offset", "payload", "error IS NULL"
    )
    assert records.collect() == [(0, b"hello", True), (len(frames[0]), None, False)]
    with pytest.raises(PythonException, match="Content-Length"):
        read_archives(spark, str(tmp_path), strict=True).collect()


def test_empty_input_returns_no_records(spark, tmp_path):
    table(spark, [], PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert archived_pages(spark, str(tmp_path)).count() == 0
