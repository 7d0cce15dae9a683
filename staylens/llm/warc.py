"""Web archives (``.warc.zst``): a writer that deduplicates payloads, and a validating reader."""

import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.errors import OutputExistsError
from staylens.llm.arrays import BLOCK_BYTES
from staylens.llm.running import map_batches, materialize
from staylens.llm.task_files import new_file, open_file
from staylens.llm.warc_records import (
    CorruptArchiveError,
    WarcRecord,
    build_dictionary_frame,
    format_record,
    read_records,
)
from staylens.operators.joins import lookup_join
from staylens.plans.sizing import parallelism
from staylens.sources import filesystem

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 256 << 20
DICTIONARY_PAGES = 500
_DICTIONARY_BYTES = 64 << 10
_BYTES_PER_SAMPLE = 16 << 10
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_RECORD_COLUMNS = {
    "archive": "string",
    "offset": "bigint",
    "record_type": "string",
    "record_id": "string",
    "refers_to_record": "string",
    "date": "string",
    "url": "string",
    "page_id": "bigint",
    "payload": "binary",
    "payload_bytes": "bigint",
    "payload_digest": "string",
    "error": "string",
}


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
    dictionary_pages: int = DICTIONARY_PAGES,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new directory.

    Among identical payloads of at least ``min_revisit_bytes``, the lowest ``page_id`` becomes a
    response record and the rest become revisit records; rows tied for lowest are all responses, and
    null ids sort last. The compression dictionary is trained on prefixes of at most
    ``dictionary_pages`` pages, and omitted if that sample is too small. The ``_archives`` table
    lists the files and marks the output as complete.

    Null ``html`` becomes an empty payload, and long pages are not truncated. A missing ``url``
    becomes ``about:blank``, and characters invalid in a URI are percent-encoded. Other columns are
    ignored, and empty input produces no archives.
    """
    if filesystem.exists(pages.sparkSession, path):
        raise OutputExistsError(f"{path} exists")
    captures = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    ).withColumn("digest", F.expr("unhex(sha2(payload, 256))"))
    originals = materialize(
        captures.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.expr("min(page_id) AS original"), F.expr("count(*) AS copies"))
        .filter("copies > 1")
        .drop("copies"),
        "originals",
    )
    captures_with_original = lookup_join(captures, originals, ["digest"], "left")
    map_batches(
        # Sort deterministically so that a retried task writes identical files.
        captures_with_original.sortWithinPartitions("page_id", "url", "digest"),
        _write_archives,
        "archive string, n_records bigint, n_bytes bigint",
        path=path,
        dictionary=_train_dictionary(captures, dictionary_pages),
        date=(captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ"),
        archive_bytes=archive_bytes,
    ).write.parquet(f"{path}/_archives")


def read_archives(
    spark: SparkSession, path: str, with_payload: bool = True, strict: bool = False
) -> DataFrame:
    """Stream the ``*.warc.zst`` files under ``path`` frame by frame, returning one row per record.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-256) are computed from the stored payload.
    A corrupt record has only ``archive``, ``offset`` and ``error``, or fails the job if ``strict``.
    """
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.zst", recursiveFileLookup=True)
        .load(filesystem.literal(path))
        .select("path")
        .repartition(parallelism(spark), "path")
    )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RECORD_COLUMNS.items()
    )
    records = map_batches(
        files, _read_archives, schema, with_payload=with_payload, strict=strict
    )
    return records if with_payload else records.drop("payload")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its response's payload columns and page id (as ``refers_to``).

    These columns are null if the response is missing from ``records``. Other records pass through
    unchanged, and are not shuffled unless a revisit references them.
    """
    records = materialize(records, "records")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    payload_columns = [name for name in records.columns if name.startswith("payload")]
    revisits = records.filter(is_revisit).drop(*payload_columns)
    referenced_ids = materialize(
        revisits.select("refers_to_record").distinct(), "revisited"
    )
    responses = records.filter(~is_revisit).selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", *payload_columns
    )
    originals = responses.join(
        referenced_ids, "refers_to_record", "semi"
    ).dropDuplicates(referenced_ids.columns)
    resolved = lookup_join(revisits, originals, ["refers_to_record"], "left")
    return records.filter(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _train_dictionary(captures: DataFrame, max_pages: int) -> bytes | None:
    sample = captures.selectExpr(f"substring(payload, 1, {_BYTES_PER_SAMPLE})").take(
        max_pages
    )
    defaults = {"page_id": 0, "url": None, "digest": b"", "original": None}
    records = [
        _serialize_capture({**defaults, "payload": bytes(payload)}, "")
        for (payload,) in sample
    ]
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, records, k=200, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return None


def _serialize_capture(capture: dict, date: str) -> bytes:
    page_id = capture["page_id"]
    original_id = capture["original"]
    payload = capture["payload"]
    digest = capture["digest"].hex()
    is_revisit = original_id not in (None, page_id)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(capture["url"] or "about:blank", safe=_URI_SAFE_CHARS),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(original_id, digest) if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    return format_record(headers, http_head if is_revisit else http_head + payload)


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"


def _write_archives(
    batches: Iterator[pa.RecordBatch],
    path: str,
    dictionary: bytes | None,
    date: str,
    archive_bytes: int,
) -> Iterator[dict]:
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary and zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
    )
    captures = (capture for batch in batches for capture in batch.to_pylist())
    frames = (
        compressor.compress(_serialize_capture(capture, date)) for capture in captures
    )
    for archive_index, first_frame in enumerate(frames):
        archive = f"{TaskContext.get().partitionId():06}-{archive_index:04}.warc.zst"
        with new_file(f"{path}/{archive}") as stream:
            n_records, n_bytes = 0, (
                stream.write(build_dictionary_frame(dictionary)) if dictionary else 0
            )
            for frame in chain([first_frame], frames):
                n_records, n_bytes = n_records + 1, n_bytes + stream.write(frame)
                if n_bytes >= archive_bytes:
                    break
        yield {"archive": [archive], "n_records": [n_records], "n_bytes": [n_bytes]}


def _read_archives(
    batches: Iterator[pa.RecordBatch], with_payload: bool, strict: bool
) -> Iterator[dict]:
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with io.BufferedReader(open_file(path), 1 << 20) as stream:
            for offset, record in read_records(stream):
                if isinstance(record, WarcRecord):
                    row = _record_to_row(record, with_payload)
                elif strict:
                    raise CorruptArchiveError(f"{path} at byte {offset}: {record}")
                else:
                    row = {"error": str(record)}
                rows.append({"archive": path, "offset": offset, **row})
                buffered_bytes += 512 + len(row.get("payload") or b"")
                if buffered_bytes >= BLOCK_BYTES:
                    yield _rows_to_columns(rows)
                    rows, buffered_bytes = [], 0
    yield _rows_to_columns(rows)


def _record_to_row(record: WarcRecord, with_payload: bool) -> dict:
    page_id = record.headers.get("warc-page-id", "")
    is_int64 = (
        page_id.removeprefix("-").isdecimal() and -(2**63) <= int(page_id[:21]) < 2**63
    )
    return {
        "record_type": record.headers["warc-type"],
        "record_id": record.headers["warc-record-id"],
        "refers_to_record": record.headers.get("warc-refers-to"),
        "date": record.headers["warc-date"],
        "url": record.headers.get("warc-target-uri"),
        "page_id": int(page_id) if is_int64 else None,
        "payload": record.payload if with_payload else None,
        "payload_bytes": len(record.payload),
        "payload_digest": hashlib.sha256(record.payload).hexdigest(),
    }


def _rows_to_columns(rows: list[dict]) -> dict:
    return {name: [row.get(name) for row in rows] for name in _RECORD_COLUMNS}
