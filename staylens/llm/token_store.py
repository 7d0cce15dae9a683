"""Compressed on-disk storage for a tokenized corpus, with random access to every token.

A store is a directory. ``shards/*.dac`` hold whole documents in ascending ``doc_id`` order, and the
Parquet table ``manifest`` records each shard's offset in the global token sequence. The manifest is
written last and lists only files from successful tasks, so task retries are safe.

A shard consists of the magic bytes ``TOKDAC01``, the section count and section sizes as 64-bit
integers, and then the sections, each padded to an eight-byte boundary: document ids, their null
flags, their token offsets, and the ``DirectCodes`` sections. All numbers are little-endian.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.errors import OutputExistsError
from staylens.llm.arrays import (
    rebatch_by_size,
    from_binary,
    group_indices,
    lengths_to_offsets,
    to_binary,
)
from staylens.llm.direct_codes import DirectCodes
from staylens.llm.running import map_batches, materialize, select_id_and_text
from staylens.llm.task_files import new_file, open_file
from staylens.llm.tokenizing import TOKEN_DTYPE, broadcast_encoder
from staylens.operators.joins import lookup_join
from staylens.operators.ordering import number_rows
from staylens.plans.sizing import parallelism
from staylens.sources import filesystem

SHARD_TEXT_BYTES = 8 << 20
_MAGIC = b"TOKDAC01"
_TOKENS_PER_READ = 1 << 17
_ZONE_BITS = 20


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    Null or empty text produces only ``end_id``, and long text enlarges its shard. Every row is
    written: null ids sort first, and rows sharing an id are ordered by text hash. Other columns
    are ignored. Empty input produces a store with no shards. ``path`` must not exist.
    """
    spark = documents.sparkSession
    if filesystem.exists(spark, path):
        raise OutputExistsError(f"{path} exists")
    sort_keys = ["doc_id", "content", "origin"]
    sorted_documents = (
        select_id_and_text(documents)
        .selectExpr("*", "xxhash64(text) AS content", "spark_partition_id() AS origin")
        .repartitionByRange(parallelism(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    shards = map_batches(
        sorted_documents,
        _write_shards,
        "task int, number int, file string, n_documents bigint, n_tokens bigint",
        path=path,
        encoder=broadcast_encoder(spark, tokenizer),
        end_id=end_id,
        shard_text_bytes=shard_text_bytes,
    )
    manifest = number_rows(
        materialize(shards, "shards"), ["task", "number"], "start", weight="n_tokens"
    )
    manifest.drop("task", "number").write.parquet(f"{path}/manifest")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (32-bit integers)."""
    shards = _read_manifest(spark, path).repartition(parallelism(spark), "file")
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_batches(shards, _read_documents, schema, path=path)


def lookup_tokens(positions: DataFrame, path: str) -> DataFrame:
    """Return the ``token_id`` at each ``position``, or null for null or out-of-range positions."""
    zone_range_sql = (
        f"sequence(start >> {_ZONE_BITS}, (start + n_tokens - 1) >> {_ZONE_BITS})"
    )
    zones = _read_manifest(positions.sparkSession, path).selectExpr(
        "*", f"explode({zone_range_sql}) AS zone"
    )
    shards_by_zone = materialize(
        zones.groupBy("zone").agg(
            F.expr("collect_list(struct(file, start, n_tokens)) AS shards")
        ),
        "zones",
    )
    lookups = positions.selectExpr(
        "bigint(position)", f"bigint(position) >> {_ZONE_BITS} AS zone"
    )
    containing_shard_sql = "get(filter(shards, s -> position >= s.start AND position < s.start + s.n_tokens), 0)"
    positions_with_shard = (
        lookup_join(lookups, shards_by_zone, ["zone"], "left")
        .selectExpr("position", f"{containing_shard_sql} AS shard")
        .selectExpr("position", "shard.file", "coalesce(shard.start, -1) AS start")
        .sortWithinPartitions("start")
    )
    return map_batches(
        positions_with_shard,
        _read_tokens,
        "position bigint, token_id bigint",
        path=path,
    )


@dataclass(frozen=True)
class Shard:
    doc_ids: pa.Array
    offsets: np.ndarray
    codes: DirectCodes

    def write(self, path: str) -> None:
        sections = [
            self.doc_ids.fill_null(0).to_numpy(),
            self.doc_ids.is_null().to_numpy(zero_copy_only=False),
            self.offsets,
            *self.codes.sections(),
        ]
        sizes = np.array(
            [len(sections), *(section.nbytes for section in sections)], "<i8"
        )
        with new_file(path) as stream:
            stream.write(_MAGIC)
            for section in (sizes, *sections):
                stream.write(section.tobytes() + bytes(-section.nbytes % 8))

    @classmethod
    def open(cls, path: str) -> "Shard":
        with open_file(path) as stream:
            content = np.frombuffer(stream.read_buffer(), np.uint8)
        if content[:8].tobytes() != _MAGIC:
            raise ValueError(f"{path} is not a token shard")
        header_end = 16 + 8 * int(content[8:16].view("<i8")[0])
        sizes = content[16:header_end].view("<i8")
        starts = header_end + lengths_to_offsets(sizes + -sizes % 8)
        if starts[-1] != len(content):
            raise ValueError(f"{path} has {len(content)} bytes instead of {starts[-1]}")
        sections = (content[start : start + size] for start, size in zip(starts, sizes))
        doc_ids = pa.array(next(sections).view("<i8"), mask=next(sections).view(bool))
        return cls(
            doc_ids, next(sections).view("<i8"), DirectCodes.from_sections(sections)
        )


def _read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(filesystem.literal(f"{path}/manifest"))


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    path: str,
    encoder: Broadcast,
    end_id: int,
    shard_text_bytes: int,
) -> Iterator[dict]:
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex[:8]
    for shard_index, batch in enumerate(
        rebatch_by_size(batches, "text", shard_text_bytes)
    ):
        ids, offsets = from_binary(encoder.value.encode(batch["text"]), TOKEN_DTYPE)
        ids = np.insert(ids, offsets[1:], end_id)
        file = f"shards/{partition_id:06}-{shard_index:05}-{attempt_id}.dac"
        shard = Shard(
            batch["doc_id"], offsets + np.arange(len(offsets)), DirectCodes.encode(ids)
        )
        shard.write(f"{path}/{file}")
        yield {
            "task": [partition_id],
            "number": [shard_index],
            "file": [file],
            "n_documents": [len(batch)],
            "n_tokens": [len(ids)],
        }


def _read_documents(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[dict]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        shard = Shard.open(f"{path}/{entry['file']}")
        for _, rows in group_indices(shard.offsets[:-1] // _TOKENS_PER_READ):
            offsets = shard.offsets[rows[0] : rows[-1] + 2]
            ids = shard.codes.between(offsets[0], offsets[-1])
            yield {
                "doc_id": shard.doc_ids.take(rows),
                "start": entry["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary(ids, offsets - offsets[0]),
            }


def _read_tokens(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[dict]:
    cached_start, codes = None, None
    for batch in batches:
        for start, rows in group_indices(batch["start"].to_numpy()):
            positions = batch["position"].take(rows)
            if start < 0:
                yield {"position": positions}
                continue
            if start != cached_start:
                cached_start = start
                codes = Shard.open(f"{path}/{batch['file'][rows[0]]}").codes
            ids = codes.at(positions.to_numpy() - start)
            yield {"position": positions, "token_id": ids.astype(np.int64)}
