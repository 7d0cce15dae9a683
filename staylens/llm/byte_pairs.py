"""Byte-level BPE using a global shuffle of distinct words.

Most pre-tokens (words) in a corpus are duplicates, so BPE merges run once per distinct word:

1. Each block of documents is dictionary-encoded into its distinct words and a layout, which maps
   each position to a dictionary index (slot).
2. The words are hash-partitioned, and each is encoded once in its partition.
3. The token ids are shuffled back to their block and restored to document order using its layout.

Intermediate rows hold packed lists rather than single words, which makes the shuffles several times
smaller. Words are deduplicated within each block, so frequent words do not become hot keys.
"""

import base64
import heapq
from array import array
from collections.abc import Iterator, Mapping
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame

from staylens.errors import MalformedInputError
from staylens.llm.arrays import (
    rebatch_by_size,
    gather_and_concat,
    from_binary,
    group_indices,
    lengths_to_offsets,
    pack,
    to_binary,
    unpack,
)
from staylens.llm.running import (
    sort_partitions_deterministically,
    map_batches,
    share,
    select_id_and_text,
)
from staylens.llm.tokenizing import TOKEN_DTYPE, resolve_tokenizer_path
from staylens.plans.sizing import parallelism

# Pre-tokenization pattern for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BLOCK_BYTES = 12 << 20
_PACKET_SCHEMA = "block bigint, bucket int, target int, content binary"
_LAYOUT_BUCKET = -1
# With more buckets, a block would have only a few words per bucket.
_MAX_BUCKETS = 4096
_WORD_CACHE_SIZE = 2_000_000
_WORDS_PER_BATCH = 1 << 18
_COMPRESSION_LEVEL = 3
_LONG_SLOT, _NEXT_UNIQUE = 254, 255


def load_ranks(name: str) -> dict[bytes, int]:
    """Load a rank file. Each line has a base64 token and its id, which is also its merge rank."""
    lines = (
        line.split()
        for line in resolve_tokenizer_path(name).read_bytes().splitlines()
        if line
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise MalformedInputError(f"{name} lacks a token for some single byte")
    return ranks


def encode_texts(
    documents: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize every row, returning ``doc_id`` and ``ids`` (little-endian 32-bit integers).

    There are no special tokens. Null or empty text produces no token ids, and long texts and words
    are encoded in full. ``doc_id`` is never a join key, so null and duplicate values pass through.
    Other columns are ignored, and empty input produces no rows.
    """
    spark = documents.sparkSession
    tasks = parallelism(spark)
    sorted_docs = sort_partitions_deterministically(select_id_and_text(documents))
    packets = map_batches(
        sorted_docs,
        _explode,
        _PACKET_SCHEMA,
        pattern=pattern,
        tasks=tasks,
        size=block_bytes,
    )
    encoded = map_batches(
        packets.repartitionById(tasks, "target"),
        _encode_words,
        _PACKET_SCHEMA,
        ranks=share(spark, dict(ranks)),
    )
    packets_by_block = encoded.repartition(tasks, "block").sortWithinPartitions(
        "block", "bucket"
    )
    return map_batches(packets_by_block, _reassemble, "doc_id bigint, ids binary")


def decode_ids(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode token ids to bytes, returning ``doc_id``, ``ids`` and ``decoded``.

    The token lookup table has only one row per vocabulary id, so it is broadcast for a map-side
    join. ``decoded`` is null if ``ids`` is null, is truncated or contains an unknown id.
    """
    tokens: list[bytes | None] = [None] * (max(ranks.values()) + 2)
    for token, rank in ranks.items():
        tokens[rank] = token
    return map_batches(
        encoded.selectExpr("bigint(doc_id) AS doc_id", "ids"),
        _decode,
        "doc_id bigint, ids binary, decoded binary",
        token_bytes=share(encoded.sparkSession, pa.array(tokens, pa.binary())),
    )


def merge_bytes(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges in O(n log n), lowest rank first, breaking ties by leftmost position."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    # Parts are indexed by start offset. An end of 0 marks a part merged into its predecessor.
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, start, start + 1, start + 2)
        for start in range(size - 1)
        if (rank := ranks.get(word[start : start + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := ranks.get(word[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], start, end))
        if end < size and (rank := ranks.get(word[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, end, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def _explode(
    batches: Iterator[pa.RecordBatch], pattern: str, tasks: int, size: int
) -> Iterator[dict]:
    pretokenize = regex.compile(pattern).findall
    n_buckets = min(tasks, _MAX_BUCKETS)
    for block_index, block in enumerate(rebatch_by_size(batches, "text", size)):
        doc_words = [
            pa.array(pretokenize(text.as_py()), pa.string()) for text in block["text"]
        ]
        dict_array = pa.concat_arrays(doc_words).cast(pa.binary()).dictionary_encode()
        # Assign the lowest slots to the most frequent words for better compression.
        by_frequency = np.argsort(
            -np.bincount(dict_array.indices.to_numpy()), kind="stable"
        )
        slots = np.argsort(by_frequency).astype(np.uint32)[
            dict_array.indices.to_numpy()
        ]
        words = dict_array.dictionary.take(by_frequency)
        hashes = map(xxhash.xxh32_intdigest, words.to_numpy(zero_copy_only=False))
        word_buckets = np.fromiter(hashes, np.uint32, len(words)) % np.uint32(n_buckets)
        layout = pack(
            block["doc_id"].fill_null(0).to_numpy(),
            block["doc_id"].is_null().to_numpy(zero_copy_only=False),
            np.array([len(document) for document in doc_words], np.uint32),
            *_compress_slots(slots),
            word_buckets,
            level=_COMPRESSION_LEVEL,
        )
        packets = {_LAYOUT_BUCKET: layout}
        for bucket, word_indices in group_indices(word_buckets):
            packets[bucket] = _pack_lists(words.take(word_indices), np.uint8)
        # Keep the block id stable across task retries but distinct for blocks with equal content.
        seed = (TaskContext.get().partitionId() << 32) + block_index
        block_id = xxhash.xxh64_intdigest(layout, seed) >> 1
        yield {
            "block": [block_id] * len(packets),
            "bucket": list(packets),
            "target": [block_id % tasks, *list(packets)[1:]],
            "content": list(packets.values()),
        }


def _encode_words(
    batches: Iterator[pa.RecordBatch], ranks: Broadcast
) -> Iterator[dict]:
    cache: dict[bytes, bytes] = {}

    def encode_packet(content: bytes) -> bytes:
        words = _unpack_lists(content, np.uint8).to_numpy(zero_copy_only=False).tolist()
        if len(cache) > _WORD_CACHE_SIZE:
            cache.clear()
        for word in words:
            if word not in cache:
                cache[word] = array("I", merge_bytes(word, ranks.value)).tobytes()
        return _pack_lists(
            pa.array([cache[word] for word in words], pa.binary()), TOKEN_DTYPE
        )

    for batch in batches:
        packets = batch.to_pydict()
        packets["content"] = [
            content if bucket == _LAYOUT_BUCKET else encode_packet(content)
            for bucket, content in zip(packets["bucket"], packets["content"])
        ]
        yield packets


def _reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, packets in groupby(rows, key=itemgetter("block")):
        layout, *payloads = (packet["content"] for packet in packets)
        doc_ids, is_null_id, n_words, codes, long_slots, word_buckets = unpack(
            layout, np.int64, bool, np.uint32, np.uint8, np.uint32, np.uint32
        )
        slots = _decompress_slots(codes, long_slots, len(word_buckets))
        encoded_words = pa.chunked_array(
            [_unpack_lists(payload, TOKEN_DTYPE) for payload in payloads], pa.binary()
        ).combine_chunks()
        # Encoded words are ordered by bucket, then by slot.
        slot_to_index = np.argsort(np.argsort(word_buckets, kind="stable"))
        offsets = lengths_to_offsets(n_words)
        for _, doc_indices in group_indices(offsets[:-1] // _WORDS_PER_BATCH):
            doc_offsets = offsets[doc_indices[0] : doc_indices[-1] + 2]
            word_indices = slot_to_index[slots[doc_offsets[0] : doc_offsets[-1]]]
            yield {
                "doc_id": pa.array(doc_ids[doc_indices], mask=is_null_id[doc_indices]),
                "ids": gather_and_concat(
                    encoded_words, word_indices, doc_offsets - doc_offsets[0]
                ),
            }


def _decode(
    batches: Iterator[pa.RecordBatch], token_bytes: Broadcast
) -> Iterator[dict]:
    is_unknown = token_bytes.value.is_null().to_numpy(zero_copy_only=False)
    tokens = token_bytes.value.fill_null(b"")
    for block in rebatch_by_size(batches, "ids"):
        rows = block["ids"].to_pylist()
        is_valid = np.array(
            [row is not None and len(row) % TOKEN_DTYPE.itemsize == 0 for row in rows]
        )
        sanitized = pa.array(
            [row if ok else b"" for row, ok in zip(rows, is_valid)], pa.binary()
        )
        ids, offsets = from_binary(sanitized, TOKEN_DTYPE)
        # Clamp out-of-range ids to the lookup table's last row, a sentinel for unknown tokens.
        ids = np.minimum(ids, len(tokens) - 1)
        is_valid[
            np.searchsorted(offsets, np.flatnonzero(is_unknown[ids]), side="right") - 1
        ] = False
        decoded = pc.if_else(is_valid, gather_and_concat(tokens, ids, offsets), None)
        yield {"doc_id": block["doc_id"], "ids": block["ids"], "decoded": decoded}


def _compress_slots(slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode slots as one byte per position, plus an overflow array for those that do not fit.

    Words that occur once occupy the last slots in position order, so their slots are not stored.
    """
    is_unique = np.bincount(slots) == 1
    codes = np.minimum(slots, _LONG_SLOT).astype(np.uint8)
    codes[is_unique[slots]] = _NEXT_UNIQUE
    return codes, slots[codes == _LONG_SLOT]


def _decompress_slots(
    codes: np.ndarray, long_slots: np.ndarray, n_slots: int
) -> np.ndarray:
    slots = codes.astype(np.uint32)
    unique_positions = np.flatnonzero(codes == _NEXT_UNIQUE)
    slots[codes == _LONG_SLOT] = long_slots
    slots[unique_positions] = np.arange(n_slots - len(unique_positions), n_slots)
    return slots


def _pack_lists(lists: pa.Array, dtype) -> bytes:
    items, offsets = from_binary(lists, dtype)
    return pack(np.diff(offsets).astype(np.uint32), items, level=_COMPRESSION_LEVEL)


def _unpack_lists(content: bytes, dtype) -> pa.Array:
    lengths, items = unpack(content, np.uint32, dtype)
    return to_binary(items, lengths_to_offsets(lengths))
