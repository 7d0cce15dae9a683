"""Exact substring deduplication across a corpus, using run-length BWT indexes.

``anchors`` selects candidate text segments and groups them so that identical windows land in the
same group. These groups are highly repetitive. Each task builds a ``RunIndex`` over a few groups
at a time, computes their matching statistics, and flags matches that reach the minimum length.

A group too large for one index, such as a licence found in a third of all documents, is split into
parts. Each part is indexed as usual, and 128-bit digests of the distinct windows are then compared
to find duplicates across parts.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staylens.errors import InvalidArgumentError
from staylens.llm.anchors import find_candidate_segments
from staylens.llm.arrays import (
    duplicate_mask,
    merge_spans,
    concat_ranges,
    run_start_mask,
)
from staylens.llm.exchange import PACKET_SCHEMA, Exchange
from staylens.llm.run_index import RunIndex
from staylens.llm.running import (
    map_batches,
    row_key,
    materialize,
    settled,
    join_document_results,
)
from staylens.operators.joins import lookup_join
from staylens.plans.sizing import parallelism

MIN_MATCH_BYTES = 200
INDEX_BYTES = 512 << 10
# ``bounds`` holds the start and stop offsets of each match in the segment, as 32-bit integers.
_MATCHES_SCHEMA = "leader bigint, piece bigint, bounds binary"
_CONTENT_BYTES_SQL = "binary(coalesce(text, '')) AS bytes"


def remove_duplicate_spans(
    documents: DataFrame,
    min_bytes: int = MIN_MATCH_BYTES,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` that also occurs
    at another position, in the same row or another. All occurrences are removed, and matches never
    cross rows. ``spans`` are the maximal removed ranges, as ``start`` and ``stop``. ``index_bytes``
    is the approximate amount of text per index and does not affect the result.

    Null text is treated as empty, and long text is not truncated. Each row is a separate document
    regardless of its id, so duplicate rows match each other. Other columns are ignored, and empty
    input returns no rows.
    """
    deduplicated = _remove_matched_spans(
        documents,
        F.expr("bigint(doc_id)"),
        min_bytes,
        index_bytes,
        whole_characters=False,
    )
    return deduplicated.selectExpr("carried AS doc_id", "n_bytes", "spans", "kept")


def deduplicate_substrings(
    documents: DataFrame, min_bytes: int = MIN_MATCH_BYTES
) -> DataFrame:
    """Remove duplicate substrings from ``text``, preserving all input columns.

    Partially matched characters are removed entirely, and ``n_chars``, if present, is recomputed.
    Documents left with only whitespace after removal are dropped. All others are retained, and
    those without duplicates are unchanged.
    """
    passthrough = F.struct("*").withField("text", F.col("text").substr(0, 0))
    text_sql = "concat(carried.text, string(kept))"
    overrides = {
        "text": text_sql,
        "n_chars": f"if(size(spans) > 0, length({text_sql}), carried.n_chars)",
    }
    return (
        _remove_matched_spans(
            documents, passthrough, min_bytes, INDEX_BYTES, whole_characters=True
        )
        .filter(r"size(spans) = 0 OR string(kept) RLIKE '\\S'")
        .select(
            *(
                (
                    F.expr(overrides[name])
                    if name in overrides
                    else F.col("carried")[name]
                ).alias(name)
                for name in documents.columns
            )
        )
    )


def _remove_matched_spans(
    documents: DataFrame,
    passthrough: Column,
    window: int,
    index_bytes: int,
    whole_characters: bool,
) -> DataFrame:
    if window < 1 or index_bytes < 1:
        raise InvalidArgumentError(
            "the match length and the index size must be positive"
        )
    contents = documents.select(
        row_key().alias("key"), F.expr(_CONTENT_BYTES_SQL), passthrough.alias("carried")
    )
    matches = _matches_by_row(contents.drop("carried"), window, index_bytes)
    schema = StructType.fromDDL(
        "n_bytes bigint, spans array<struct<start: bigint, stop: bigint>>, kept binary"
    ).add("carried", contents.schema["carried"].dataType)
    joined = join_document_results(contents, matches, "key").drop("key")
    return map_batches(joined, _cut_rows, schema, whole_characters=whole_characters)


@settled
def _matches_by_row(contents: DataFrame, window: int, index_bytes: int) -> DataFrame:
    segments = find_candidate_segments(contents, window)
    segments = materialize(
        segments.selectExpr("*", "xxhash64(bytes) piece", "length(bytes) size"),
        "pieces",
    )
    return (
        lookup_join(
            segments.drop("bytes"),
            _find_matches(segments, window, index_bytes),
            ["leader", "piece"],
        )
        .groupBy("key")
        .agg(F.expr("collect_set(struct(offset, bounds)) AS matches"))
    )


def _find_matches(segments: DataFrame, window: int, index_bytes: int) -> DataFrame:
    """Return matches of at least ``window`` bytes, in one or more rows per distinct segment."""
    oversized_groups = materialize(
        segments.groupBy("leader")
        .agg(F.expr(f"ceil(sum(size) / {index_bytes}) AS parts"))
        .filter("parts > 1"),
        "oversized-groups",
    )
    n_parts = oversized_groups.selectExpr("sum(parts)").first()[0] or 0
    exchange = Exchange(
        max(n_parts, 1), (np.uint64, np.uint64, np.int64, np.int64, np.int32)
    )
    groups = (
        lookup_join(segments, oversized_groups, ["leader"], "left")
        .groupBy("leader", F.expr("pmod(piece, parts) AS part"), "piece", "bytes")
        .agg(F.expr("count(*) > 1 AS is_copied"))
        .repartition(parallelism(segments.sparkSession), "leader", "part")
        .sortWithinPartitions("leader", "part")
    )
    options = {"window": window, "exchange": exchange}
    indexed = materialize(
        map_batches(
            groups,
            _index,
            f"{_MATCHES_SCHEMA}, {PACKET_SCHEMA}",
            index_bytes=index_bytes,
            **options,
        ),
        "matches",
    )
    local_matches = indexed.filter("bounds IS NOT NULL").select(
        "leader", "piece", "bounds"
    )
    if not n_parts:
        return local_matches
    packets = indexed.filter("bucket IS NOT NULL").select("bucket", "content")
    return local_matches.union(
        map_batches(exchange.deliver(packets), _match_parts, _MATCHES_SCHEMA, **options)
    )


def _index(
    batches: Iterator[pa.RecordBatch], window: int, exchange: Exchange, index_bytes: int
) -> Iterator[dict]:
    rows = (row for batch in batches for row in batch.to_pylist())
    to_index, duplicates, buffered_bytes = [], [], 0
    for _, group in groupby(rows, key=itemgetter("leader", "part")):
        group = list(group)
        if all(segment["is_copied"] for segment in group) and group[0]["part"] is None:
            duplicates += group
        else:
            to_index += group
            buffered_bytes += sum(len(segment["bytes"]) for segment in group)
        if buffered_bytes >= index_bytes or len(duplicates) > 2_000:
            yield from _find_shard_matches(to_index, duplicates, window, exchange)
            to_index, duplicates, buffered_bytes = [], [], 0
    yield from _find_shard_matches(to_index, duplicates, window, exchange)


def _find_shard_matches(
    to_index: list[dict], duplicates: list[dict], window: int, exchange: Exchange
) -> Iterator[dict]:
    """Yield the matches in a batch of groups. A duplicated segment matches in full."""
    matches = [
        (segment, _encode_span_bounds(np.zeros(1), len(segment["bytes"])))
        for segment in duplicates
    ]
    if to_index:
        index = RunIndex.of([segment["bytes"] for segment in to_index])
        is_match = index.matching_statistics() >= window
        for segment, end in zip(to_index, index.ends.tolist()):
            is_duplicate = (
                is_match[end - len(segment["bytes"]) : end - window + 1]
                | segment["is_copied"]
            )
            segment["repeats"] = is_duplicate
            if is_duplicate.any():
                matches.append(
                    (segment, _encode_span_bounds(np.flatnonzero(is_duplicate), window))
                )
    yield {
        "leader": [segment["leader"] for segment, _ in matches],
        "piece": [segment["piece"] for segment, _ in matches],
        "bounds": [bounds for _, bounds in matches],
    }
    if split_group_segments := [
        segment for segment in to_index if segment["part"] is not None
    ]:
        yield _build_window_digests(split_group_segments, window, exchange)


def _build_window_digests(
    segments: list[dict], window: int, exchange: Exchange
) -> dict:
    """Pack each distinct window's digest and start offset (-1 if it is a known duplicate)."""
    window_counts = np.array([len(segment["repeats"]) for segment in segments])
    digests = b"".join(
        b"".join(
            [
                xxhash.xxh3_128_digest(content[offset : offset + window])
                for offset in range(count)
            ]
        )
        for content, count in zip(map(itemgetter("bytes"), segments), window_counts)
    )
    high, low = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
    order = np.argsort(high)
    distinct_indices = np.sort(order[run_start_mask(high[order], low[order])])
    is_duplicate = np.concatenate([segment["repeats"] for segment in segments])
    return exchange.parcels(
        high[distinct_indices],
        high[distinct_indices],
        low[distinct_indices],
        np.repeat([segment["leader"] for segment in segments], window_counts)[
            distinct_indices
        ],
        np.repeat([segment["piece"] for segment in segments], window_counts)[
            distinct_indices
        ],
        np.where(is_duplicate, -1, concat_ranges(0, window_counts))[
            distinct_indices
        ].astype(np.int32),
    )


def _match_parts(
    batches: Iterator[pa.RecordBatch], window: int, exchange: Exchange
) -> Iterator[dict]:
    for high, low, group_keys, segment_hashes, starts in exchange.opened(batches):
        order = np.lexsort((low, high))
        matched = order[
            duplicate_mask(run_start_mask(high[order], low[order]))
            & (starts[order] >= 0)
        ]
        matched = matched[
            np.lexsort((starts[matched], segment_hashes[matched], group_keys[matched]))
        ]
        boundaries = np.flatnonzero(
            run_start_mask(group_keys[matched], segment_hashes[matched])
        )
        yield {
            "leader": group_keys[matched[boundaries]],
            "piece": segment_hashes[matched[boundaries]],
            "bounds": [
                _encode_span_bounds(offsets, window)
                for offsets in np.split(starts[matched], boundaries)[1:]
            ],
        }


def _encode_span_bounds(starts: np.ndarray, length: int) -> bytes:
    return np.column_stack(merge_spans(starts, starts + length)).astype("<i4").tobytes()


def _cut_rows(
    batches: Iterator[pa.RecordBatch], whole_characters: bool
) -> Iterator[dict]:
    for batch in batches:
        contents = batch["bytes"].to_pylist()
        spans = [
            _spans(matches) if matches else []
            for matches in batch["matches"].to_pylist()
        ]
        yield {
            "n_bytes": [len(content) for content in contents],
            "spans": spans,
            "kept": [
                _remove_spans(*row, whole_characters) for row in zip(contents, spans)
            ],
            "carried": batch["carried"],
        }


def _spans(matches: list[dict]) -> list[tuple[int, int]]:
    bounds = [
        np.frombuffer(match["bounds"], "<i4") + match["offset"] for match in matches
    ]
    starts, stops = np.concatenate(bounds).reshape(-1, 2).T
    order = np.argsort(starts)
    starts, stops = merge_spans(starts[order], stops[order])
    return list(zip(starts.tolist(), stops.tolist()))


def _remove_spans(
    content: bytes, spans: list[tuple[int, int]], whole_characters: bool
) -> bytes:
    if not spans:
        return content
    boundaries = [0, *(offset for span in spans for offset in span), len(content)]
    parts = (
        content[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
    )
    if whole_characters:
        parts = (part.decode(errors="ignore").encode() for part in parts)
    return b"".join(parts)
