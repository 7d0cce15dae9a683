"""Co-locate identical windows of a corpus without shuffling every window.

A window's anchor is its short substring with the minimum hash (winnowing; Schleimer, Wilkerson and
Aiken, 2003). Identical windows have the same anchor, and adjacent windows usually share one. A
window with a unique anchor cannot be a duplicate. All others are routed to the anchor's leader, the
lowest-id chunk containing it, so a duplicated passage is shuffled as one segment, not per anchor.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.arrays import rebatch_by_size, merge_spans, run_start_mask
from staylens.llm.running import (
    ROW_KEY_TYPE,
    map_batches,
    materialize,
    join_document_results,
)
from staylens.operators.joins import lookup_join
from staylens.plans.sizing import repartition_if_small

WINDOWS_PER_CHUNK = 4096
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_candidate_segments(contents: DataFrame, window: int) -> DataFrame:
    """Return the segments of ``contents`` (``key``, ``bytes``) that may contain duplicate windows.

    Each segment has its source ``key``, its ``offset`` in that row, its ``bytes`` and a ``leader``.
    Every duplicate window is in exactly one segment, and identical windows share a leader.
    """
    offsets_sql = (
        f"explode(sequence(0, length(bytes) - {window}, {WINDOWS_PER_CHUNK})) AS offset"
    )
    chunks = (
        repartition_if_small(contents.filter(F.length("bytes") >= window))
        .selectExpr("*", offsets_sql)
        .selectExpr(
            "xxhash64(key, offset) AS stretch",
            "key",
            "offset",
            f"substring(bytes, offset + 1, {WINDOWS_PER_CHUNK + window - 1}) AS bytes",
        )
    )
    anchors = materialize(
        map_batches(
            chunks.select("stretch", "bytes"),
            _find_anchors,
            "stretch bigint, anchor bigint, start int, stop int, recurs boolean",
            window=window,
        ),
        "anchors",
    )
    leaders = materialize(
        anchors.groupBy("anchor")
        .agg(
            F.expr("min(stretch) AS leader"),
            F.expr("count(*) > 1 OR any(recurs) AS repeats"),
        )
        .filter("repeats")
        .drop("repeats"),
        "leaders",
    )
    routes = materialize(
        lookup_join(anchors, leaders, ["anchor"])
        .groupBy("stretch")
        .agg(F.expr("sort_array(collect_set(struct(leader, start, stop))) AS routes")),
        "routes",
    )
    return map_batches(
        join_document_results(chunks, routes, "stretch", "inner"),
        _cut_pieces,
        f"key {ROW_KEY_TYPE}, offset bigint, leader bigint, bytes binary",
        window=window,
    )


def find_anchor_runs(
    content: bytes, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, start offset and recurrence flag of each run of windows sharing an anchor.

    An anchor recurs if it is still the anchor after one of its occurrences leaves the window, as in
    periodic text. Only then can two windows in the same run be identical.
    """
    width = 8 if window >= 24 else 1
    hashes = (
        np.ndarray(len(content) - width + 1, f"<u{width}", content, strides=1)
        * _HASH_MULTIPLIER
    )
    while 6 * width <= window:
        left, right = hashes[:-width], hashes[width:]
        hashes = ((left >> np.uint64(32) ^ left) + right) * _HASH_MULTIPLIER
        width = 2 * width
    min_hashes, covered = hashes, width
    while covered < window:
        step = min(covered - width + 1, window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step

    is_start = run_start_mask(min_hashes)
    recurs = hashes[: len(min_hashes)] == min_hashes
    recurs[:-1] &= ~is_start[1:]
    recurs[-1] = False
    starts = np.flatnonzero(is_start)
    return min_hashes[starts], starts, np.logical_or.reduceat(recurs, starts)


def _find_anchors(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[dict]:
    for block in rebatch_by_size(batches, "bytes"):
        contents = block["bytes"].to_pylist()
        anchor_runs = [find_anchor_runs(content, window) for content in contents]
        hashes, starts, recurs = map(np.concatenate, zip(*anchor_runs))
        run_counts = [len(runs[0]) for runs in anchor_runs]
        stops = np.roll(starts, -1)
        stops[np.cumsum(run_counts) - 1] = [
            len(content) - window + 1 for content in contents
        ]
        yield {
            "stretch": np.repeat(block["stretch"].to_numpy(), run_counts),
            "anchor": hashes.view(np.int64),
            "start": starts,
            "stop": stops,
            "recurs": recurs,
        }


def _cut_pieces(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[dict]:
    for batch in batches:
        rows = batch["routes"].value_parent_indices().to_numpy()
        leaders, starts, stops = (
            field.to_numpy() for field in batch["routes"].flatten().flatten()
        )
        # Offset each (chunk, leader) group into a disjoint range so spans merge only within groups.
        is_group_start = run_start_mask(rows, leaders)
        group_offsets = (np.cumsum(is_group_start) - 1) << 32
        starts, stops = merge_spans(group_offsets + starts, group_offsets + stops)
        group_starts = np.flatnonzero(is_group_start)[starts >> 32]
        rows, starts, stops = (
            rows[group_starts],
            starts & 0xFFFFFFFF,
            (stops & 0xFFFFFFFF) + window - 1,
        )
        contents = batch["bytes"].to_pylist()
        yield {
            "key": batch["key"].take(rows),
            "offset": batch["offset"].to_numpy()[rows] + starts,
            "leader": leaders[group_starts],
            "bytes": [
                contents[row][start:stop]
                for row, start, stop in zip(rows, starts, stops)
            ],
        }
