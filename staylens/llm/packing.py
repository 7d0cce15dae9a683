"""Best-fit packing of documents into training sequences of several allowed lengths."""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.errors import InvalidArgumentError
from staylens.llm.running import map_batches, materialize

# Cost in tokens of one sequence of each allowed length: the length itself, a quadratic attention
# cost, and a fixed overhead.
SEQUENCE_COSTS = {
    length: length + length**2 / 2**19 + 128 for length in (1024, 2048, 4096, 8192)
}
PIECES_PER_SHARD = 50_000


def pack_sequences(
    lengths: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign every token of ``lengths`` (``doc_id``, ``n_tokens``) to exactly one sequence.

    Only documents over the maximum length are split, into full-length chunks and a remainder. The
    result has one row per chunk: ``doc_id``, ``doc_offset``, ``n_tokens``, ``bin_id``,
    ``bin_offset``, and the bin's ``capacity`` and ``bin_tokens``. Chunks are hash-partitioned into
    shards of about ``pieces_per_shard``, which are packed independently by ``pack_best_fit``.

    Rows with a null or non-positive length are skipped. Rows with null or duplicate ids are packed
    individually like any other. Chunks of equal length are packed in id order. Other columns are
    ignored, and empty input returns no rows.
    """
    if not costs or min(costs) < 1 or min(costs.values()) <= 0 or pieces_per_shard < 1:
        raise InvalidArgumentError("lengths, costs and the shard size must be positive")
    max_length = max(costs)
    # Count and number duplicate rows so that they are also distributed across shards.
    counts = materialize(
        lengths.selectExpr("bigint(doc_id) AS doc_id", "bigint(n_tokens) AS length")
        .filter("length > 0")
        .groupBy("doc_id", "length")
        .agg(F.expr("count(*) AS copies")),
        "lengths",
    )
    n_chunks = counts.selectExpr(
        f"sum(copies * ((length - 1) div {max_length} + 1))"
    ).first()[0]
    n_shards = math.ceil((n_chunks or 1) / pieces_per_shard)
    chunks = (
        counts.selectExpr(
            "*", f"explode(sequence(0L, copies - 1, {pieces_per_shard}L)) AS done"
        )
        .selectExpr(
            "*",
            f"explode(sequence(done + 1, least(copies, done + {pieces_per_shard}))) n",
        )
        .selectExpr(
            "*", f"explode(sequence(0L, length - 1, {max_length}L)) AS doc_offset"
        )
        .selectExpr(
            f"pmod(xxhash64(doc_id, length, n, doc_offset), {n_shards}) AS shard",
            "doc_id",
            "doc_offset",
            f"least(length - doc_offset, {max_length}) AS n_tokens",
        )
        .repartition("shard")
        .sortWithinPartitions("shard", F.desc("n_tokens"), "doc_id", "doc_offset")
    )
    schema = """doc_id bigint, doc_offset bigint, n_tokens bigint,
                bin_id bigint, bin_offset bigint, capacity bigint, bin_tokens bigint"""
    return map_batches(chunks, _pack_shards, schema, costs=dict(costs))


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack items into bins, returning each item's bin and offset, and each bin's capacity.

    ``sizes`` must be in descending order. Each item goes into the open bin where it leaves the
    least free space. If none fits, a new bin is opened with the capacity that has the lowest cost
    per usable token, given the tokens left to pack. Finally, every bin is downsized to the cheapest
    capacity that holds its contents.
    """
    capacities = sorted(costs)
    bins, offsets, loads = [], [], []
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    tokens_left = sum(sizes)
    for size in sizes:
        index = bisect_left(free_spaces, size)
        if index < len(free_spaces):
            free_space = free_spaces[index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[index]
        else:
            candidates = capacities[bisect_left(capacities, size) :]
            _, free_space = min(
                (costs[length] / min(length, tokens_left), length)
                for length in candidates
            )
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        tokens_left -= size
        if space_left := free_space - size:
            if not bins_by_free_space[space_left]:
                insort(free_spaces, space_left)
            bins_by_free_space[space_left].append(bin_id)
    downsized = [
        min(capacities[bisect_left(capacities, load) :], key=costs.get)
        for load in loads
    ]
    return bins, offsets, downsized


def _pack_shards(
    batches: Iterator[pa.RecordBatch], costs: dict[int, float]
) -> Iterator[dict]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for shard, chunks in groupby(rows, key=itemgetter(0)):
        _, doc_ids, doc_offsets, sizes = zip(*chunks)
        bins, offsets, capacities = map(np.array, pack_best_fit(sizes, costs))
        yield {
            "doc_id": doc_ids,
            "doc_offset": doc_offsets,
            "n_tokens": sizes,
            "bin_id": (shard << 32) + bins,
            "bin_offset": offsets,
            "capacity": capacities[bins],
            "bin_tokens": np.bincount(bins, sizes).astype(np.int64)[bins],
        }
