"""Exact similarity join on Jaccard distance, using recursive Voronoi partitioning.

Each region is split by assigning every member to its nearest pivot. By the triangle inequality, a
member can be within ``radius`` of a member of another region only if that region's pivot is at most
``2 * radius`` further away than its own. Members in this window are replicated to that region, in
one direction only, and the new regions are split recursively (Jacox and Samet, 2008; Silva and
Reed, 2012).

Spark splits a region until it fits in a task, which then applies the same algorithm in memory. When
only connected components are needed, members already known to be connected are not compared, which
keeps the cost close to linear for large clusters of near duplicates.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import batched, count, groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.arrays import lengths_to_offsets, concat_ranges
from staylens.llm.running import map_batches, materialize
from staylens.operators.joins import lookup_join
from staylens.plans.sizing import parallelism

REGION_ELEMENTS = 1_500_000
# Each pivot uses one bit of a uint8 bitmask.
_PIVOTS = 8
_ROUNDING_TOLERANCE = 1e-9


def join_regions(
    sets: DataFrame,
    members: DataFrame,
    percent: int,
    spanning: bool,
    region_elements: int = REGION_ELEMENTS,
) -> DataFrame:
    """Return pairs ``a``, ``b`` within each region whose ``similarity`` is at least ``percent``.

    A pair may appear more than once, in either order. With ``spanning``, the result is a subset of
    the pairs that produces the same connected components.

    ``sets`` has a unique ``node`` and its distinct ``elements``. ``members`` assigns nodes, with
    their ``size``, to one or more initial regions. A task holds about ``region_elements`` elements
    at a time.
    """
    sets = sets.select("node", "elements")
    edge_dfs, leaf_dfs = [], []
    for depth in count():
        oversized = materialize(
            members.groupBy("region")
            .agg(F.expr("sum(size) AS load"), F.expr("count(*) AS members"))
            .filter(f"load > {region_elements} AND members > {_PIVOTS}")
            .select("region"),
            "oversized-regions",
        )
        if oversized.isEmpty():
            leaf_dfs.append(members)
            break
        leaf_dfs.append(lookup_join(members, oversized, ["region"], "anti"))
        to_split = lookup_join(members, oversized, ["region"], "semi")
        pivot_distances = materialize(
            _compute_pivot_distances(to_split, sets, percent, depth), "pivot-distances"
        )
        edge_dfs.append(
            pivot_distances.selectExpr("node AS a", "inline(links)").filter("a <> b")
        )
        members, unsplit = _split_regions(pivot_distances, percent)
        linked_pivots = (
            F.expr("links.b") if spanning else F.array().cast("array<bigint>")
        )
        leaf_dfs.append(
            _tile_regions(unsplit.withColumn("linked", linked_pivots), region_elements)
        )

    assignments = reduce(
        DataFrame.union, (df.select("region", "node") for df in leaf_dfs)
    )
    regions = (
        assignments.join(sets, "node")
        .repartition(parallelism(sets.sparkSession), "region")
        .sortWithinPartitions("region")
    )
    schema = "a bigint, b bigint, similarity double"
    edge_dfs.append(
        map_batches(regions, _link_regions, schema, percent=percent, spanning=spanning)
    )
    return reduce(DataFrame.union, edge_dfs)


def link_region(
    sets: list[np.ndarray], percent: int, spanning: bool
) -> Iterator[tuple[int, int, float]]:
    """Join non-empty ``sets`` in memory, yielding index pairs and their similarity."""
    sizes = np.array([len(elements) for elements in sets])
    offsets = lengths_to_offsets(sizes)
    unique_elements, elements = np.unique(np.concatenate(sets), return_inverse=True)
    pivot_masks = np.zeros(len(unique_elements), np.uint8)
    component = np.arange(len(sets))
    pending = [np.random.default_rng(0).permutation(len(sets))]
    while pending:
        members = pending.pop()
        # Any edge still needed has an endpoint outside the largest component.
        labels = component[members]
        pivot_indices = np.flatnonzero(labels != np.bincount(labels).argmax())[:_PIVOTS]
        if not len(pivot_indices):
            continue
        pivot_masks[:] = 0
        for bit, pivot in enumerate(members[pivot_indices]):
            pivot_masks[elements[offsets[pivot] : offsets[pivot + 1]]] |= 1 << bit
        element_masks = pivot_masks[
            elements[concat_ranges(offsets[members], sizes[members])]
        ]
        starts = lengths_to_offsets(sizes[members])[:-1]
        distances = []
        for bit, pivot in enumerate(members[pivot_indices].tolist()):
            n_common = np.add.reduceat(element_masks >> bit & 1, starts, dtype=np.int64)
            n_union = sizes[members] + sizes[pivot] - n_common
            distances.append(1 - n_common / n_union)
            is_new = (100 * n_common >= percent * n_union) & (
                component[members] != component[pivot]
            )
            matches = np.flatnonzero(is_new)
            if spanning and len(matches):
                merged_labels, first_indices = np.unique(
                    component[members[matches]], return_index=True
                )
                component[np.isin(component, merged_labels)] = component[pivot]
                matches = matches[first_indices]
            yield from zip(
                repeat(pivot),
                members[matches].tolist(),
                n_common[matches] / n_union[matches],
            )

        remaining = np.delete(members, pivot_indices)
        if len(remaining) > 1:
            region_masks = _assign_pivot_regions(
                np.delete(distances, pivot_indices, axis=1), percent
            )
            regions = [remaining[mask] for mask in region_masks]
            if sum(len(region) ** 2 for region in regions) >= len(remaining) ** 2:
                regions = [remaining]
            pending.extend(region for region in regions if len(region) > 1)


def _assign_pivot_regions(distances: np.ndarray, percent: int) -> np.ndarray:
    """Return a membership mask per pivot, including members replicated from earlier regions."""
    is_nearest_or_later = np.arange(len(distances))[:, None] >= distances.argmin(0)
    return is_nearest_or_later & (
        distances <= distances.min(0) + _window_width(percent)
    )


def _window_width(percent: int) -> float:
    return 2 * (1 - percent / 100) + _ROUNDING_TOLERANCE


def _link_regions(
    batches: Iterator[pa.RecordBatch], percent: int, spanning: bool
) -> Iterator[dict]:
    rows = (
        row
        for batch in batches
        for row in zip(
            batch["region"].to_pylist(), batch["node"].to_pylist(), batch["elements"]
        )
    )
    regions = (
        list(zip(*members))[1:] for _, members in groupby(rows, key=itemgetter(0))
    )
    edges = (
        (nodes[a], nodes[b], similarity)
        for nodes, sets in regions
        if len(nodes) > 1
        for a, b, similarity in link_region(
            [s.values.to_numpy() for s in sets], percent, spanning
        )
    )
    for edge_batch in batched(edges, 10_000):
        yield dict(zip(("a", "b", "similarity"), zip(*edge_batch)))


def _compute_pivot_distances(
    members: DataFrame, sets: DataFrame, percent: int, depth: int
) -> DataFrame:
    """Compute each member's ``distances`` to its region's pivots and ``links`` to similar ones."""
    node_hash = f"xxhash64(node, {depth})"
    pivots = materialize(
        members.groupBy("region", F.expr(f"pmod({node_hash}, {_PIVOTS})"))
        .agg(F.expr(f"min_by(node, {node_hash}) AS node"))
        .join(sets, "node")
        .groupBy("region")
        .agg(F.expr("collect_list(struct(node, elements)) AS pivots")),
        "pivots",
    )
    n_common = (
        "transform(pivots, pivot -> size(array_intersect(elements, pivot.elements)))"
    )
    n_union = "size + size(pivots[i].elements) - common[i]"
    is_similar = f"100L * common[i] >= {percent}L * ({n_union})"
    scored = f"transform(common, (n, i) -> struct(pivots[i].node b, n / ({n_union}) similarity))"
    return (
        lookup_join(members.join(sets, "node"), pivots, ["region"])
        .selectExpr("*", f"{n_common} AS common")
        .selectExpr(
            "region",
            "node",
            "size",
            f"transform(common, (n, i) -> 1 - n / ({n_union})) AS distances",
            f"filter({scored}, (link, i) -> {is_similar}) AS links",
        )
    )


def _split_regions(
    pivot_distances: DataFrame, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return the members of the new subregions and of regions where splitting saves too little."""
    in_window = f"""i >= array_position(distances, array_min(distances)) - 1
                    AND distances[i] <= array_min(distances) + {_window_width(percent)}D"""
    assignments = pivot_distances.selectExpr(
        "region",
        "node",
        "size",
        f"posexplode(filter(sequence(0, size(distances) - 1), i -> {in_window})) AS (copy, pivot)",
    )
    splittable = materialize(
        assignments.groupBy("region", "pivot")
        .agg(
            F.expr("sum(size) AS load"), F.expr("sum(if(copy = 0, size, 0)) AS at_home")
        )
        .groupBy("region")
        .agg(F.expr("sum(pow(load, 2)) < 0.8 * pow(sum(at_home), 2) AS fewer_pairs"))
        .filter("fewer_pairs")
        .select("region"),
        "shrinking-regions",
    )
    subregions = lookup_join(assignments, splittable, ["region"], "semi").selectExpr(
        "xxhash64(region, pivot) AS region", "node", "size"
    )
    return materialize(subregions, "regions"), lookup_join(
        pivot_distances, splittable, ["region"], "anti"
    )


def _tile_regions(pivot_distances: DataFrame, region_elements: int) -> DataFrame:
    """Split regions into blocks and create a region per block pair that may contain a new edge.

    A region's core is the largest cluster connected through its pivots. Core blocks need not be
    compared with each other, so a region of closely matching duplicates produces no tiles.
    """
    expanded = "array_sort(array_distinct(flatten(filter(ties, tie -> arrays_overlap(tie, core)))))"
    cores = (
        pivot_distances.filter("size(linked) > 0")
        .groupBy("region", "linked")
        .agg(F.expr("sum(size) AS load"))
        .groupBy("region")
        .agg(
            F.expr("collect_list(linked) AS ties"),
            F.expr("max_by(linked, load) AS heaviest"),
        )
        .selectExpr(
            "region",
            f"aggregate(sequence(1, {_PIVOTS}), heaviest, (core, n) -> {expanded}) AS core",
        )
    )
    members = lookup_join(
        pivot_distances, materialize(cores, "cores"), ["region"], "left"
    ).selectExpr(
        "region",
        "node",
        "size",
        "coalesce(arrays_overlap(linked, core), false) AS in_core",
    )
    block_size = max(1, region_elements // 2)
    block_counts = members.groupBy("region").agg(
        F.expr(
            f"ceil(sum(if(in_core, 0, least(size, {block_size}))) / {block_size}) AS outer_blocks"
        ),
        F.expr(
            f"ceil(sum(if(in_core, least(size, {block_size}), 0)) / {block_size}) AS core_blocks"
        ),
    )
    block_id = "if(in_core, outer_blocks, 0) + pmod(hash(node), if(in_core, core_blocks, outer_blocks))"
    paired_blocks = "sequence(0, outer_blocks + if(in_core, 0, core_blocks) - 1)"
    return (
        lookup_join(members, block_counts.filter("outer_blocks > 0"), ["region"])
        .selectExpr(
            "region", "node", f"{block_id} AS own", f"explode({paired_blocks}) AS other"
        )
        .selectExpr(
            "xxhash64(region, least(own, other), greatest(own, other)) AS region",
            "node",
        )
    )
