"""Connected components of a graph whose nodes are 64-bit ids."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.joins import lookup_join
from staylens.plans.staging import LoopState, stage

# Pickle the mapInArrow functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_SINGLE_TASK_EDGES = 250_000


def connected_components(
    edges: DataFrame, max_single_task_edges: int = MAX_SINGLE_TASK_EDGES
) -> DataFrame:
    """Label each ``node`` with its ``component``, the lowest node id in that component.

    ``edges`` has two columns. Each iteration merges every node into its neighbour with the lowest
    hash (randomised contraction; Bögeholz, Brand and Todor, 2020). This shrinks any graph by a
    constant fraction, so long chains take O(log n) iterations and hubs collapse immediately. Once
    at most ``max_single_task_edges`` edges remain, a single task labels the remaining graph.
    """
    loop_state = LoopState(edges.sparkSession)
    edges = loop_state.stage(_to_undirected(edges.toDF("a", "b")))
    merge_history = []
    while True:
        merge_history.append(
            stage(_select_merge_targets(edges, seed=len(merge_history)), "merges")
        )
        edges = loop_state.stage(_contract_edges(edges, merge_history[-1]))
        if edges.count() <= max_single_task_edges:
            break

    roots = edges.coalesce(1).mapInArrow(
        _label_local_components, "node bigint, root bigint"
    )
    for merge_targets in reversed(merge_history):
        with_root = lookup_join(
            merge_targets, roots.toDF("target", "root"), ["target"], "left"
        )
        roots = stage(
            with_root.selectExpr("node", "coalesce(root, target) AS root"), "roots"
        )
    component_ids = roots.groupBy("root").agg(F.expr("min(node) AS component"))
    return lookup_join(roots, component_ids, ["root"]).select("node", "component")


def connected_components_with_local_merge(edges: DataFrame) -> DataFrame:
    """Return the same result as ``connected_components``, merging within partitions first.

    Each task labels bounded chunks of its own rows, leaving only the edges between chunks to be
    contracted. This is much cheaper when connected edges are mostly in adjacent rows.
    """
    labels = edges.toDF("a", "b").mapInArrow(
        _label_edge_chunks, "node bigint, root bigint"
    )
    nodes = stage(
        labels.groupBy("node").agg(F.expr("collect_set(root) AS roots")), "run-roots"
    )
    boundary_roots = nodes.filter("size(roots) > 1").selectExpr(
        "array_min(roots) AS root", "roots"
    )
    components = connected_components(
        boundary_roots.selectExpr("root", "explode(roots)")
    )
    node_roots = nodes.selectExpr("node", "array_min(roots) AS root")
    return lookup_join(
        node_roots, components.toDF("root", "component"), ["root"], "left"
    ).selectExpr("node", "coalesce(component, root) AS component")


def _to_undirected(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = f"if(xxhash64({seed}, a) <= xxhash64({seed}, b), a, b)"
    return (
        edges.selectExpr(
            "explode(array(a, b)) AS node", f"{min_hash_endpoint} AS target"
        )
        .groupBy("node")
        .agg(F.expr(f"min_by(target, xxhash64({seed}, target)) AS target"))
    )


def _contract_edges(edges: DataFrame, merge_targets: DataFrame) -> DataFrame:
    with_new_a = lookup_join(edges, merge_targets.toDF("a", "new_a"), ["a"])
    remapped = lookup_join(with_new_a, merge_targets.toDF("b", "new_b"), ["b"])
    return _to_undirected(
        remapped.filter("new_a <> new_b").selectExpr("new_a AS a", "new_b AS b")
    )


def _label_edge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk, edge_count = [], 0
    for batch in batches:
        chunk.append(batch)
        edge_count += batch.num_rows
        if edge_count >= MAX_SINGLE_TASK_EDGES:
            yield from _label_local_components(chunk)
            chunk, edge_count = [], 0
    yield from _label_local_components(chunk)


def _label_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoint_indices = np.unique(
        np.hstack(edge_arrays).ravel(), return_inverse=True
    )
    a, b = endpoint_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "root": nodes[root]})
