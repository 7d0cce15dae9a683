"""PageRank with a fixed number of iterations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from staylens.operators.ordering import number_rows
from staylens.plans.sizing import task_count_for_rows
from staylens.plans.staging import LoopState

_NODES_PER_BLOCK = 1024
_BLOCK_SQL = f"place DIV {_NODES_PER_BLOCK} AS block"


def pagerank(
    graph: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    near: Sequence[str] = (),
) -> DataFrame:
    """Return ``id`` and ``score`` for each node of a materialized adjacency list.

    ``graph`` has one row per node: ``id`` and its outgoing ``links``.

    Each iteration is one join and one sum by target. The sum is partially aggregated map-side, so
    nodes with a high in-degree do not cause skew. Each result is staged, so a lost executor costs
    at most one iteration. Score not propagated along links, including that of dangling nodes, is
    redistributed evenly; that amount comes from a metric observed while the iteration is written.

    The graph is partitioned into blocks once and cached, so that only scores are shuffled. ``near``
    lists sort columns that tend to place linked nodes close together. Most links then stay within
    their block, and an iteration shuffles about one partial sum per node rather than one per link.
    """
    num_nodes, num_linked = graph.selectExpr(
        "greatest(count(*), 1)", "count_if(size(links) > 0)"
    ).first()
    if not num_linked or not iterations:
        return graph.select("id", F.lit(1 / num_nodes).alias("score"))
    node_index = number_rows(graph.select(*near, "id"), [*near, "id"], "place").select(
        "id", "place"
    )
    num_partitions = min(
        task_count_for_rows(graph.sparkSession, num_nodes),
        1 + num_nodes // _NODES_PER_BLOCK,
    )
    blocks = (
        node_index.join(graph.hint("merge"), "id")
        .selectExpr(
            _BLOCK_SQL, "struct(place, id, coalesce(links, array()) AS links) AS node"
        )
        .repartition(num_partitions, "block")
        .groupBy("block")
        .agg(F.expr("sort_array(collect_list(node)) AS nodes"))
        .sortWithinPartitions("block")
        .persist()
    )
    loop_state = LoopState(graph.sparkSession)
    contributions = node_index
    score_sql = f"{1 / num_nodes!r}D AS score"
    for _ in range(iterations):
        link_metrics = Observation()
        contributions = loop_state.stage(
            contributions.selectExpr("place", _BLOCK_SQL, score_sql)
            .join(blocks.hint("merge"), "block")
            .selectExpr("score", f"nodes[int(place % {_NODES_PER_BLOCK})] AS node")
            .selectExpr(
                "node.*", f"try_divide({damping}D * score, size(node.links)) AS share"
            )
            # Each node also emits a row to itself, which preserves its index without another join.
            .selectExpr(
                "place",
                "share",
                "posexplode(array_prepend(links, id)) AS (link, target)",
            )
            .groupBy("target")
            .agg(
                F.expr("max(if(link = 0, place, NULL)) AS place"),
                F.expr("sum(if(link = 0, 0, share)) AS received"),
            )
            .drop("target")
            .observe(link_metrics, F.expr("sum(received) AS total"))
        )
        score_sql = (
            f"{(1 - link_metrics.get['total']) / num_nodes!r}D + received AS score"
        )
    blocks.unpersist()
    return node_index.join(contributions, "place").selectExpr("id", score_sql)
