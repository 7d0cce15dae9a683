"""Approximate nearest neighbours by inner product, using cross-polytope LSH and exact reranking.

Each vector hashes to one cell per table, and a query probes several cells per table. The probe
count is calibrated by running a brute-force search on a sample of the queries. The smallest count
that reaches the target recall on the sample is used for all queries.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.errors import InvalidArgumentError
from staylens.llm.arrays import concat_ranges
from staylens.llm.cross_polytope import CrossPolytopeHash
from staylens.llm.running import map_batches, materialize, settled
from staylens.operators.joins import lookup_join

log = logging.getLogger(__name__)

TABLES = 8
ROWS_PER_BLOCK = 1024
TARGET_RECALL = 0.96
SAMPLE_QUERIES = 200
_PAIR_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class VectorIndex:
    """LSH index. ``entries`` holds every valid ``vec_id`` and ``embedding`` with its ``cells``."""

    entries: DataFrame
    hashing: CrossPolytopeHash
    n_vectors: int
    dimensions: int
    rows_per_block: int


def build_index(
    vectors: DataFrame,
    tables: int = TABLES,
    rows_per_block: int = ROWS_PER_BLOCK,
    seed: int = 0,
) -> VectorIndex:
    """Hash ``vectors`` (``vec_id``, ``embedding``) into buckets of about ``rows_per_block`` rows.

    A row is skipped if its id is null, or its vector is null, empty, all zeros, or contains a null
    or non-finite value. Shorter vectors are zero-padded. Other columns are ignored.
    """
    valid_df = _filter_valid_vectors(vectors)
    count, dimensions = valid_df.selectExpr(
        "count(*)", "coalesce(max(size(embedding)), 1)"
    ).first()
    hasher = CrossPolytopeHash.drawn(dimensions, tables, count // rows_per_block, seed)
    entries = materialize(
        _with_hash_cells(valid_df.distinct(), hasher, dimensions, probes=1),
        "vector-index",
    )
    return VectorIndex(entries, hasher, count, dimensions, rows_per_block)


@settled
def search(
    queries: DataFrame,
    index: VectorIndex,
    k: int,
    recall: float = TARGET_RECALL,
    sample_queries: int = SAMPLE_QUERIES,
) -> DataFrame:
    """Return the approximate top ``k`` per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` has the same schema and validation rules as the indexed table. The score is the
    exact inner product in double precision, with ties broken by the smaller id. Rows with the
    query's own id are excluded, and rows with the same id and score are deduplicated. Queries with
    the same id share one result list. A query with too few candidates falls back to a full scan.
    Empty input returns no rows.
    """
    if k < 1 or not 0 < recall <= 1:
        raise InvalidArgumentError(
            "k must be positive, and the recall above 0 and at most 1"
        )
    queries = _filter_valid_vectors(queries).distinct()
    probes, sample_recall = calibrate(queries, index, k, recall, sample_queries)
    log.info(
        "%d probes per table give a recall of %.3f on the sample", probes, sample_recall
    )
    hashed_queries = materialize(
        _with_hash_cells(queries, index.hashing, index.dimensions, probes), "probes"
    )
    neighbours = materialize(
        _select_nearest(_score_candidates(index, hashed_queries, k), k), "neighbours"
    )

    complete_ids = neighbours.filter(F.col("rank") == k).selectExpr(
        "query_id AS vec_id"
    )
    fallback_queries = materialize(
        hashed_queries.drop("cells").join(complete_ids, "vec_id", "anti"),
        "starved-queries",
    )
    if fallback_queries.isEmpty():
        return neighbours
    tables = index.hashing.tables
    first_table_cells = (
        f"sequence(0L, {index.hashing.buckets * tables - 1}L, {tables}L) AS cells"
    )
    exact_neighbours = _select_nearest(
        _score_candidates(
            index, fallback_queries.selectExpr("*", first_table_cells), k
        ),
        k,
    )
    return neighbours.join(complete_ids.toDF("query_id"), "query_id", "semi").union(
        exact_neighbours
    )


def calibrate(
    queries: DataFrame, index: VectorIndex, k: int, recall: float, sample_queries: int
) -> tuple[int, float]:
    """Return the number of probes per table needed to reach ``recall``, and the measured recall.

    At most ``sample_queries`` queries, sampled by hash, are compared with every indexed row.
    """
    sample = (
        _filter_valid_vectors(queries)
        .orderBy(F.xxhash64("vec_id"))
        .limit(sample_queries)
        .toArrow()
    )
    if not len(sample):
        return 1, 1.0
    ids = sample["vec_id"].to_numpy()
    matrix = _to_matrix(sample["embedding"], index.dimensions)
    schema = f"{_PAIR_SCHEMA}, cells array<bigint>"
    scored_pairs = map_batches(
        index.entries, _compare_all, schema, ids=ids, matrix=matrix, k=k
    )
    ground_truth = _select_nearest(scored_pairs, k).collect()
    if not ground_truth:
        return 1, 1.0

    position_by_id = {
        query_id: position for position, query_id in enumerate(ids.tolist())
    }
    probes = 1
    while True:
        probes = min(8 * probes, index.hashing.buckets)
        probed_cells = index.hashing.cells(matrix, probes)
        hits = (
            (probed_cells[position_by_id[row.query_id]].T == row.cells).any(1)
            for row in ground_truth
        )
        probes_needed = np.array(
            [hit.argmax() + 1 if hit.any() else probes + 1 for hit in hits]
        )
        min_probes = int(np.quantile(probes_needed, recall, method="inverted_cdf"))
        if min_probes <= probes:
            return min_probes, float((probes_needed <= min_probes).mean())


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    dtype = "float" if dict(vectors.dtypes)["embedding"] == "array<float>" else "double"
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{dtype}>")
    )
    return typed.filter("""vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)
           AND forall(embedding, x -> coalesce(abs(x) < double('inf'), false))""")


def _to_matrix(column: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to rows of a float64 matrix, zero-padded or truncated to ``dimensions``."""
    lengths = pc.list_value_length(column).to_numpy()
    matrix = np.zeros((len(lengths), max(dimensions, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(column)
    return matrix[:, :dimensions]


def _with_hash_cells(
    vectors: DataFrame, hasher: CrossPolytopeHash, dimensions: int, probes: int
) -> DataFrame:
    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        step = max(1, (1 << 20) // (probes * hasher.tables))
        for batch in batches:
            for rows in (
                batch[start : start + step] for start in range(0, len(batch), step)
            ):
                cells = hasher.cells(_to_matrix(rows["embedding"], dimensions), probes)
                yield {
                    "vec_id": rows["vec_id"],
                    "embedding": rows["embedding"],
                    "cells": list(cells.reshape(len(rows), -1)),
                }

    return map_batches(
        vectors, hash_vectors, f"{vectors.schema.toDDL()}, cells array<bigint>"
    )


def _score_candidates(
    index: VectorIndex, hashed_queries: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` per query and block. Skewed cells are split into a grid of blocks."""
    index_df, query_df = (
        side.selectExpr("explode(cells) AS cell", "vec_id", "embedding")
        for side in (index.entries, hashed_queries)
    )
    sides = index_df.selectExpr("cell", "true AS is_stored").union(
        query_df.selectExpr("cell", "false")
    )
    skewed_cells = materialize(
        sides.groupBy("cell")
        .agg(
            F.expr(f"ceil(count_if(is_stored) / {index.rows_per_block}) AS rows"),
            F.expr(
                f"ceil(count_if(NOT is_stored) / {index.rows_per_block}) AS columns"
            ),
        )
        .filter("rows > 1 OR columns > 1"),
        "crowded-cells",
    )

    def group_by_block(side: DataFrame, salt_axis: str, replica_axis: str):
        return (
            lookup_join(side, skewed_cells, ["cell"], "left")
            .selectExpr(
                *side.columns,
                f"pmod(xxhash64(vec_id, embedding), greatest({salt_axis}s, 1)) AS {salt_axis}",
                f"explode(sequence(0L, greatest({replica_axis}s, 1) - 1)) AS {replica_axis}",
            )
            .groupBy("cell", "row", "column")
        )

    dimensions = index.dimensions

    def rerank(index_block: pa.Table, query_block: pa.Table) -> pa.Table:
        query_ids = query_block["vec_id"].to_numpy()
        ids = index_block["vec_id"].to_numpy()
        queries, vectors = (
            _to_matrix(side["embedding"], dimensions)
            for side in (query_block, index_block)
        )
        rows, columns, scores = _find_top_k_pairs(query_ids, queries, ids, vectors, k)
        return pa.table(
            {"query_id": query_ids[rows], "vec_id": ids[columns], "score": scores}
        )

    blocks = group_by_block(index_df, "row", "column").cogroup(
        group_by_block(query_df, "column", "row")
    )
    return blocks.applyInArrow(rerank, _PAIR_SCHEMA)


def _compare_all(
    batches: Iterator[pa.RecordBatch], ids: np.ndarray, matrix: np.ndarray, k: int
) -> Iterator[dict]:
    for batch in batches:
        vectors = _to_matrix(batch["embedding"], matrix.shape[1])
        rows, columns, scores = _find_top_k_pairs(
            ids, matrix, batch["vec_id"].to_numpy(), vectors, k
        )
        yield {
            "query_id": ids[rows],
            "vec_id": batch["vec_id"].take(columns),
            "score": scores,
            "cells": batch["cells"].take(columns),
        }


def _find_top_k_pairs(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, vector indices and scores of each query's top ``k`` matches.

    Rounding in a matrix product varies by position, which would break ties arbitrarily. The product
    is only used to select candidates, whose scores are then summed in a fixed order.
    """
    is_candidate = query_ids[:, None] != ids
    if len(ids) > k:
        approx_scores = np.where(is_candidate, queries @ vectors.T, -np.inf)
        tolerance = 1e-12 * np.abs(queries).sum(1) * np.abs(vectors).max()
        is_candidate &= (
            approx_scores
            >= (np.partition(approx_scores, -k, axis=1)[:, -k] - tolerance)[:, None]
        )
    rows, columns = np.nonzero(is_candidate)
    scores = np.zeros(len(rows))
    for query_values, vector_values in zip(queries.T.copy(), vectors.T.copy()):
        scores += query_values[rows] * vector_values[columns]
    order = np.lexsort((ids[columns], -scores, rows))[
        concat_ranges(0, is_candidate.sum(1)) < k
    ]
    return rows[order], columns[order], scores[order]


def _select_nearest(pairs: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` distinct pairs per query.

    A pair found in several hash tables gets one dense rank. Each task prunes before the shuffle.
    """
    rank = (
        "dense_rank() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return (
        pairs.selectExpr("query_id", rank, *pairs.columns[1:])
        .filter(f"rank <= {k}")
        .distinct()
    )
