from collections import defaultdict

import numpy as np
import pytest

from staylens.llm.cross_polytope import CrossPolytopeHash
from staylens.llm.jobs import nearest_embeddings
from staylens.llm.neighbours import build_index, search
from tests.llm.corpora import table

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def collect_neighbours(result_df) -> dict[int, list[tuple[int, float]]]:
    neighbours = defaultdict(list)
    for row in result_df.orderBy("query_id", "rank").collect():
        neighbours[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(neighbours[row.query_id])
    return neighbours


def test_rotation_preserves_angles_and_bucket_is_nearest_signed_axis():
    vectors = np.random.default_rng(0).normal(size=(50, 12))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    lsh = CrossPolytopeHash.drawn(dimensions=12, tables=1, buckets=1, seed=0)
    rotated = lsh.rotated(vectors)[0, :, 0]
    assert rotated @ rotated.T == pytest.approx(unit_vectors @ unit_vectors.T, abs=1e-5)
    assert (
        lsh.cells(vectors, 1).ravel() == np.hstack([rotated, -rotated]).argmax(1)
    ).all()


def test_multi_probe_starts_at_primary_bucket_and_covers_all_buckets():
    vectors = np.random.default_rng(1).normal(size=(20, 4))
    lsh = CrossPolytopeHash.drawn(dimensions=4, tables=3, buckets=200, seed=0)
    probed_buckets = lsh.cells(vectors, lsh.buckets)
    assert lsh.axes == (4, 4, 2)
    assert (probed_buckets[..., :1] == lsh.cells(vectors, 1)).all()
    assert (np.sort(probed_buckets.reshape(20, -1)) == np.arange(3 * 256)).all()


def test_recall_against_brute_force_with_varying_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(3000, 24)) * rng.uniform(0.5, 1.5, (3000, 1))
    matrix[::3] = matrix[0]
    matrix = matrix.astype(np.float32).astype(float)
    vectors_df = table(spark, list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    index = build_index(vectors_df, tables=4, rows_per_block=40)
    neighbours = collect_neighbours(
        search(vectors_df.filter("vec_id % 20 = 0"), index, 10, sample_queries=50)
    )

    hits = 0
    for query_id in range(0, 3000, 20):
        scores = (matrix * matrix[query_id]).sum(1)
        expected_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:10]
        actual_ids, actual_scores = map(list, zip(*neighbours[query_id]))
        assert len(set(actual_ids)) == 10 and query_id not in actual_ids
        assert actual_scores == pytest.approx(scores[actual_ids], rel=1e-12)
        assert neighbours[query_id] == sorted(
            neighbours[query_id], key=lambda pair: (-pair[1], pair[0])
        )
        hits += len(set(actual_ids) & set(expected_ids))
    assert hits >= 0.9 * 1500


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (2, [2.0, 5.0]),
        (1, [2.0]),
        (3, [-1.0, 0.0]),
    ]
    rows += [(None, [9.0, 9.0]), (4, None), (5, []), (6, [0.0, 0.0]), (7, [1.0, None])]
    rows += [(8, [float("nan"), 1.0]), (9, [float("-inf"), 1.0])]
    vectors_df = table(spark, rows, VECTORS_SCHEMA)
    queries_df = vectors_df.filter("vec_id IS NULL OR vec_id NOT IN (1, 2, 3)")
    neighbours = collect_neighbours(
        search(queries_df, build_index(vectors_df), 20, recall=0.1)
    )
    assert neighbours == {0: [(1, 2.0), (2, 2.0), (3, -1.0)]}


def test_empty_input_returns_no_rows(spark, tmp_path):
    table(spark, [], VECTORS_SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    result_df = nearest_embeddings(spark, str(tmp_path))
    assert result_df.columns == ["query_id", "rank", "vec_id", "score"]
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert result_df.count() == 0
