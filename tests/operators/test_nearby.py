"""Compare distance joins and clustering with brute force near a pole and the antimeridian."""

import random
from unittest import mock

import pytest

from staylens.operators import joins, nearby
from staylens.operators.clusters import density_clusters, single_linkage_clusters
from staylens.operators.joins import TASK_COLUMN
from staylens.operators.nearby import nearest_neighbours, join_within_distance
from staylens.plans.staging import stage
from tests.comparing import assert_same_rows
from tests.operators.graphs import reference_components
from tests.tables import haversine_km, random_position


def make_positions(count: int, spread: float = 0.004) -> dict[int, tuple[float, float]]:
    rng = random.Random(count)
    positions = [random_position(rng, spread) for _ in range(count)]
    positions = [position for position in positions if position[0] < 90]
    return dict(enumerate([*positions, *[positions[0]] * 12, (-55.0, -70.0)]))


def make_points(spark, positions):
    rows = [
        (point_id, *map(float, position)) for point_id, position in positions.items()
    ]
    points = spark.createDataFrame(rows, "id bigint, latitude double, longitude double")
    return stage(points, "test")


def near_pairs(positions, km) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in positions
        for b in positions
        if haversine_km(positions[a], positions[b]) <= (km(a) if callable(km) else km)
    ]


@pytest.mark.parametrize("km", [0, 0.4, 30000])
def test_distance_join_with_fixed_radius(spark, km):
    positions = make_positions(100)
    points = make_points(spark, positions)
    pairs = join_within_distance(points, points, km).select("id", "other_id")
    assert_same_rows(pairs, near_pairs(positions, km))


@pytest.mark.parametrize("km", [0, 0.2, 30000])
def test_tiled_join_colocates_pairs_by_origin(spark, as_if_large, km):
    positions = make_positions(200)
    points = make_points(spark, positions)
    pairs = (
        join_within_distance(points, points, km, tiled=True)
        .select("id", "other_id", TASK_COLUMN)
        .collect()
    )
    assert_same_rows([pair[:2] for pair in pairs], near_pairs(positions, km))
    assert len({(pair.id, pair[TASK_COLUMN]) for pair in pairs}) == len(positions)


@pytest.mark.parametrize("tiled", [False, True])
def test_distance_join_with_per_origin_radius(spark, either_size, tiled):
    positions = make_positions(100)
    points = make_points(spark, positions)
    origins = points.selectExpr("*", "pow(id % 7, 6) / 4 AS km")
    pairs = join_within_distance(origins, points, "km", tiled=tiled).select(
        "id", "other_id"
    )
    assert_same_rows(
        pairs, near_pairs(positions, lambda point_id: (point_id % 7) ** 6 / 4)
    )


def test_broadcast_origins_match_targets_across_tiles(spark, as_if_large):
    positions = make_positions(200)
    points = make_points(spark, positions)
    origins = points.selectExpr("*", "(id % 5) / 8 AS km")
    with mock.patch.multiple(
        joins, is_small=lambda df, _: "km" in df.columns, _LOPSIDED=0
    ):
        pairs = join_within_distance(origins, points, "km", tiled=True)
    assert TASK_COLUMN not in pairs.columns
    assert_same_rows(
        pairs.select("id", "other_id"),
        near_pairs(positions, lambda point_id: point_id % 5 / 8),
    )


def test_rare_radii_do_not_replicate_all_targets(spark, as_if_large):
    positions = {n: (n // 20 * 0.01, n % 20 * 0.01) for n in range(400)}
    radii = {0: 0.001, 50: 0.02, 100: 0.1, 399: 6.0}
    points = make_points(spark, positions)
    when_clauses = " ".join(
        f"WHEN {point_id} THEN {km}D" for point_id, km in radii.items()
    )
    origins = points.selectExpr("*", f"CASE id {when_clauses} ELSE 1.5D END AS km")
    with (
        mock.patch.object(nearby, "broadcast_limit", return_value=1000),
        mock.patch.object(nearby, "pair_join", wraps=nearby.pair_join) as pair_join_spy,
    ):
        pairs = join_within_distance(origins, points, "km").select("id", "other_id")
    assert_same_rows(
        pairs, near_pairs(positions, lambda point_id: radii.get(point_id, 1.5))
    )
    # Of the five grid cell sizes, the two largest cover all points; the rest cover one point each.
    assert pair_join_spy.call_args.args[1].count() == 2 * len(positions) + 3


def test_nearest_neighbours_has_no_distance_limit(spark):
    positions = make_positions(150)
    expected = []
    for point_id, position in positions.items():
        candidates = sorted(
            (haversine_km(position, p), other_id)
            for other_id, p in positions.items()
            if other_id != point_id
        )
        expected += [
            (point_id, other_id, rank)
            for rank, (_, other_id) in enumerate(candidates[:4], 1)
        ]
    actual = nearest_neighbours(make_points(spark, positions), 4)
    assert_same_rows(actual.select("id", "other_id", "rank"), expected)


def test_single_linkage_finds_edges_missed_by_sampling(spark):
    positions = make_positions(400)
    clusters = single_linkage_clusters(make_points(spark, positions), 0.15, scouts=0)
    expected = reference_components(near_pairs(positions, 0.15))
    assert_same_rows(clusters.select("id", "group_id"), expected.items())


def test_density_clusters(spark):
    positions = make_positions(500, spread=0.003)
    neighbours = {point_id: [] for point_id in positions}
    for a, b in near_pairs(positions, 0.12):
        neighbours[a].append(b)
    core_ids = {point_id for point_id in positions if len(neighbours[point_id]) >= 6}
    labels = reference_components(
        [(a, b) for a in core_ids for b in neighbours[a] if b in core_ids]
    )
    expected = [
        (
            point_id,
            point_id in core_ids,
            min(
                (labels[b] for b in neighbours[point_id] if b in core_ids), default=None
            ),
        )
        for point_id in positions
    ]
    assert_same_rows(density_clusters(make_points(spark, positions), 0.12, 6), expected)


@pytest.mark.parametrize("km", [0.4, "km"])
def test_large_join_shuffles_each_side_once(spark, as_if_large, km):
    points = make_points(spark, make_positions(100))
    pairs = join_within_distance(points.selectExpr("*", "double(id) AS km"), points, km)
    assert pairs._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 2
