"""Exact distance-based clustering that runs in near-linear time even in dense areas.

Both algorithms use grid cubes small enough that any two points in a cube are within the distance
threshold. A cube is therefore connected, and dense if it has enough points, without any pairwise
comparisons. Input points must have ``id``, ``latitude`` and ``longitude`` columns.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.errors import InvalidArgumentError
from staylens.functions import sphere
from staylens.operators.components import connected_components
from staylens.operators.joins import lookup_join, pair_join, prefix_columns
from staylens.operators.nearby import join_within_distance
from staylens.plans.staging import stage, stage_if_large

REPRESENTATIVES_PER_CUBE = 16

_POSITION_COLUMNS = ["latitude", "longitude"]


def density_clusters(points: DataFrame, radius_km: float, min_points: int) -> DataFrame:
    """Run DBSCAN and return ``id``, ``is_core`` and ``cluster`` for every point.

    A core point has at least ``min_points`` points within ``radius_km``, including itself. Each
    cluster is labelled with its lowest core point id. A border point gets the lowest cluster
    label within the radius, and a noise point gets null.
    """
    points = stage(
        points.select(
            "id", *_POSITION_COLUMNS, _cube_within_distance(radius_km).alias("cube")
        ),
        "points",
    )
    dense_cubes = (
        points.groupBy("cube").count().filter(f"count >= {min_points}").select("cube")
    )
    sparse_cube_points = lookup_join(points, dense_cubes, ["cube"], "left_anti").drop(
        "cube"
    )
    non_core_points = stage(
        join_within_distance(
            sparse_cube_points, points.select(_POSITION_COLUMNS), radius_km
        )
        .groupBy("id", *_POSITION_COLUMNS)
        .count()
        .filter(f"count < {min_points}")
        .drop("count"),
        "outlying",
    )
    core_points = single_linkage_clusters(
        points.join(non_core_points, "id", "left_anti").drop("cube"), radius_km
    )
    core_points = stage(core_points, "core")
    border_points = (
        join_within_distance(non_core_points, core_points.drop("id"), radius_km)
        .groupBy("id")
        .agg(F.expr("min(other_group_id) AS cluster"))
    )
    return core_points.selectExpr("id", "true AS is_core", "group_id AS cluster").union(
        non_core_points.join(border_points, "id", "left").selectExpr(
            "id", "false", "cluster"
        )
    )


def single_linkage_clusters(
    points: DataFrame,
    radius_km: float,
    same: Sequence[str] = (),
    alike: str = "true",
    scouts: int = REPRESENTATIVES_PER_CUBE,
    meet_on: str | None = None,
) -> DataFrame:
    """Run single-linkage clustering and add ``group_id``, the lowest id in each cluster.

    Two points are linked if they are within ``radius_km``, match on the ``same`` columns and
    satisfy ``alike``, a symmetric, reflexive SQL predicate on the attribute columns (``x`` and
    ``other_x``). ``meet_on`` names an array column of blocking keys: only points that share a key
    are compared, so any two points satisfying ``alike`` must share one.

    Points in the same cube with equal attributes form a clique. Sampling about ``scouts``
    representatives per clique finds nearly all edges between cliques. The remaining points are
    then compared only with cliques that are within range and still in a different cluster.
    """
    attribute_cols = [
        name for name in points.columns if name not in ("id", *_POSITION_COLUMNS)
    ]
    with_cube = stage_if_large(
        points.withColumn("cube", _cube_within_distance(radius_km)), "points"
    )
    cliques = with_cube.groupBy("cube", *attribute_cols).agg(
        F.expr("min(id) AS clique"), F.expr("count(*) AS size")
    )
    is_representative = (
        f"id = clique OR pmod(xxhash64(id), size) < {scouts} AS is_scout"
    )
    members = stage(
        lookup_join(with_cube, cliques, ["cube", *attribute_cols]).selectExpr(
            *points.columns, "clique", is_representative
        ),
        "cliques",
    )

    representatives = members.filter("is_scout")
    edges = _find_nearby_pairs(
        representatives, representatives, radius_km, same, meet_on
    ).filter(f"clique < other_clique AND ({alike})")
    clustered = _merge_groups(
        members.withColumn("group_id", F.expr("clique")),
        edges.select("clique", "other_clique"),
    )
    if not members.filter("NOT is_scout").isEmpty():
        clustered = stage(clustered, "groups")
        missed_edges = stage(
            _find_missed_links(
                clustered, attribute_cols, radius_km, same, alike, meet_on
            ),
            "missed-links",
        )
        if not missed_edges.isEmpty():
            clustered = _merge_groups(clustered, missed_edges)
    return clustered.select(*points.columns, "group_id")


def _cube_within_distance(radius_km: float) -> Column:
    """Return each point's grid cube, sized so its diagonal is within ``radius_km`` even as an arc."""
    if not 0 < radius_km <= 500:
        raise InvalidArgumentError(
            f"the distance must be above 0 and at most 500 km, not {radius_km}"
        )
    return sphere.cube(0.999 * radius_km / math.sqrt(3))


def _merge_groups(members: DataFrame, edges: DataFrame) -> DataFrame:
    components = connected_components(edges).toDF("group_id", "merged_id")
    return (
        lookup_join(members, components, ["group_id"], "left")
        .withColumn("group_id", F.expr("coalesce(merged_id, group_id)"))
        .drop("merged_id")
    )


def _find_nearby_pairs(
    origins: DataFrame,
    targets: DataFrame,
    radius_km: float,
    same: Sequence[str],
    meet_on: str | None,
) -> DataFrame:
    if meet_on is None:
        return join_within_distance(origins, targets, radius_km, same)
    origins, targets = (
        df.withColumn(meet_on, F.explode(meet_on)) for df in (origins, targets)
    )
    return join_within_distance(
        stage(origins, "keyed"), stage(targets, "keyed"), radius_km, [*same, meet_on]
    )


def _find_missed_links(
    members: DataFrame,
    attribute_cols: list[str],
    radius_km: float,
    same: Sequence[str],
    alike: str,
    meet_on: str | None,
) -> DataFrame:
    """Return the pairs of clusters that are linked only through non-representative points."""
    members = members.withColumns(sphere.cartesian_km("at_"))
    bounding_boxes = members.groupBy("clique", "group_id", *attribute_cols).agg(
        *(F.expr(f"min_by({name}, id) AS {name}") for name in _POSITION_COLUMNS),
        *sphere.bounding_box("at_"),
    )
    box_distance = sphere.distance_to_box_sql("at_", "other_")
    candidates = (
        _find_nearby_pairs(
            members.filter("NOT is_scout"), bounding_boxes, 2 * radius_km, same, meet_on
        )
        .filter(
            f"group_id <> other_group_id AND {box_distance} <= {radius_km} AND ({alike})"
        )
        .select("group_id", *_POSITION_COLUMNS, "other_clique")
        .distinct()
    )
    other_members = prefix_columns(
        members.select("clique", "group_id", *_POSITION_COLUMNS).distinct()
    )
    return (
        pair_join(
            stage_if_large(candidates, "in-reach"), other_members, ["other_clique"]
        )
        .filter(sphere.distance_km() <= radius_km)
        .select("group_id", "other_group_id")
        .distinct()
    )
