"""Overlay polygons into a non-overlapping coverage where each point has at most one owner.

The overlay is computed with joins and aggregations over edges: edges are split at intersections,
each segment is labelled with the feature that owns each side, and segments between different owners
become the new borders. Only the last step, tracing a feature's borders into rings, runs in Python.

A point is a struct of ``x`` (longitude) and ``y`` (latitude); an edge is a struct of points ``a``
and ``b``.
"""

import cmath
import json
import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.sphere import KM_PER_DEGREE
from staylens.operators.box_grid import BoxGrid
from staylens.operators.components import connected_components_with_local_merge
from staylens.operators.joins import lookup_join
from staylens.operators.polygons import PolygonIndex
from staylens.operators.ranking import top_rows
from staylens.plans.sizing import repartition_if_small
from staylens.plans.staging import stage

# Pickle this module's UDFs by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# In degrees: points within about a micrometre coincide, and side probes are offset ten times that.
_TOUCH_TOLERANCE = 1e-11
_SIDE_OFFSET = 1e-10
_TILES_PER_DEGREE = 8

# Encode a segment ID (``piece``) and side as a half-edge ID, and decode it again.
_SIDE_ID_SQL = "2 * piece + int(side < 0) AS id"
_PIECE_AND_SIDE_SQL = ("id DIV 2 AS piece", "1 - id % 2 * 2 AS side")


def exclusive_borders(index: PolygonIndex) -> DataFrame:
    """Return each ``edge`` that separates different owners, ``on_left`` and ``on_right``.

    A point is owned by the first feature that contains it. The owner is null if there is none.
    """
    segments = _numbered(_split_edges(index.edges()), "pieces")
    dx, dy = _edge_vector_sql("edge")
    offset = f"side * {_SIDE_OFFSET} / hypot({dx}, {dy})"
    sides = repartition_if_small(segments, "piece").selectExpr(
        "*", "explode(array(1, -1)) AS side"
    )
    probes = sides.selectExpr(
        _SIDE_ID_SQL,
        f"(edge.a.x + edge.b.x) / 2 - {dy} * {offset} AS longitude",
        f"(edge.a.y + edge.b.y) / 2 + {dx} * {offset} AS latitude",
    )
    owners = index.owners(probes).selectExpr(
        *_PIECE_AND_SIDE_SQL, "feature_pos AS owner"
    )
    return (
        segments.hint("merge")
        .join(_sides_to_borders(owners, "piece"), "piece")
        .drop("piece")
    )


def cell_borders(cells: DataFrame, cells_per_degree: int) -> DataFrame:
    """Return the borders between owners on a grid, in the schema of ``exclusive_borders``.

    ``cells`` has one row per cell: ``x`` and ``y``, indexed from the origin, and ``owner``.
    """
    # Key each edge by start corner and orientation; compute coordinates only for actual borders.
    sides_sql = "stack(4, x, y, 0, 1, x + 1, y, 1, 1, x, y + 1, 0, -1, x, y, 1, -1)"
    sides = cells.selectExpr("owner", f"{sides_sql} AS (from_x, from_y, north, side)")
    start = (
        f"struct(from_x / {cells_per_degree} AS x, from_y / {cells_per_degree} AS y)"
    )
    end = f"struct((from_x + 1 - north) / {cells_per_degree} AS x, (from_y + north) / {cells_per_degree} AS y)"
    return _sides_to_borders(sides, "from_x", "from_y", "north").selectExpr(
        f"struct({start} AS a, {end} AS b) AS edge", "on_left", "on_right"
    )


def merge_slivers(borders: DataFrame, width_km: float) -> DataFrame:
    """Merge each face narrower than ``width_km`` into the owner with the longest shared border.

    A face is a part of a feature or a gap between features. Its width is twice its area divided by
    its perimeter. A sliver adjacent only to gaps and other slivers is left unchanged.
    """
    borders = _with_rings(borders)
    dx, dy = _edge_vector_sql("path")
    lon_scale = "cos(radians(path.a.y))"
    half_edges = _to_half_edges(borders).selectExpr(
        "*",
        "if(side = 1, left_ring, right_ring) AS ring",
        "if(side = 1, right_ring, left_ring) AS ring_across",
        f"hypot({dx} * {lon_scale}, {dy}) AS length",
    )
    area = f"sum((path.a.x + path.b.x) / 2 * {dy}) * avg({lon_scale})"
    slivers = stage(
        half_edges.groupBy("ring")
        .agg(F.expr(f"2 * {KM_PER_DEGREE} * {area} / sum(length) AS width"))
        .filter(f"width > 0 AND width < {width_km}")
        .select("ring"),
        "slivers",
    )
    sliver_edges = lookup_join(
        half_edges.filter("across IS NOT NULL"), slivers, ["ring"], "left_semi"
    )
    shared_lengths = (
        lookup_join(
            sliver_edges, slivers.toDF("ring_across"), ["ring_across"], "left_anti"
        )
        .groupBy("ring", F.expr("across AS heir"))
        .agg(F.expr("round(sum(length), 9) AS length"))
    )
    new_owners = top_rows(shared_lengths, ["ring"], "length DESC, heir", 1).select(
        "ring", "heir"
    )
    new_owners = stage(new_owners, "heirs")
    for side in ("left", "right"):
        ring_col, owner_col = f"{side}_ring", f"on_{side}"
        joined = lookup_join(
            borders, new_owners.toDF(ring_col, "heir"), [ring_col], "left"
        )
        borders = joined.withColumn(owner_col, F.coalesce("heir", owner_col)).drop(
            "heir"
        )
    return borders.filter("NOT on_left <=> on_right").select(
        "edge", "on_left", "on_right"
    )


def build_geometries(borders: DataFrame) -> DataFrame:
    """Return each owner's ``feature_pos`` and ``geometry_json``, a GeoJSON MultiPolygon.

    A task loads one feature's borders at a time, so memory use scales with a single output row.
    """
    return (
        _to_half_edges(borders)
        .filter("owner IS NOT NULL")
        .selectExpr(
            "owner", "path.a.x a_x", "path.a.y a_y", "path.b.x b_x", "path.b.y b_y"
        )
        .groupBy("owner")
        .applyInArrow(_trace_feature, "feature_pos bigint, geometry_json string")
    )


def _numbered(edges: DataFrame, label: str) -> DataFrame:
    """Stage the edges with a surrogate key, ``piece``, to shuffle instead of their coordinates."""
    return stage(edges.withColumn("piece", F.monotonically_increasing_id()), label)


def _edge_vector_sql(edge: str) -> tuple[str, str]:
    return f"({edge}.b.x - {edge}.a.x)", f"({edge}.b.y - {edge}.a.y)"


def _signed_distance_sql(point: str, edge: str) -> str:
    """Return SQL for the point's signed distance from the edge's line, positive on the left."""
    dx, dy = _edge_vector_sql(edge)
    cross = f"{dx} * ({point}.y - {edge}.a.y) - {dy} * ({point}.x - {edge}.a.x)"
    return f"(({cross}) / hypot({dx}, {dy}))"


def _projection_fraction_sql(point: str, edge: str) -> str:
    """Return SQL for the point's projection onto the edge, from 0 at its start to 1 at its end."""
    dx, dy = _edge_vector_sql(edge)
    dot = f"{dx} * ({point}.x - {edge}.a.x) + {dy} * ({point}.y - {edge}.a.y)"
    return f"(({dot}) / ({dx} * {dx} + {dy} * {dy}))"


def _split_edges(ring_edges: DataFrame) -> DataFrame:
    """Split edges wherever they cross or touch, and return the distinct segments."""
    edges = stage(
        ring_edges.filter(
            f"hypot(east_lon - west_lon, east_lat - west_lat) > {_TOUCH_TOLERANCE}"
        )
        .select("west_lon", "west_lat", "east_lon", "east_lat")
        .distinct(),
        "edges",
    ).selectExpr(
        "struct(struct(west_lon x, west_lat y) a, struct(east_lon x, east_lat y) b) AS edge",
        f"west_lon - {_TOUCH_TOLERANCE} AS min_lon",
        f"least(west_lat, east_lat) - {_TOUCH_TOLERANCE} AS min_lat",
        "east_lon AS max_lon",
        "greatest(west_lat, east_lat) AS max_lat",
    )
    endpoints = edges.selectExpr("edge", "explode(array(edge.a, edge.b)) AS cut")
    return (
        endpoints.union(_find_interior_intersections(edges))
        .selectExpr("*", f"{_projection_fraction_sql('cut', 'edge')} AS along")
        .selectExpr(
            "cut", "lead(cut) OVER (PARTITION BY edge ORDER BY along, cut) AS next_cut"
        )
        .filter("cut <> next_cut")
        .selectExpr(
            "struct(least(cut, next_cut) AS a, greatest(cut, next_cut) AS b) AS edge"
        )
        .distinct()
    )


def _find_interior_intersections(edges: DataFrame) -> DataFrame:
    """Return each ``edge`` with every interior point (``cut``) where another edge intersects it."""
    # Pair each endpoint of s and t with the other edge, to compute its signed distance from it.
    endpoints = {
        "sa": ("s.a", "t"),
        "sb": ("s.b", "t"),
        "ta": ("t.a", "s"),
        "tb": ("t.b", "s"),
    }
    pairs = (
        BoxGrid(edges, is_stored=True)
        .touching_pairs()
        .filter("edge <> other_edge")
        # Order each pair canonically so that both edges get an identical intersection point.
        .selectExpr("least(edge, other_edge) AS s", "greatest(edge, other_edge) AS t")
        .selectExpr(
            "*",
            *(
                f"{_signed_distance_sql(*args)} AS {name}"
                for name, args in endpoints.items()
            ),
        )
    )
    min_distance = "least(abs(sa), abs(sb), abs(ta), abs(tb))"
    crosses = f"sa * sb < 0 AND ta * tb < 0 AND {min_distance} > {_TOUCH_TOLERANCE}"
    crossing_point = ", ".join(
        f"round(s.a.{axis} + (s.b.{axis} - s.a.{axis}) * sa / (sa - sb), 11) AS {axis}"
        for axis in "xy"
    )
    touch_points = ", ".join(
        f"{edge}, if(abs({name}) <= {_TOUCH_TOLERANCE}, {point}, NULL)"
        for name, (point, edge) in endpoints.items()
    )
    return (
        pairs.selectExpr(
            "*", f"if({crosses}, struct({crossing_point}), NULL) AS crossing"
        )
        .selectExpr(
            f"stack(6, s, crossing, t, crossing, {touch_points}) AS (edge, cut)"
        )
        .filter(
            f"cut <> edge.a AND cut <> edge.b AND {_projection_fraction_sql('cut', 'edge')} BETWEEN 0 AND 1"
        )
    )


def _sides_to_borders(sides: DataFrame, *edge_keys: str) -> DataFrame:
    return (
        sides.groupBy(*edge_keys)
        .agg(
            F.expr("max(if(side = 1, owner, NULL)) AS on_left"),
            F.expr("max(if(side = -1, owner, NULL)) AS on_right"),
        )
        .filter("NOT on_left <=> on_right")
    )


def _to_half_edges(borders: DataFrame) -> DataFrame:
    """Expand each border into two half-edges (``path``), with ``owner`` left, ``across`` right."""
    stack_sql = "stack(2, 1, on_left, on_right, edge, -1, on_right, on_left, struct(edge.b a, edge.a b))"
    return borders.selectExpr("*", f"{stack_sql} AS (side, owner, across, path)")


def _with_rings(borders: DataFrame) -> DataFrame:
    """Add ``left_ring`` and ``right_ring``, the IDs shared by all half-edges around a face.

    A half-edge that connects to no other encloses nothing, so its ring and owner are null.
    """
    borders = _numbered(borders, "borders")
    rings = connected_components_with_local_merge(
        _find_next_half_edges(_to_half_edges(borders))
    ).toDF("id", "ring")
    rings = (
        rings.selectExpr(*_PIECE_AND_SIDE_SQL, "ring")
        .groupBy("piece")
        .agg(
            F.expr("max(if(side = 1, ring, NULL)) AS left_ring"),
            F.expr("max(if(side = -1, ring, NULL)) AS right_ring"),
        )
    )
    owner_exprs = (
        f"if({side}_ring IS NULL, NULL, on_{side}) on_{side}"
        for side in ("left", "right")
    )
    joined = borders.hint("merge").join(rings, "piece")
    return stage(
        joined.selectExpr("edge", "left_ring", "right_ring", *owner_exprs), "patches"
    )


def _find_next_half_edges(half_edges: DataFrame) -> DataFrame:
    """Map each half-edge ``id`` to the ``next_id`` around its face, taking the sharpest left turn.

    Every incoming half-edge is the reverse of an outgoing one, so grouping by start vertex finds
    both. Partitioning vertices by tile co-locates the half-edges of most faces.
    """
    tile = ", ".join(f"floor(path.a.{axis} * {_TILES_PER_DEGREE})" for axis in "xy")
    outgoing = "collect_list(struct(id, owner, path)) OVER (PARTITION BY tile, path.a.x, path.a.y)"
    (dx, dy), (next_dx, next_dy) = _edge_vector_sql("back"), _edge_vector_sql(
        "way.path"
    )
    angle = f"atan2({dx} * {next_dy} - {dy} * {next_dx}, {dx} * {next_dx} + {dy} * {next_dy})"
    candidates = "filter(ways, way -> way.owner <=> across)"
    sharpest_turn = f"array_max(transform({candidates}, way -> struct({angle} AS turn, way.id AS id)))"
    return (
        half_edges.selectExpr(
            _SIDE_ID_SQL, "owner", "across", "path", f"hash({tile}) AS tile"
        )
        .repartition("tile")
        .selectExpr(
            "id",
            "across",
            "struct(path.b AS a, path.a AS b) AS back",
            f"{outgoing} AS ways",
        )
        .selectExpr("id ^ 1 AS id", f"explode(array({sharpest_turn}.id)) AS next_id")
        .filter("next_id IS NOT NULL")
    )


def _trace_feature(paths: pa.Table) -> pa.Table:
    starts, ends = (
        (paths[f"{end}_x"].to_numpy() + 1j * paths[f"{end}_y"].to_numpy()).tolist()
        for end in "ab"
    )
    rings = list(_trace_rings(starts, ends))

    # Exterior rings run anticlockwise. Assign each hole to the smallest one that contains it.
    polygons = [
        [ring] for ring in sorted(rings, key=_signed_area) if _signed_area(ring) > 0
    ]
    for hole in (ring for ring in rings if _signed_area(ring) < 0):
        enclosing = [
            polygon
            for polygon in polygons
            if _ring_contains_point(polygon[0], hole[:2].mean(axis=0))
        ]
        if enclosing:
            enclosing[0].append(hole)
    coordinates = [
        [ring.tolist() for ring in polygon] for polygon in reversed(polygons)
    ]
    geometry = json.dumps({"type": "MultiPolygon", "coordinates": coordinates})
    return pa.table({"feature_pos": paths["owner"][:1], "geometry_json": [geometry]})


def _trace_rings(starts: list[complex], ends: list[complex]) -> Iterator[np.ndarray]:
    """Traverse half-edges by the sharpest left turn, yielding a ring at each revisited vertex."""
    adjacency = defaultdict(list)
    for start, end in zip(starts, ends):
        adjacency[start].append(end)
    for first in sorted(adjacency, key=lambda point: (point.real, point.imag)):
        path = {first: None}
        vertex, heading = first, 1
        while adjacency[vertex]:
            next_vertex = max(
                adjacency[vertex],
                key=lambda point: cmath.phase((point - vertex) / heading),
            )
            adjacency[vertex].remove(next_vertex)
            vertex, heading = next_vertex, next_vertex - vertex
            if vertex in path:
                ring = [vertex]
                while vertex in path:
                    ring.append(path.popitem()[0])
                yield np.array([(point.real, point.imag) for point in reversed(ring)])
            path[vertex] = None


def _signed_area(ring: np.ndarray) -> float:
    x, y = (ring - ring[0]).T
    return float(x[:-1] @ y[1:] - x[1:] @ y[:-1]) / 2


def _ring_contains_point(ring: np.ndarray, point: np.ndarray) -> bool:
    x, y = (ring - point).T
    angles = np.arctan2(
        x[:-1] * y[1:] - x[1:] * y[:-1], x[:-1] * x[1:] + y[:-1] * y[1:]
    )
    return bool(angles.sum() > np.pi)
