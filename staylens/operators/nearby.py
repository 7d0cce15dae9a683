"""Spatial joins by great-circle distance. Both sides need ``latitude`` and ``longitude``."""

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions import sphere
from staylens.operators.joins import TASK_COLUMN, Refinement, pair_join, prefix_columns
from staylens.operators.ordering import assign_range_slices
from staylens.operators.ranking import top_rows
from staylens.plans.sizing import (
    broadcast_limit,
    is_small,
    repartition_if_small,
    task_count_for_rows,
)
from staylens.plans.staging import stage

CUBE = ("_cube_x", "_cube_y", "_cube_z")

_AXES = "xyz"
# Well above coordinate rounding error and well below any distance of interest.
_TOLERANCE_KM = 1e-7
_MIN_CUBE_KM = 4.0**-5
_MAX_CUBES_PROBED = 27
_CUBES_PER_TILE_SIDE = 4
_CUBE_HASH_BYTES = 8
_DIAMETER_KM = 2 * sphere.EARTH_RADIUS_KM


def join_within_distance(
    origins: DataFrame,
    targets: DataFrame,
    radius_km: float | str,
    same: Sequence[str] = (),
    key: str = "id",
    tiled: bool = False,
) -> DataFrame:
    """Join each origin to the targets within ``radius_km`` that match on the ``same`` columns.

    ``radius_km`` is a number or a column name in ``origins``, and ``key`` identifies an origin.
    The result has the origin columns, the target columns prefixed with ``other_``, and ``distance``.

    Space is divided into grid cubes about as wide as the search circle. Each target is indexed in
    one cube per size in use, and each origin probes the few cubes its circle intersects, so cost
    scales with the number of nearby pairs. ``pair_join`` splits skewed cubes.

    A ``tiled`` join shuffles rows once per tile of cubes, then replicates them to the cubes.
    Unless a side is broadcast, its result also has ``TASK_COLUMN``, the task that produced each
    pair; include it in the grouping keys to avoid shuffling the pairs. If ``radius_km`` is a
    number, all pairs for an origin come from one task.
    """
    radius_sql, side, side_counts = _cube_sizes(origins, radius_km)
    target_cols = [name for name in targets.columns if name not in same]
    output_cols = [*origins.columns, *(f"other_{name}" for name in target_cols)]

    def refine_by_cube(
        origins: DataFrame, targets: DataFrame
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        probes, indexed, cube_keys = _assign_grid_cubes(
            origins, targets, same, radius_sql, side, side_counts
        )
        unprefixed_cols = [name for name in indexed.columns if name not in target_cols]
        return probes, prefix_columns(indexed, keep=unprefixed_cols), cube_keys

    partitioned = repartition_if_small(origins, key)
    if not tiled or is_small(targets, len(side_counts)):
        probes, indexed, cube_keys = refine_by_cube(partitioned, targets)
        pairs = pair_join(
            probes, indexed, [*same, *cube_keys], (_MAX_CUBES_PROBED, len(side_counts))
        )
    elif isinstance(radius_km, str):
        pairs = _join_in_targets_tiles(
            partitioned, targets, same, radius_sql, side, side_counts, refine_by_cube
        )
    else:
        pairs = _join_in_origins_tiles(
            partitioned, targets, same, radius_sql, max(side_counts), refine_by_cube
        )
    return _filter_within_radius(
        pairs,
        radius_sql,
        [*output_cols, TASK_COLUMN] if TASK_COLUMN in pairs.columns else output_cols,
    )


def join_within_distance_by_origin(
    origins: DataFrame, targets: DataFrame, radius_km: float, min_tasks: int = 1
) -> DataFrame:
    """Return the same pairs as ``join_within_distance``, optimised for more origins than targets.

    Targets are the probe side, so origins are not replicated and all pairs for an origin are
    produced in its own cube. The result keeps the ``CUBE`` columns; include them in the grouping
    keys to avoid shuffling the pairs.
    """
    radius_sql, side, _ = _cube_sizes(origins, radius_km)
    with_coords = repartition_if_small(origins, "id").withColumns(
        sphere.cartesian_km("_")
    )
    indexed = with_coords.selectExpr(
        "*", *(f"floor(_{axis} / {side}) AS _cube_{axis}" for axis in _AXES)
    )
    prefixed_targets = prefix_columns(targets.withColumns(sphere.cartesian_km("_")))
    probes = _explode_probe_cubes(
        prefixed_targets.selectExpr("*", f"{side} AS _side"), "other__", radius_sql
    )
    pairs = pair_join(indexed, probes, CUBE, (1, _MAX_CUBES_PROBED), min_tasks)
    return _filter_within_radius(
        pairs, radius_sql, [*CUBE, *origins.columns, *prefix_columns(targets).columns]
    )


def nearest_neighbours(
    points: DataFrame, k: int, same: Sequence[str] = ()
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours at any distance, breaking ties by lowest ``id``.

    The k-th closest of a point's neighbours along a Z-order curve gives an upper bound on the
    search radius, which is small in dense areas. One join with that radius then finds the exact
    neighbours. The result has the columns of ``join_within_distance`` plus ``rank``.
    """
    curve_neighbours = (
        "collect_list(struct(latitude, longitude)) OVER ("
        f"PARTITION BY {', '.join([*same, 'slice'])} ORDER BY _curve, id"
        f" ROWS BETWEEN {k} PRECEDING AND {k} FOLLOWING)"
    )
    distance = sphere.haversine_sql(
        "latitude", "longitude", "p.latitude", "p.longitude"
    )
    kth_distance = f"get(sort_array(transform(_around, p -> {distance})), {k})"
    z_ordered = assign_range_slices(
        points.withColumn("_curve", sphere.z_order()), [*same, "_curve", "id"]
    )
    origins = stage(
        z_ordered.selectExpr("*", f"{curve_neighbours} AS _around").selectExpr(
            *points.columns,
            f"coalesce({kth_distance}, {sphere.HALF_CIRCUMFERENCE_KM}D) + {_TOLERANCE_KM} AS _radius",
        ),
        "search-radii",
    )
    # Among points with identical coordinates, only the k + 1 lowest ids can be nearest neighbours.
    location_keys = [*same, "latitude", "longitude"]
    targets = top_rows(origins, location_keys, "id", k + 1).select(points.columns)
    pairs = join_within_distance(origins, targets, "_radius", same).filter(
        "id <> other_id"
    )
    return top_rows(pairs.drop("_radius"), ["id"], "distance, other_id", k)


def _join_in_origins_tiles(
    origins: DataFrame,
    targets: DataFrame,
    same: Sequence[str],
    radius_sql: str,
    side: float,
    refine_by_cube: Refinement,
) -> DataFrame:
    """Join in each origin's tile, replicating targets to every tile within the search radius."""
    tile_width = _CUBES_PER_TILE_SIDE * side
    probes, indexed, cube_keys = _assign_grid_cubes(
        targets, origins, same, radius_sql, f"{tile_width!r}D", {tile_width: 0}
    )
    tile_cols = {f"_tile{name}": F.col(name) for name in cube_keys}

    def refine_within_tile(origins: DataFrame, targets: DataFrame):
        probes, indexed, cube_keys = refine_by_cube(origins, targets)
        return probes, indexed, [*cube_keys, *same, *tile_cols]

    return pair_join(
        indexed.withColumns(tile_cols).select(*origins.columns, *tile_cols),
        probes.withColumns(tile_cols).select(*targets.columns, *tile_cols),
        [*same, *tile_cols],
        growth=(_MAX_CUBES_PROBED, _MAX_CUBES_PROBED),
        min_tasks=_estimate_task_count(origins, targets, 1),
        refine=refine_within_tile,
        split_right=False,
    )


def _join_in_targets_tiles(
    origins: DataFrame,
    targets: DataFrame,
    same: Sequence[str],
    radius_sql: str,
    side: str,
    side_counts: dict[float, int],
    refine_by_cube: Refinement,
) -> DataFrame:
    """Join in each target's tile, replicating origins to every tile their search circle intersects.

    The most common cube size determines the tile width, and all sizes that fit share those tiles.
    Any larger cube is its own tile.
    """
    tile_width = _CUBES_PER_TILE_SIDE * max(sorted(side_counts), key=side_counts.get)
    width_counts = Counter()
    for cube_side, origin_count in side_counts.items():
        width_counts[max(cube_side, tile_width)] += origin_count
    width_sql = f"greatest({side}, {tile_width!r}D)"
    probes, indexed, cube_keys = _assign_grid_cubes(
        origins, targets, same, radius_sql, width_sql, width_counts
    )
    tile_cols = {f"_tile{name}": F.col(name) for name in cube_keys}

    def refine_within_tile(origins: DataFrame, targets: DataFrame):
        probes, indexed, cube_keys = refine_by_cube(origins, targets)
        is_in_tile = " AND ".join(
            f"floor({name} * _side / _width) = _tile{name}" for name in CUBE
        )
        matches_tile_width = f"greatest(_side, {tile_width!r}D) = _width"
        return (
            probes.filter(is_in_tile),
            indexed.filter(matches_tile_width),
            [*cube_keys, *same],
        )

    return pair_join(
        probes.withColumns(tile_cols).selectExpr(
            *origins.columns, *tile_cols, "_side AS _width"
        ),
        indexed.withColumns(tile_cols).selectExpr(
            *targets.columns, *tile_cols, "_side AS _width"
        ),
        [*same, *tile_cols],
        growth=(_MAX_CUBES_PROBED, len(side_counts)),
        min_tasks=_estimate_task_count(origins, targets, len(side_counts)),
        refine=refine_within_tile,
    )


def _estimate_task_count(
    origins: DataFrame, targets: DataFrame, num_cube_sizes: int
) -> int:
    """Estimate the tasks needed to sort the worst-case number of replicated rows."""
    max_rows = _MAX_CUBES_PROBED * origins.count() + num_cube_sizes * targets.count()
    return task_count_for_rows(origins.sparkSession, max_rows)


def _assign_grid_cubes(
    probe_points: DataFrame,
    index_points: DataFrame,
    same: Sequence[str],
    radius_sql: str,
    side: str,
    side_counts: dict[float, int],
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Assign both sides to grid cubes and return them with the cube join keys.

    Probe points get every cube within their radius; index points get one cube per size.
    """
    indexed = (
        index_points.withColumns(sphere.cartesian_km("other__"))
        .withColumn("_side", F.explode(F.lit(sorted(side_counts))))
        .selectExpr(
            "*", *(f"floor(other__{axis} / _side) AS _cube_{axis}" for axis in _AXES)
        )
    )
    with_coords = probe_points.withColumns(sphere.cartesian_km("_"))
    probes = _explode_probe_cubes(
        with_coords.selectExpr("*", f"{side} AS _side"), "_", radius_sql
    )
    cube_keys = list(CUBE)
    if len(side_counts) > 1:
        level = F.expr("int(rint(log2(_side)))")
        probes = probes.withColumn("_level", level)
        indexed = indexed.withColumn("_level", level)
        cube_keys.append("_level")
        if not is_small(indexed, len(side_counts)):
            indexed = _prune_unprobed_cubes(
                indexed, probes, [*same, *cube_keys], side_counts
            )
    return probes, indexed, cube_keys


def _explode_probe_cubes(points: DataFrame, prefix: str, radius_sql: str) -> DataFrame:
    """Explode each point into one row per cube of size ``_side`` that its radius may intersect."""
    chord_length = f"{_DIAMETER_KM} * sin(least({radius_sql} / {_DIAMETER_KM}, pi() / 2)) + {_TOLERANCE_KM}"
    probes = points.selectExpr("*", f"{chord_length} AS _reach")
    for axis in _AXES:
        low, high = (f"floor(({prefix}{axis} {sign} _reach) / _side)" for sign in "-+")
        probes = probes.selectExpr(
            "*", f"explode(sequence({low}, {high})) AS _cube_{axis}"
        )
    return probes


def _filter_within_radius(
    pairs: DataFrame, radius_sql: str, output_cols: Sequence[str]
) -> DataFrame:
    # Compare chord distance first to avoid trigonometry for all but borderline pairs.
    chord_squared = " + ".join(
        f"(_{axis} - other__{axis}) * (_{axis} - other__{axis})" for axis in _AXES
    )
    distance = sphere.haversine_sql(
        "latitude", "longitude", "other_latitude", "other_longitude"
    )
    return pairs.filter(
        f"{chord_squared} <= _reach * _reach"
        f" AND (sqrt({chord_squared}) < _reach - {2 * _TOLERANCE_KM} OR {distance} <= {radius_sql})"
    ).selectExpr(*output_cols, f"{distance} AS distance")


def _prune_unprobed_cubes(
    indexed: DataFrame,
    probes: DataFrame,
    cube_keys: list[str],
    side_counts: dict[float, int],
) -> DataFrame:
    """For rarely used cube sizes, drop the cubes that no origin probes.

    Otherwise a single origin with an unusual radius would shuffle an extra copy of all targets.
    Sizes are selected rarest first, until their estimated probe cubes exceed the broadcast limit.
    """
    max_origins = broadcast_limit(indexed.sparkSession) // (
        _MAX_CUBES_PROBED * _CUBE_HASH_BYTES
    )
    sides_by_count = sorted(side_counts, key=side_counts.get)
    rare_sides = [
        side
        for side, running_count in zip(
            sides_by_count, accumulate(map(side_counts.get, sides_by_count))
        )
        if running_count <= max_origins
    ]
    if not rare_sides:
        return indexed
    is_rare = F.col("_side").isin(rare_sides)
    cube_hash = F.xxhash64(*cube_keys)
    probed_cubes = stage(
        probes.filter(is_rare).select(cube_hash.alias("_visited")).distinct(), "visited"
    )
    return (
        indexed.join(F.broadcast(probed_cubes), cube_hash == F.col("_visited"), "left")
        .filter(~is_rare | F.col("_visited").isNotNull())
        .drop("_visited")
    )


def _cube_sizes(
    origins: DataFrame, radius_km: float | str
) -> tuple[str, str, dict[float, int]]:
    """Return SQL expressions for the radius and cube side, and the sides in use (at most 14).

    Each side length maps to its origin count if the radius varies, or to 0 if it is constant.
    """
    if not isinstance(radius_km, str):
        side = max(2.0 * radius_km + 4 * _TOLERANCE_KM, _MIN_CUBE_KM)
        return f"{float(radius_km)!r}D", f"{side!r}D", {side: 0}
    search_diameter = (
        f"least(greatest(2 * {radius_km}, {_MIN_CUBE_KM}D), {2 * _DIAMETER_KM})"
    )
    side = f"pow(4, rint(log(4, {search_diameter})))"
    side_counts = dict(origins.groupBy(F.expr(side)).count().collect())
    return radius_km, side, side_counts or {_MIN_CUBE_KM: 0}
