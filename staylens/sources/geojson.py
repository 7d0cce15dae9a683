"""Read neighbourhood boundaries from GeoJSON and extract closed polygon rings."""

from pyspark.sql import DataFrame, SparkSession

from staylens.operators.ordering import number_rows
from staylens.sources import filesystem

# Polygons and multipolygons have different nesting depths, so geometry is read as a string first.
_FEATURE_SCHEMA = "properties struct<neighbourhood string, neighbourhood_group string>, geometry string"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_POLYGON_TYPE = "array<array<array<double>>>"

# Spark's JSON functions ignore trailing content, so wrap the value in an array to detect it.
_IS_JSON_SQL = "json_array_length(concat('[', geometry_json, ',0]')) <=> 2"

_POLYGONS_SQL = f"""CASE if({_IS_JSON_SQL}, get_json_object(geometry_json, '$.type'), NULL)
    WHEN 'Polygon'
    THEN array(from_json(geometry_json, 'coordinates {_POLYGON_TYPE}', {_STRICT_JSON_OPTIONS}).coordinates)
    WHEN 'MultiPolygon'
    THEN from_json(geometry_json, 'coordinates array<{_POLYGON_TYPE}>', {_STRICT_JSON_OPTIONS}).coordinates
    END"""

_IS_USABLE_SQL = """(array_size(polygons) > 0 AND forall(polygons, polygon ->
    array_size(polygon) > 0 AND forall(polygon, ring ->
        array_size(ring) >= 3 AND forall(ring, vertex ->
            abs(get(vertex, 0)) + abs(get(vertex, 1)) < double('inf'))))) IS TRUE"""


def read_features(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read GeoJSON files into a boundaries table, numbered from 0 by path and position in the file.

    A feature collection is a single JSON document, so one task reads it. Supply large boundary
    sets as multiple files, or as ``.geojsonl`` (one feature per line), which Spark can split.
    """
    escaped_paths = [filesystem.literal(path) for path in paths]
    if all(path.endswith(".geojsonl") for path in paths):
        features = spark.read.json(escaped_paths, schema=_FEATURE_SCHEMA).selectExpr(
            "_metadata.file_path AS file",
            "struct(_metadata.file_block_start, monotonically_increasing_id()) AS place",
            "struct(properties, geometry) AS feature",
        )
    else:
        features = spark.read.json(
            escaped_paths,
            schema=f"features array<struct<{_FEATURE_SCHEMA}>>",
            multiLine=True,
            mode="FAILFAST",
        ).selectExpr(
            "_metadata.file_path AS file", "posexplode(features) AS (place, feature)"
        )
    return number_rows(features, ["file", "place"], "feature_pos").selectExpr(
        "feature_pos", "feature.properties.*", "feature.geometry AS geometry_json"
    )


def extract_closed_rings(boundaries: DataFrame) -> DataFrame:
    """Return one row per ring of each valid geometry, with its ``points`` and bounding box.

    ``ring_pos`` 0 is a polygon's exterior ring and the others are its holes. Each ring is closed,
    so its last point equals its first. Non-geometry columns of ``boundaries`` are preserved.
    """
    passthrough_columns = [
        name for name in boundaries.columns if name != "geometry_json"
    ]
    ring_key = [*passthrough_columns, "polygon_pos", "ring_pos"]
    return (
        _with_polygons(boundaries)
        .selectExpr(
            *passthrough_columns,
            f"posexplode(if({_IS_USABLE_SQL}, polygons, NULL)) AS (polygon_pos, rings)",
        )
        .selectExpr(
            *passthrough_columns, "polygon_pos", "posexplode(rings) AS (ring_pos, ring)"
        )
        .selectExpr(
            *ring_key, "transform(ring, v -> struct(v[0] AS lon, v[1] AS lat)) AS given"
        )
        .selectExpr(
            *ring_key,
            "if(given[0] = element_at(given, -1), given, array_append(given, given[0])) AS points",
        )
        .selectExpr(
            "*",
            "array_min(points.lon) AS min_lon",
            "array_min(points.lat) AS min_lat",
            "array_max(points.lon) AS max_lon",
            "array_max(points.lat) AS max_lat",
        )
    )


def unusable_features(boundaries: DataFrame) -> DataFrame:
    """Return the features that produce no rings, with the rejection ``reason``."""
    reason_sql = f"""CASE
        WHEN trim(coalesce(geometry_json, '')) IN ('', 'null') THEN 'no_geometry'
        WHEN NOT {_IS_JSON_SQL} THEN 'not_json'
        WHEN get_json_object(geometry_json, '$.type') IN ('Polygon', 'MultiPolygon')
        THEN 'bad_coordinates'
        ELSE 'not_a_polygon' END"""
    return (
        _with_polygons(boundaries)
        .filter(f"NOT ({_IS_USABLE_SQL})")
        .selectExpr(*boundaries.columns, f"{reason_sql} AS reason")
    )


def to_geojson_features(boundaries: DataFrame) -> DataFrame:
    """Return ``feature_pos`` and a single-line ``feature_json`` for each valid geometry.

    All non-geometry columns become the feature's properties.
    """
    properties_sql = ", ".join(
        name for name in boundaries.columns if name != "geometry_json"
    )
    feature_sql = rf"""concat(
        '{{"type":"Feature","properties":', to_json(struct({properties_sql})),
        ',"geometry":', regexp_replace(geometry_json, '[\r\n]', ' '), '}}')"""
    return (
        _with_polygons(boundaries)
        .filter(_IS_USABLE_SQL)
        .selectExpr("feature_pos", f"{feature_sql} AS feature_json")
    )


def _with_polygons(boundaries: DataFrame) -> DataFrame:
    # Exploding a one-element array stops Spark from inlining the parse into each downstream filter.
    return boundaries.selectExpr("*", f"explode(array({_POLYGONS_SQL})) AS polygons")
