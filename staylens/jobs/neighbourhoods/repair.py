"""Rebuild the boundaries so that no two features overlap."""

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import overlay
from staylens.operators.polygons import PolygonIndex
from staylens.sources import geojson, sinks
from staylens.sources.inputs import Inputs, Source

SLIVER_WIDTH_KM = 0.005


def remove_boundary_overlaps(
    boundaries: DataFrame, sliver_width_km: float = SLIVER_WIDTH_KM
) -> DataFrame:
    """Return the boundaries with disjoint geometries and a ``status`` for each feature.

    Overlaps are assigned to the earliest feature, so listing assignments are unchanged except in
    slivers, which are merged into a neighbour. The status is ``rebuilt``, ``absorbed`` if no area
    remains, or the reason the geometry was unusable. Only ``rebuilt`` features have a geometry.
    """
    borders = overlay.exclusive_borders(PolygonIndex(boundaries))
    if sliver_width_km > 0:
        borders = overlay.merge_slivers(borders, sliver_width_km)
    unusable = geojson.unusable_features(boundaries).select("feature_pos", "reason")
    status_sql = (
        "coalesce(reason, if(geometry_json IS NULL, 'absorbed', 'rebuilt')) AS status"
    )
    return (
        boundaries.drop("geometry_json")
        .join(overlay.build_geometries(borders), "feature_pos", "left")
        .join(unusable, "feature_pos", "left")
        .selectExpr(*boundaries.columns, status_sql)
    )


def repair_boundaries(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    sliver_width_km: float = SLIVER_WIDTH_KM,
) -> DataFrame:
    """Rebuild the polygons without overlaps and slivers, so that file order no longer matters."""
    boundaries = Inputs.of(spark, source).typed(
        "boundaries",
        "feature_pos",
        "neighbourhood",
        "neighbourhood_group",
        "geometry_json",
    )
    return sinks.publish_table(
        remove_boundary_overlaps(boundaries, sliver_width_km), output
    )
