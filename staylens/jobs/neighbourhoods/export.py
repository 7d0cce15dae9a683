"""Export neighbourhood polygons with their market metrics for display on a map."""

from pyspark.sql import DataFrame, SparkSession

from staylens.jobs.neighbourhoods.profiles import neighbourhood_market_summary
from staylens.sources import geojson, sinks
from staylens.sources.inputs import Inputs, Source


def neighbourhood_map_export(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export every usable polygon with its price and demand metrics as a GeoJSON feature.

    The output has one feature per line. If its path ends in ``.geojsonl`` it can be read back as
    boundaries, so the job also converts repaired or inferred boundaries to GeoJSON.
    """
    sinks.require_new_path(spark, output)
    inputs = Inputs.of(spark, source)
    geometries = inputs.typed(
        "boundaries", "feature_pos", "neighbourhood_group", "geometry_json"
    )
    enriched = neighbourhood_market_summary(spark, inputs).join(
        geometries, "feature_pos"
    )
    features = geojson.to_geojson_features(enriched)
    if output:
        features.orderBy("feature_pos").select("feature_json").write.text(output)
    return features
