"""Convert raw listings and boundaries into typed tables for downstream jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.jobs.ingest.files import LISTING_COLUMNS
from staylens.operators.box_grid import BOX
from staylens.reporting import report
from staylens.sources import geojson, sinks
from staylens.sources.inputs import Inputs, Source


def clean_listings(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Cast listings to the typed schema without filtering or deduplicating rows.

    The written table keeps all columns, with monetary values as decimals and amenities as an array.
    """
    listings = sinks.publish_table(Inputs.of(spark, source).typed("listings"), output)
    return listings.select("row_pos", *LISTING_COLUMNS).withColumn(
        "amenities", F.array_join("amenities", ",")
    )


def scan_geojson(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load polygons and multipolygons into a table of closed rings.

    Writes ``rings``, including their vertices, and ``unusable``, which lists features with no valid
    ring and the rejection reason.
    """
    sinks.require_new_path(spark, output)
    name_columns = ("neighbourhood", "neighbourhood_group")
    features = Inputs.of(spark, source).typed(
        "boundaries", "feature_pos", *name_columns, "geometry_json"
    )
    rings = geojson.extract_closed_rings(features)
    unusable = geojson.unusable_features(features)
    if output:
        rings = sinks.write_table(rings, f"{output}/rings")
        unusable = sinks.write_table(unusable, f"{output}/unusable")
    report(f"{unusable.count()} features have no usable geometry")
    return rings.selectExpr(
        "feature_pos",
        "polygon_pos",
        "ring_pos",
        *name_columns,
        "size(points) AS vertices",
        *BOX,
    )
