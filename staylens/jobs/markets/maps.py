"""Spatial distribution of listings, independent of city names and administrative boundaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.figures import POSITIVE_PRICE_SQL, rounded_mean
from staylens.operators.clusters import density_clusters
from staylens.sources import schemas, sinks
from staylens.sources.inputs import HAS_POSITION, Inputs, Source, first_row_per_id

ZOOM_LEVELS = (1, 10, 100)


def aggregate_grid_cells(
    listings: DataFrame, cells_per_degree: tuple[int, ...] = ZOOM_LEVELS
) -> DataFrame:
    """Compute the listing count, mean price and centroid per grid cell and zoom level.

    Cell indices use the decimal columns ``exact_latitude`` and ``exact_longitude`` to avoid
    floating-point error: with doubles, 0.29 * 100 is slightly less than 29.
    """
    return (
        listings.withColumn(
            "cells_per_degree", F.explode(F.lit(list(cells_per_degree)))
        )
        .groupBy(
            "cells_per_degree",
            F.expr("int(floor(exact_latitude * cells_per_degree)) AS cell_lat"),
            F.expr("int(floor(exact_longitude * cells_per_degree)) AS cell_lon"),
        )
        .agg(
            F.expr("count(*) AS listings"),
            rounded_mean(POSITIVE_PRICE_SQL).alias("avg_price"),
            F.expr("avg(latitude) AS latitude"),
            F.expr("avg(longitude) AS longitude"),
        )
    )


def map_grid_summary(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    cells_per_degree: tuple[int, ...] = ZOOM_LEVELS,
) -> DataFrame:
    """Aggregate listings by grid cell and export them as TSV for a zoomable map."""
    raw = Inputs.of(spark, source).raw("listings")
    columns = ("row_pos", "id", "price", "latitude", "longitude")
    schemas.require_columns(raw, "listings", columns)
    decimal_coords = {
        f"exact_{name}": F.expr(f"try_cast({name} AS decimal(27,24))")
        for name in ("latitude", "longitude")
    }
    listings = schemas.typed(
        raw.withColumns(decimal_coords), "listings", *columns, *decimal_coords
    )
    cells = aggregate_grid_cells(
        first_row_per_id(listings).filter(HAS_POSITION), cells_per_degree
    )
    if output:
        sinks.write_text(cells, output, sinks.TAB)
    return sinks.cast_decimals_to_double(cells)


def listing_hotspots(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    km: float = 0.25,
    min_listings: int = 10,
) -> DataFrame:
    """Find listing hotspots using density-based clustering."""
    clusters = density_clusters(
        Inputs.of(spark, source).located_listings(), km, min_listings
    )
    return sinks.publish_table(
        clusters.toDF("listing_id", "is_core", "hotspot_id"), output
    )
