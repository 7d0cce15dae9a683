"""Price distributions, outliers and comparable listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.figures import exact_mean
from staylens.jobs import nights
from staylens.operators.joins import lookup_join
from staylens.operators.nearby import nearest_neighbours
from staylens.operators.ordering import percentiles
from staylens.plans.staging import stage_if_large
from staylens.sources import sinks
from staylens.sources.inputs import Inputs, Source

PERCENTILES = (10, 25, 50, 75, 90)


def find_price_outliers(listings: DataFrame, fence: float = 1.5) -> DataFrame:
    """Return listings priced more than ``fence`` IQRs below their group's Q1 or above its Q3."""
    group_columns = ["city", "room_type"]
    priced_listings = stage_if_large(listings.filter("price IS NOT NULL"), "priced")
    quartiles = percentiles(
        priced_listings, group_columns, "price", {"q1": 25, "q3": 75}
    )
    return (
        lookup_join(priced_listings, quartiles, group_columns)
        .filter(
            f"price NOT BETWEEN q1 - {fence} * (q3 - q1) AND q3 + {fence} * (q3 - q1)"
        )
        .selectExpr("id AS listing_id", *group_columns, "price", "q1", "q3")
    )


def compute_night_price_percentiles(
    listings: DataFrame,
    calendar: DataFrame,
    percentile_levels: tuple[int, ...] = PERCENTILES,
) -> DataFrame:
    """Compute price percentiles per city, weighted by booked nights.

    Nights are pre-aggregated into one weight per city and price. This is exact and shuffles less
    data than a quantile sketch over individual nights.
    """
    weighted_prices = listings.filter("price > 0").join(
        nights.count_booked_nights(calendar), "id"
    )
    wide_df = percentiles(
        weighted_prices,
        ["city"],
        "price",
        {f"p{p}": p for p in percentile_levels},
        weight="nights",
    )
    stack_args = ", ".join(f"{p}, p{p}" for p in percentile_levels)
    return wide_df.selectExpr(
        "city", f"stack({len(percentile_levels)}, {stack_args}) AS (percentile, price)"
    )


def compute_comparable_prices(listings: DataFrame, k: int = 5) -> DataFrame:
    """Aggregate each geolocated listing's ``k`` nearest neighbours of the same room type.

    Only listings with a positive price are included.
    """
    priced_listings = stage_if_large(listings.filter("price > 0"), "priced")
    comparables = (
        nearest_neighbours(priced_listings, k, same=["room_type"])
        .groupBy("id")
        .agg(
            F.expr("count(*) AS found"),
            exact_mean("other_price").alias("comparable_price"),
            F.expr("max(distance) AS farthest_km"),
        )
    )
    return priced_listings.join(comparables, "id", "left").selectExpr(
        "id AS listing_id",
        "price",
        "int(coalesce(found, 0)) AS comparables",
        "comparable_price",
        "farthest_km",
    )


def price_outliers(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    fence: float = 1.5,
) -> DataFrame:
    """Find price outliers within each city and room type."""
    listings = Inputs.of(spark, source).listings("city", "room_type", "price")
    return sinks.publish_table(find_price_outliers(listings, fence), output)


def approx_city_price_quantiles(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Report price percentiles across booked nights in each city."""
    inputs = Inputs.of(spark, source)
    price_percentiles = compute_night_price_percentiles(
        inputs.listings("city", "price"), inputs.booked_calendar()
    )
    return sinks.publish_table(price_percentiles, output)


def nearest_comparables(
    spark: SparkSession, source: Source, output: str | None = None, *, k: int = 5
) -> DataFrame:
    """Compare each listing's price with its nearest neighbours of the same room type."""
    listings = Inputs.of(spark, source).located_listings("room_type", "price")
    return sinks.publish_table(compute_comparable_prices(listings, k), output)
