"""Actual and declared listing counts per host."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.figures import rounded_ratio
from staylens.sources import sinks
from staylens.sources.inputs import Inputs, Source


def rows_per_host(listing_rows: DataFrame) -> DataFrame:
    """Return one row with the ratio of listing rows with a non-null id to distinct hosts."""
    ratio = rounded_ratio("count(id)", "count(DISTINCT host_id)")
    return listing_rows.agg(ratio.alias("listings_per_host"))


def multi_listing_percentage(listing_rows: DataFrame) -> DataFrame:
    """Return one row with the percentage of hosts who declare multiple listings on any row."""
    return (
        listing_rows.filter("host_id IS NOT NULL")
        .groupBy("host_id")
        .agg(F.expr("max(host_listings_count) AS declared"))
        .agg(
            rounded_ratio("100 * count_if(declared > 1)", "count(*)").alias(
                "percentage"
            )
        )
    )


def summarize_portfolios(listings: DataFrame) -> DataFrame:
    """Count listings, cities and name variants per host, and check the declared listing counts."""
    return (
        listings.filter("host_id IS NOT NULL")
        .groupBy("host_id")
        .agg(
            F.expr("count(*) AS listings"),
            F.expr("count(DISTINCT nullif(city, '')) AS cities"),
            F.expr("count(DISTINCT nullif(host_name, '')) AS name_spellings"),
            F.expr("min(host_listings_count) AS declared_min"),
            F.expr("max(host_listings_count) AS declared_max"),
        )
        .selectExpr(
            "*", "declared_min = listings AND declared_max = listings AS agrees"
        )
    )


def listings_per_host(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Report the mean number of listings per host."""
    listing_rows = Inputs.of(spark, source).typed("listings", "id", "host_id")
    return sinks.publish_file(rows_per_host(listing_rows), output)


def multi_listing_host_pct(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Report the percentage of hosts who declare more than one listing."""
    listing_rows = Inputs.of(spark, source).typed(
        "listings", "host_id", "host_listings_count"
    )
    return sinks.publish_file(multi_listing_percentage(listing_rows), output)


def host_portfolio_audit(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compare each host's declared listing count with the actual count."""
    listings = Inputs.of(spark, source).listings(
        "host_id", "host_name", "host_listings_count", "city"
    )
    return sinks.publish_table(summarize_portfolios(listings), output)
