"""City-level price and demand metrics computed from the listings table only.

Rows are not validated or deduplicated by id. Blank cities and non-positive prices are included by
default; use ``drop_blank`` and ``positive_only`` to exclude them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.figures import (
    NIGHTS_PER_STAY,
    POSITIVE_PRICE_SQL,
    REVIEW_RATE,
    StayModel,
    exact_mean,
    rounded_mean,
)
from staylens.sources import sinks
from staylens.sources.inputs import Inputs, Source


def distinct_cities(listings: DataFrame, drop_blank: bool = False) -> DataFrame:
    """Return the distinct ``city`` values."""
    cities = listings.select("city").distinct()
    return cities.filter("city <> ''") if drop_blank else cities


def compute_mean_prices(
    listings: DataFrame, *group_columns: str, positive_only: bool = False
) -> DataFrame:
    """Return the mean price per group as ``mean`` (double) and ``rounded_mean`` (decimal)."""
    filtered = listings.filter("price > 0") if positive_only else listings
    return filtered.groupBy(*group_columns).agg(
        exact_mean("price").alias("mean"), rounded_mean("price").alias("rounded_mean")
    )


def summarize_markets(
    listings: DataFrame, stay_model: StayModel = StayModel()
) -> DataFrame:
    """Aggregate market metrics for each non-blank city, ignoring non-positive prices."""
    return (
        listings.filter("city <> ''")
        .groupBy("city")
        .agg(
            F.expr("count(*) AS listing_rows"),
            rounded_mean(POSITIVE_PRICE_SQL).alias("avg_price"),
            rounded_mean("reviews_per_month").alias("avg_reviews_per_month"),
            stay_model.yearly_nights("reviews_per_month").alias(
                "nights_booked_per_year"
            ),
            stay_model.yearly_spend("reviews_per_month", POSITIVE_PRICE_SQL).alias(
                "accommodation_per_year"
            ),
        )
    )


def city_count(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    drop_blank: bool = False,
) -> DataFrame:
    """Count the distinct city names."""
    cities = distinct_cities(_load_city_rows(spark, source), drop_blank)
    return sinks.publish_file(
        cities.selectExpr("count(*) AS number_of_distinct_cities"), output
    )


def city_names(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    drop_blank: bool = False,
) -> DataFrame:
    """List the distinct city names."""
    cities = distinct_cities(_load_city_rows(spark, source), drop_blank)
    return sinks.publish_file(cities, output, ["city"])


def city_avg_price(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    positive_only: bool = False,
) -> DataFrame:
    """Report the mean nightly price per city, sorting the output file by descending price."""
    mean_prices = compute_mean_prices(
        _load_city_rows(spark, source, "price"), "city", positive_only=positive_only
    )
    return sinks.publish_file(
        mean_prices.withColumnRenamed("rounded_mean", "avg_booking_price"),
        output,
        order_by=[F.desc_nulls_last("mean"), "city"],
        sort_only=["mean"],
    )


def city_room_type_avg_price(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    positive_only: bool = False,
) -> DataFrame:
    """Report the mean nightly price per city and room type."""
    listings = _load_city_rows(spark, source, "room_type", "price")
    mean_prices = compute_mean_prices(
        listings, "city", "room_type", positive_only=positive_only
    )
    report = mean_prices.selectExpr(
        "city", "room_type", "mean AS avg_booking_price_room_type"
    )
    return sinks.publish_file(report, output, ["city", "room_type"])


def city_avg_reviews(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Report the mean monthly reviews per listing in each city."""
    by_city = _load_city_rows(spark, source, "reviews_per_month").groupBy("city")
    report = by_city.agg(
        rounded_mean("reviews_per_month").alias("avg_reviews_per_month")
    )
    return sinks.publish_file(report, output, ["city"])


def city_nights_booked(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    review_rate: float = REVIEW_RATE,
    nights_per_stay: float = NIGHTS_PER_STAY,
) -> DataFrame:
    """Estimate the nights booked per year in each city from the listings' review rates."""
    nights = StayModel(review_rate, nights_per_stay).yearly_nights("reviews_per_month")
    by_city = _load_city_rows(spark, source, "reviews_per_month").groupBy("city")
    return sinks.publish_file(
        by_city.agg(nights.alias("nights_booked_per_year")), output, ["city"]
    )


def city_annual_spend(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    review_rate: float = REVIEW_RATE,
    nights_per_stay: float = NIGHTS_PER_STAY,
) -> DataFrame:
    """Estimate annual spend per city as booked nights multiplied by mean price."""
    spend = StayModel(review_rate, nights_per_stay).yearly_spend(
        "reviews_per_month", "price"
    )
    by_city = _load_city_rows(spark, source, "reviews_per_month", "price").groupBy(
        "city"
    )
    return sinks.publish_file(
        by_city.agg(spend.alias("accommodation_per_year")), output, ["city"]
    )


def city_market_summary(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    review_rate: float = REVIEW_RATE,
    nights_per_stay: float = NIGHTS_PER_STAY,
) -> DataFrame:
    """Report all city metrics in one table, excluding blank cities and non-positive prices."""
    listings = _load_city_rows(spark, source, "reviews_per_month", "price")
    summary = summarize_markets(listings, StayModel(review_rate, nights_per_stay))
    return sinks.publish_table(summary, output)


def _load_city_rows(spark: SparkSession, source: Source, *columns: str) -> DataFrame:
    return Inputs.of(spark, source).typed("listings", "city", *columns)
