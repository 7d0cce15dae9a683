"""Bookings and spending per guest.

A review counts once for every listing row with its listing id. Listing rows are pre-aggregated to
avoid join fan-out when ids repeat on both sides. Guests are keyed by id and exact name spelling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.joins import lookup_join
from staylens.operators.ranking import top_dense_ranks
from staylens.sources import sinks
from staylens.sources.inputs import Inputs, Source

_GUEST_COLUMNS = ("reviewer_id", "reviewer_name")


def bookings_by_guest(listing_rows: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count ``bookings`` per guest and city, excluding blank cities."""
    listing_cities = (
        listing_rows.filter("city <> ''")
        .groupBy(F.expr("id AS listing_id"), "city")
        .agg(F.expr("count(*) AS listing_rows"))
    )
    return (
        lookup_join(reviews, listing_cities, ["listing_id"])
        .groupBy("city", *_GUEST_COLUMNS)
        .agg(F.expr("sum(listing_rows) AS bookings"))
    )


def spend_by_guest(listing_rows: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute each guest's ``amount_spent``, assuming one night per booking."""
    prices = listing_rows.groupBy(F.expr("id AS listing_id")).agg(
        F.expr("sum(price) AS price")
    )
    return (
        lookup_join(reviews, prices, ["listing_id"])
        .groupBy(*_GUEST_COLUMNS)
        .agg(F.expr("sum(price) AS amount_spent"))
    )


def guest_bookings(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Count every guest's bookings in each city."""
    return sinks.publish_table(_load_guest_bookings(Inputs.of(spark, source)), output)


def top_guests_by_city(
    spark: SparkSession, source: Source, output: str | None = None, *, levels: int = 3
) -> DataFrame:
    """Report the guests with the highest booking counts in each city, including ties."""
    top_guests = top_dense_ranks(
        _load_guest_bookings(Inputs.of(spark, source)), ["city"], "bookings", levels
    )
    return sinks.publish_file(
        top_guests, output, ["city", "rank", *_GUEST_COLUMNS], sort_only=["rank"]
    )


def guest_spend(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compute each guest's total spend on accommodation."""
    return sinks.publish_table(_load_guest_spend(Inputs.of(spark, source)), output)


def top_spending_guest(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Find the highest-spending guest, breaking ties by lowest id, then by name."""
    order = [
        F.desc_nulls_last("amount_spent"),
        F.asc_nulls_last("reviewer_id"),
        "reviewer_name",
    ]
    return sinks.publish_file(
        _load_guest_spend(Inputs.of(spark, source)).orderBy(order).limit(1), output
    )


def _load_guest_bookings(inputs: Inputs) -> DataFrame:
    return bookings_by_guest(
        inputs.typed("listings", "id", "city"),
        inputs.typed("reviews", "listing_id", *_GUEST_COLUMNS),
    )


def _load_guest_spend(inputs: Inputs) -> DataFrame:
    return spend_by_guest(
        inputs.typed("listings", "id", "price"),
        inputs.typed("reviews", "listing_id", *_GUEST_COLUMNS),
    )
