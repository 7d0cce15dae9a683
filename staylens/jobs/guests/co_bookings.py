"""Listings that have guests in common."""

from pyspark.sql import DataFrame, SparkSession

from staylens.operators.cooccurrence import top_cooccurring
from staylens.operators.joins import lookup_join
from staylens.plans.staging import stage
from staylens.sources import sinks
from staylens.sources.inputs import Inputs, Source


def stays(listing_rows: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the distinct ``reviewer_id`` and ``listing_id`` pairs for known listings."""
    listing_ids = listing_rows.selectExpr("id AS listing_id").distinct()
    valid_reviews = reviews.filter("reviewer_id IS NOT NULL")
    return (
        lookup_join(valid_reviews, listing_ids, ["listing_id"], "left_semi")
        .select("reviewer_id", "listing_id")
        .distinct()
    )


def find_top_co_booked(staged_stays: DataFrame, k: int = 3) -> DataFrame:
    """For each listing, return the ``k`` other listings that share the most guests with it."""
    top_pairs = top_cooccurring(staged_stays.toDF("visitor", "item"), k)
    return top_pairs.selectExpr(
        "item AS listing_id",
        "rank",
        "other_item AS other_id",
        "shared AS shared_guests",
    )


def co_booked_listings(
    spark: SparkSession, source: Source, output: str | None = None, *, k: int = 3
) -> DataFrame:
    """For each listing, find the other listings most commonly booked by its guests."""
    inputs = Inputs.of(spark, source)
    pairs = stays(
        inputs.typed("listings", "id"),
        inputs.typed("reviews", "listing_id", "reviewer_id"),
    )
    return sinks.publish_table(find_top_co_booked(stage(pairs, "stays"), k), output)
