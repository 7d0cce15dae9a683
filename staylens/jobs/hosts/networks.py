"""Networks of hosts linked by returning guests, which may indicate loyalty or review trading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.components import connected_components
from staylens.operators.joins import lookup_join
from staylens.plans.staging import stage
from staylens.sources import sinks
from staylens.sources.inputs import Inputs, Source


def find_returning_guests(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the ``reviewer_id`` and ``host_id`` pairs with at least two distinct reviews."""
    listing_hosts = listings.filter("host_id IS NOT NULL").withColumnRenamed(
        "id", "listing_id"
    )
    return (
        lookup_join(
            reviews.filter("reviewer_id IS NOT NULL"), listing_hosts, ["listing_id"]
        )
        .groupBy("reviewer_id", "host_id")
        .agg(F.expr("min(review_id) < max(review_id) AS returned"))
        .filter("returned")
        .drop("returned")
    )


def find_host_networks(guest_host_pairs: DataFrame) -> DataFrame:
    """Label each linked host with its network's id (the lowest host id in it) and size.

    Each guest vertex is contracted into its host with the lowest id, giving a host-only graph
    with at most one edge per input pair.
    """
    guest_host_pairs = stage(guest_host_pairs, "links")
    min_hosts = guest_host_pairs.groupBy("reviewer_id").agg(
        F.expr("min(host_id) AS home")
    )
    edges = lookup_join(guest_host_pairs, min_hosts, ["reviewer_id"]).select(
        "host_id", "home"
    )
    components = connected_components(edges).toDF("host_id", "network_id")
    guest_counts = min_hosts.groupBy(F.expr("home AS host_id")).agg(
        F.expr("count(*) AS guests")
    )
    network_sizes = (
        components.join(guest_counts, "host_id", "left")
        .groupBy("network_id")
        .agg(F.expr("count(*) AS hosts"), F.expr("sum(guests) AS guests"))
    )
    return lookup_join(components, network_sizes, ["network_id"]).select(
        "host_id", *network_sizes.columns
    )


def repeat_guest_networks(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Find networks of hosts connected by returning guests."""
    inputs = Inputs.of(spark, source)
    reviews = inputs.typed("reviews", "listing_id", "review_id", "reviewer_id")
    guest_host_pairs = find_returning_guests(inputs.listings("host_id"), reviews)
    return sinks.publish_table(find_host_networks(guest_host_pairs), output)
