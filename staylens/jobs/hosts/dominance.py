"""Heavy-hitter detection for hosts with a large share of a city's bookings."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.errors import InvalidArgumentError
from staylens.operators.joins import lookup_join
from staylens.sources import sinks
from staylens.sources.inputs import Inputs, Source


def find_dominant_hosts(
    listings: DataFrame, reviews: DataFrame, share: float = 0.02
) -> DataFrame:
    """Return all hosts with at least ``share`` of a city's bookings, and none below ``share / 2``.

    Uses one fixed-size frequent-items sketch per city instead of a count per host. With
    20 / share counters, the estimation error is less than a quarter of ``share``.
    """
    if not 0.001 <= share <= 1:
        raise InvalidArgumentError(f"the share must be from 0.001 to 1, not {share}")
    listing_hosts = listings.filter("host_id IS NOT NULL").withColumnRenamed(
        "id", "listing_id"
    )
    top_k_sql = (
        f"approx_top_k(host_id, {math.ceil(2 / share)}, {math.ceil(20 / share)})"
    )
    return (
        lookup_join(reviews, listing_hosts, ["listing_id"])
        .groupBy("city")
        .agg(F.expr(f"{top_k_sql} AS leaders"), F.expr("count(*) AS city_bookings"))
        .selectExpr(
            "city", "inline(leaders) AS (host_id, approx_bookings)", "city_bookings"
        )
        .filter(f"approx_bookings >= 0.75 * {share} * city_bookings")
    )


def approx_dominant_hosts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    share: float = 0.02,
) -> DataFrame:
    """Find hosts with a large share of a city's bookings, using approximate counts."""
    inputs = Inputs.of(spark, source)
    hosts = find_dominant_hosts(
        inputs.listings("city", "host_id"), inputs.typed("reviews", "listing_id"), share
    )
    return sinks.publish_table(hosts, output)
