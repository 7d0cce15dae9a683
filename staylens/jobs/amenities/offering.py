"""Amenities per listing, frequent combinations, price premiums and similarity matches."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.joins import lookup_join
from staylens.operators.similar_sets import find_similar_sets
from staylens.plans.sizing import parallelism
from staylens.plans.staging import stage, stage_if_large
from staylens.sources import sinks
from staylens.sources.inputs import Inputs, Source


def compute_price_premiums(listings: DataFrame) -> DataFrame:
    """Compute the mean relative price of listings with and without each amenity.

    Prices are normalised by the mean for their city and room type. Relative prices therefore sum to
    the number of listings, so the mean without an amenity can be derived by subtraction.
    """
    group_keys = ["city", "room_type"]
    priced_listings = stage_if_large(listings.filter("price > 0"), "priced")
    mean_prices = priced_listings.groupBy(group_keys).agg(
        F.expr("double(sum(price)) / count(*) AS usual_price")
    )
    return (
        lookup_join(priced_listings, mean_prices, group_keys)
        .selectExpr(
            "explode(amenities) AS amenity", "double(price) / usual_price AS relative"
        )
        .groupBy("amenity")
        .agg(F.expr("count(*) AS listings"), F.expr("sum(relative) AS relative"))
        .withColumn("total", priced_listings.selectExpr("count(*)").scalar())
        .selectExpr(
            "amenity",
            "listings",
            "relative / listings AS mean_with",
            "try_divide(total - relative, total - listings) AS mean_without",
        )
    )


def find_frequent_itemsets(listings: DataFrame, min_support: float = 0.3) -> DataFrame:
    """Find all itemsets of two or more amenities with a support of at least ``min_support``."""
    baskets = stage(listings.select("id", "amenities"), "baskets")
    num_partitions = parallelism(listings.sparkSession)
    listing_count = baskets.count()
    # FPGrowth's threshold is a float, so relax it slightly and apply the exact filter afterwards.
    fp_growth = FPGrowth(
        itemsCol="amenities",
        minSupport=min_support * (1 - 1e-9),
        numPartitions=num_partitions,
    )
    return (
        fp_growth.fit(baskets.repartition(num_partitions, "id"))
        .freqItemsets.filter(
            f"size(items) > 1 AND freq >= {min_support} * {listing_count}"
        )
        .selectExpr(
            "array_join(sort_array(items), ',') AS bundle",
            "size(items) AS bundle_size",
            "freq AS listings",
            f"freq / {max(listing_count, 1)} AS support",
        )
    )


def listing_amenities(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Explode the amenity lists into one row per listing and amenity."""
    listings = Inputs.of(spark, source).listings("amenities")
    pairs = listings.selectExpr("id AS listing_id", "explode(amenities) AS amenity")
    return sinks.publish_table(pairs, output)


def amenity_price_premium(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Report each amenity's price premium over comparable listings without it."""
    listings = Inputs.of(spark, source).listings(
        "city", "room_type", "price", "amenities"
    )
    return sinks.publish_table(compute_price_premiums(listings), output)


def amenity_bundles(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    min_support: float = 0.3,
) -> DataFrame:
    """Find combinations of amenities that are frequently offered together."""
    listings = Inputs.of(spark, source).listings("amenities")
    return sinks.publish_table(find_frequent_itemsets(listings, min_support), output)


def approx_amenity_matches(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Find each listing's approximate nearest neighbour by amenities, regardless of location."""
    listings = (
        Inputs.of(spark, source).listings("amenities").filter("size(amenities) > 0")
    )
    matches = find_similar_sets(listings, "amenities").withColumnRenamed(
        "id", "listing_id"
    )
    return sinks.publish_table(matches, output)
