"""Precompute alternatives for every listing and score the resulting recommendation exposure."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions import sphere
from staylens.jobs.alternatives.market import (
    DEFAULT_TOP_N,
    MAX_DISTANCE_KM,
    PRICE_MARGIN_PCT,
    Market,
)
from staylens.operators.pagerank import pagerank
from staylens.plans.staging import stage
from staylens.sources import sinks
from staylens.sources.inputs import Inputs, Source


def compute_exposure_scores(
    market: Market, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute a PageRank ``score`` per listing, with edges from each to its top alternatives."""
    adjacency_df = (
        market.best_for_all()
        .groupBy(F.expr("anchor_id AS id"))
        .agg(F.expr("collect_list(listing_id) AS links"))
    )
    listings_df = market.offers.select(
        "id", "room_type", sphere.z_order().alias("curve")
    )
    graph_df = stage(listings_df.join(adjacency_df, "id", "left"), "links")
    scores_df = pagerank(graph_df, iterations, damping, near=["room_type", "curve"])
    return scores_df.withColumnRenamed("id", "listing_id")


def alternatives_for_all_listings(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    max_price_increase_pct: Decimal = PRICE_MARGIN_PCT,
    max_distance_km: float = MAX_DISTANCE_KM,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Compute the top alternatives for every listing."""
    top_df = _load_market(spark, source).best_for_all(
        max_price_increase_pct, max_distance_km, n
    )
    return sinks.publish_table(top_df, output)


def recommendation_exposure_rank(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Score each listing's exposure by running PageRank on the recommendation graph."""
    return sinks.publish_table(
        compute_exposure_scores(_load_market(spark, source), iterations, damping),
        output,
    )


def _load_market(spark: SparkSession, source: Source) -> Market:
    return Market(
        Inputs.of(spark, source).located_listings("room_type", "price", "amenities")
    )
