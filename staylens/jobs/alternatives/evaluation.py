"""Evaluate the quality of recommended alternatives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions import sphere
from staylens.jobs.alternatives.market import MAX_DISTANCE_KM, PRICE_MARGIN_PCT, Market
from staylens.jobs.alternatives.requests import OFFER_COLUMNS, REQUEST_COLUMNS
from staylens.jobs.updates.upserts import day_sightings, listing_sightings
from staylens.operators.joins import lookup_join, prefix_columns
from staylens.operators.ordering import number_rows
from staylens.operators.periods import state_as_of
from staylens.plans.staging import stage, stage_if_large
from staylens.sources import sinks
from staylens.sources.inputs import Inputs, Source


def compute_staleness(
    results_df: DataFrame, listing_updates_df: DataFrame, calendar_updates_df: DataFrame
) -> DataFrame:
    """Count each request's recommendations by their status as of ``requested_at``.

    The first matching status applies: ``removed``, ``booked``, ``dearer`` (price increased), or
    otherwise ``still_good``.
    """
    offer_history_df = listing_updates_df.groupBy(
        F.expr("id AS listing_id"), F.expr("scraped_at AS at")
    ).agg(F.expr("max_by(struct(removed, price), update_id) AS offer"))
    availability_df = calendar_updates_df.groupBy(
        "listing_id", "date", F.expr("scraped_at AS at")
    ).agg(F.expr("max_by(available, update_id) AS available"))
    as_of_df = results_df.selectExpr(
        "request_id", "listing_id", "date", "price", "requested_at AS at"
    )
    as_of_df = state_as_of(
        as_of_df, offer_history_df, ["listing_id"], "at", "offer"
    ).selectExpr(
        "request_id",
        "listing_id",
        "date",
        "at",
        "offer.removed",
        "offer.price > price AS dearer",
    )
    as_of_df = state_as_of(
        as_of_df, availability_df, ["listing_id", "date"], "at", "available"
    )
    status_sql = """CASE
        WHEN removed THEN 'removed'
        WHEN NOT available THEN 'booked'
        WHEN dearer THEN 'dearer'
        ELSE 'still_good' END"""
    statuses = ("removed", "booked", "dearer", "still_good")
    return as_of_df.groupBy("request_id").agg(
        F.expr("count(*) AS answers"),
        *(
            F.expr(f"count_if({status_sql} = '{status}') AS {status}")
            for status in statuses
        ),
    )


def count_guest_transitions(listings_df: DataFrame, reviews_df: DataFrame) -> DataFrame:
    """Count how often a guest's next new listing was a candidate alternative to the previous one.

    Returns ``city``, ``anchor_id``, ``listing_id`` and ``moves``. A visit is dated by the guest's
    earliest review of the listing, with ties broken by listing id.
    """
    attributes_df = listings_df.select(
        "id", "city", "room_type", "price", "latitude", "longitude"
    )
    first_visits_df = (
        reviews_df.dropna()
        .groupBy("reviewer_id", F.expr("listing_id AS id"))
        .agg(F.expr("min(date) AS date"))
    )
    # Self-join on a global row number to find the next visit without partitioning by guest.
    sort_keys = ["reviewer_id", "date", "id"]
    visits_df = number_rows(
        lookup_join(first_visits_df, attributes_df, ["id"]), sort_keys, "step"
    )
    next_visits_df = prefix_columns(
        visits_df.withColumn("step", F.expr("step - 1")), keep=["step"]
    )
    return (
        visits_df.join(next_visits_df, "step")
        .filter("reviewer_id = other_reviewer_id AND room_type = other_room_type")
        .filter(f"other_price * 100 <= price * (100 + {PRICE_MARGIN_PCT})")
        .filter(sphere.distance_km() <= MAX_DISTANCE_KM)
        .groupBy("city", F.expr("id AS anchor_id"), F.expr("other_id AS listing_id"))
        .agg(F.expr("count(*) AS moves"))
    )


def stale_alternatives_audit(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Count recommended listings that were removed, booked or more expensive by request time."""
    inputs = Inputs.of(spark, source)
    requests_df = inputs.typed("requests", *REQUEST_COLUMNS, "requested_at").distinct()
    requests_df = stage_if_large(requests_df, "requests")
    results_df = Market(inputs.listings(*OFFER_COLUMNS), inputs.calendar()).answer(
        requests_df
    )
    # Updates scraped after the latest request cannot affect any result.
    max_requested_at = requests_df.agg(F.max("requested_at")).scalar()
    is_within_cutoff = F.isnull("scraped_at") | (
        F.col("scraped_at") <= max_requested_at
    )
    audit_df = compute_staleness(
        results_df.join(
            requests_df.select("request_id", "date", "requested_at"), "request_id"
        ),
        listing_sightings(inputs.raw("listing_updates"), "price").filter(
            is_within_cutoff
        ),
        day_sightings(inputs.raw("calendar_updates")).filter(is_within_cutoff),
    )
    return sinks.publish_table(audit_df, output)


def alternatives_backtest(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Backtest the recommender on guests' next stays against a distance-only baseline.

    Per city, ``moves`` counts guest transitions, ``hits`` counts those to a top-20 alternative,
    and ``nearest_hits`` counts those to one of the 20 nearest candidates.
    """
    inputs = Inputs.of(spark, source)
    listings_df = stage(
        inputs.listings("city", *OFFER_COLUMNS).drop("name"), "listings"
    )
    reviews_df = inputs.typed("reviews", "listing_id", "reviewer_id", "date")
    transitions_df = scored_df = stage(
        count_guest_transitions(listings_df, reviews_df), "moves"
    )
    baseline_df = listings_df.withColumn(
        "amenities", F.expr("cast(array() AS array<string>)")
    )
    for metric, offers_df in {"hits": listings_df, "nearest_hits": baseline_df}.items():
        top_df = Market(offers_df).best_for_all(
            among=transitions_df.selectExpr("anchor_id AS id").distinct()
        )
        recommended_df = top_df.selectExpr(
            "anchor_id", "listing_id", f"true AS {metric}"
        )
        scored_df = scored_df.join(recommended_df, ["anchor_id", "listing_id"], "left")
    totals_df = scored_df.groupBy("city").agg(
        F.expr("sum(moves) AS moves"),
        F.expr("sum(if(hits, moves, 0)) AS hits"),
        F.expr("sum(if(nearest_hits, moves, 0)) AS nearest_hits"),
    )
    return sinks.publish_table(totals_df, output)
