"""Batch-process requests for alternative listings. Duplicate requests are counted once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.jobs.alternatives.market import VALID_PARAMETERS_SQL, Market
from staylens.operators.joins import lookup_join
from staylens.operators.nearby import join_within_distance
from staylens.plans.staging import stage, stage_if_large
from staylens.sources import sinks
from staylens.sources.inputs import HAS_POSITION, Inputs, Source

REQUEST_COLUMNS = (
    "request_id",
    "listing_id",
    "date",
    "max_price_increase_pct",
    "max_distance_km",
    "n",
)
OFFER_COLUMNS = ("name", "room_type", "price", "latitude", "longitude", "amenities")


def get_anchor_statuses(listings_df: DataFrame) -> DataFrame:
    """Return each ``listing_id`` with an ``anchor_status`` of no_price, no_position or valid."""
    status_sql = f"""CASE
        WHEN price IS NULL THEN 'no_price'
        WHEN NOT ({HAS_POSITION}) THEN 'no_position'
        ELSE 'valid' END"""
    return listings_df.selectExpr("id AS listing_id", f"{status_sql} AS anchor_status")


def with_request_status(requests_df: DataFrame, statuses_df: DataFrame) -> DataFrame:
    """Add ``status``: bad_parameters, unknown_listing, no_price, no_position or valid."""
    status_sql = f"""CASE
        WHEN NOT {VALID_PARAMETERS_SQL} THEN 'bad_parameters'
        ELSE coalesce(anchor_status, 'unknown_listing') END"""
    return lookup_join(requests_df, statuses_df, ["listing_id"], "left").selectExpr(
        *requests_df.columns, f"{status_sql} AS status"
    )


def compute_nearby_supply(requests_df: DataFrame, listings_df: DataFrame) -> DataFrame:
    """Count other listings within each valid request's radius, with their min and mean distance.

    Listings are pre-aggregated by coordinates, and requests are deduplicated by coordinates and
    radius, so neither co-located listings nor frequently requested anchors increase join fan-out.
    """
    coord_cols = ["latitude", "longitude"]
    area_keys = [*coord_cols, "max_distance_km"]
    listings_df = stage_if_large(listings_df, "located")
    anchors_df = listings_df.filter("price IS NOT NULL").selectExpr(
        "id AS listing_id", *coord_cols
    )
    valid_df = lookup_join(
        requests_df.filter(VALID_PARAMETERS_SQL), anchors_df, ["listing_id"]
    )
    valid_df = stage(valid_df.select("request_id", *area_keys), "requests")
    search_areas_df = valid_df.groupBy(area_keys).agg(F.expr("min(request_id) AS id"))
    location_counts_df = listings_df.groupBy(coord_cols).agg(
        F.expr("count(*) AS listings")
    )
    is_anchor_location = "latitude = other_latitude AND longitude = other_longitude"
    supply_df = (
        join_within_distance(search_areas_df, location_counts_df, "max_distance_km")
        .selectExpr("*", f"other_listings - if({is_anchor_location}, 1, 0) AS others")
        .groupBy("id", *area_keys)
        .agg(
            F.expr("sum(others) AS neighbours"),
            F.expr("min(if(others > 0, distance, NULL)) AS nearest_km"),
            F.expr("try_divide(sum(others * distance), sum(others)) AS mean_km"),
        )
    )
    return lookup_join(valid_df, supply_df, area_keys).select(
        "request_id", "neighbours", "nearest_km", "mean_km"
    )


def count_shortfalls(
    requests_df: DataFrame, listings_df: DataFrame, results_df: DataFrame
) -> DataFrame:
    """Count valid, partly answered and unanswered requests by the anchor listing's city."""
    result_counts_df = results_df.groupBy("request_id").agg(F.expr("count(*) AS found"))
    anchors_df = listings_df.filter(f"price IS NOT NULL AND {HAS_POSITION}").select(
        "id", "city"
    )
    return (
        requests_df.filter(VALID_PARAMETERS_SQL)
        .join(result_counts_df, "request_id", "left")
        .groupBy(F.expr("listing_id AS id"))
        .agg(
            F.expr("count(*) AS requests"),
            F.expr("count_if(found < n) AS partly_answered"),
            F.expr("count_if(found IS NULL) AS unanswered"),
        )
        .join(anchors_df, "id")
        .groupBy("city")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("requests", "partly_answered", "unanswered")
            )
        )
    )


def request_validation(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Validate requests and report the reason for each rejection.

    Writes every request's status to ``statuses`` and the full rejected records to ``quarantine``.
    """
    sinks.require_new_path(spark, output)
    inputs = Inputs.of(spark, source)
    statuses_df = get_anchor_statuses(inputs.listings("price", "latitude", "longitude"))
    validation_df = with_request_status(
        _load_requests(inputs, "requested_at"), statuses_df
    )
    if output:
        validation_df = stage_if_large(validation_df, "requests")
        sinks.write_table(
            validation_df.filter("status <> 'valid'"), f"{output}/quarantine"
        )
    summary_df = validation_df.select("request_id", "listing_id", "status")
    return sinks.publish_table(summary_df, output and f"{output}/statuses")


def listings_within_radius(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Measure listing supply within each request's radius, ignoring room type, price and date."""
    inputs = Inputs.of(spark, source)
    supply_df = compute_nearby_supply(
        _load_requests(inputs), inputs.located_listings("price")
    )
    return sinks.publish_table(supply_df, output)


def alternative_listings_batch(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Recommend alternatives for each request using its date, price margin, radius and limit."""
    inputs = Inputs.of(spark, source)
    market = Market(inputs.listings(*OFFER_COLUMNS), inputs.calendar())
    return sinks.publish_table(market.answer(_load_requests(inputs)), output)


def city_unmet_requests(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Count requests with too few or no alternatives per city to identify supply shortages."""
    inputs = Inputs.of(spark, source)
    listings_df = stage(inputs.listings("city", *OFFER_COLUMNS), "listings")
    requests_df = _load_requests(inputs)
    results_df = Market(listings_df, inputs.calendar()).answer(requests_df)
    return sinks.publish_table(
        count_shortfalls(requests_df, listings_df, results_df), output
    )


def _load_requests(inputs: Inputs, *extra_columns: str) -> DataFrame:
    return inputs.typed("requests", *REQUEST_COLUMNS, *extra_columns).distinct()
