"""Find alternatives to a single anchor listing and export them for a map.

The anchor row is collected first, so the search reduces to a filter on literals and a top-n.
If no listing id is given, the jobs default to the lowest id with a price and coordinates.
"""

import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from staylens.errors import InvalidArgumentError, UnknownListingError
from staylens.functions import sphere
from staylens.jobs.alternatives.market import (
    DEFAULT_TOP_N,
    MAX_DISTANCE_KM,
    PRICE_MARGIN_PCT,
)
from staylens.sources import sinks
from staylens.sources.inputs import HAS_POSITION, Inputs, Source

DEFAULT_NIGHT = datetime.date(2016, 12, 15)

_COMPARISON_COLUMNS = (
    "row_pos",
    "id",
    "room_type",
    "price",
    "latitude",
    "longitude",
    "amenities",
)
_MAP_COLUMNS = ("id", "name", "price", "beds", "square_feet", "latitude", "longitude")


def find_anchor(listing_rows: DataFrame, listing_id: int | None = None) -> Row | None:
    """Return the given listing, defaulting to the lowest id with a price and coordinates, if any."""
    if listing_id is None:
        is_usable = F.expr(
            f"min_by(price IS NOT NULL AND {HAS_POSITION}, row_pos) AS usable"
        )
        listings = listing_rows.groupBy("id").agg(is_usable)
        (listing_id,) = listings.filter("usable").agg(F.min("id")).first()
        if listing_id is None:
            return None
    anchor = listing_rows.filter(F.col("id") == listing_id).orderBy("row_pos").first()
    if anchor is None:
        raise UnknownListingError(f"there is no listing with the id {listing_id}")
    return anchor


def find_candidates(
    anchor: Row | None,
    listing_rows: DataFrame,
    max_price_increase_pct: Decimal = PRICE_MARGIN_PCT,
    max_distance_km: float = MAX_DISTANCE_KM,
    whole_ceiling: bool = False,
) -> DataFrame:
    """Return rows with the anchor's room type that are within the distance and price limits.

    The anchor itself is not excluded. Adds ``distance`` and ``number_of_common_amenities``.
    ``whole_ceiling`` truncates the maximum price to an integer.
    """
    if not 0 <= max_distance_km < float("inf"):
        raise InvalidArgumentError(
            f"the distance must be 0 or more, not {max_distance_km}"
        )
    if anchor is None:
        return listing_rows.limit(0).selectExpr(
            "*", "0D AS distance", "0 AS number_of_common_amenities"
        )
    if None in (anchor.price, anchor.latitude, anchor.longitude):
        raise InvalidArgumentError(
            f"listing {anchor.id} has no readable price or position"
        )

    max_price = anchor.price * (100 + Decimal(str(max_price_increase_pct))) / 100
    distance = sphere.distance_km(
        f"{anchor.latitude!r}D", f"{anchor.longitude!r}D", "latitude", "longitude"
    )
    common_count = F.size(
        F.array_intersect("amenities", F.lit(anchor.amenities).cast("array<string>"))
    )
    return (
        listing_rows.filter(F.col("room_type") == anchor.room_type)
        .filter(F.col("price") <= (int(max_price) if whole_ceiling else max_price))
        .withColumns({"distance": distance, "number_of_common_amenities": common_count})
        .filter(F.col("distance") <= max_distance_km)
    )


def alternative_listings(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    listing_id: int | None = None,
    date: datetime.date | None = DEFAULT_NIGHT,
    max_price_increase_pct: Decimal = PRICE_MARGIN_PCT,
    max_distance_km: float = MAX_DISTANCE_KM,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Recommend the top alternatives to a listing, optionally filtered by availability on a date.

    Candidates are ranked by most shared amenities, then shortest distance, then lowest id.
    """
    inputs = Inputs.of(spark, source)
    listing_rows = inputs.typed("listings", "name", *_COMPARISON_COLUMNS)
    anchor = find_anchor(listing_rows, listing_id)
    candidates = find_candidates(
        anchor, listing_rows, max_price_increase_pct, max_distance_km
    )
    if anchor:
        candidates = candidates.filter(f"id <> {anchor.id}")
    # Deduplicate by id after filtering, so full rows are shuffled only for the few candidates.
    first_positions = listing_rows.groupBy("id").agg(
        F.expr("min(row_pos) AS first_pos")
    )
    candidates = candidates.join(first_positions, "id").filter("row_pos = first_pos")
    top_matches = _best(_filter_available_on(candidates, inputs, date), n).selectExpr(
        "id AS listing_id",
        "name AS listing_name",
        "number_of_common_amenities",
        "distance",
        "price",
    )
    order = [F.desc("number_of_common_amenities"), "distance", "listing_id"]
    return sinks.publish_file(top_matches, output, order, separator=sinks.TAB)


def alternatives_map_export(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    listing_id: int | None = None,
    date: datetime.date | None = None,
    max_price_increase_pct: Decimal = PRICE_MARGIN_PCT,
    max_distance_km: float = MAX_DISTANCE_KM,
    n: int | None = None,
    narrow: bool = False,
) -> DataFrame:
    """Export every candidate alternative to a listing, with its coordinates, for a map.

    All listing rows, including the anchor's, are checked against an integer price ceiling. The job
    accepts the same parameters as ``alternative_listings``, but a map shows all candidates, so
    ``date`` and ``n`` apply only when ``narrow`` is set.
    """
    inputs = Inputs.of(spark, source)
    anchor = find_anchor(inputs.typed("listings", *_COMPARISON_COLUMNS), listing_id)
    listing_rows = inputs.typed("listings", *_MAP_COLUMNS, "room_type", "amenities")
    candidates = find_candidates(
        anchor,
        listing_rows,
        max_price_increase_pct,
        max_distance_km,
        whole_ceiling=True,
    )
    if narrow:
        candidates = _filter_available_on(candidates, inputs, date)
        candidates = candidates if n is None else _best(candidates, n)
    score_columns = ("number_of_common_amenities", "distance")
    order = [F.desc("number_of_common_amenities"), "distance", "id"]
    return sinks.publish_file(
        candidates.select(*_MAP_COLUMNS, *score_columns),
        output,
        order,
        score_columns,
        sinks.TAB,
    )


def anchor_listing_export(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    listing_id: int | None = None,
) -> DataFrame:
    """Export the anchor listing's rows for display alongside its alternatives."""
    listing_rows = Inputs.of(spark, source).typed("listings", "row_pos", *_MAP_COLUMNS)
    anchor = find_anchor(listing_rows, listing_id)
    anchor_rows = listing_rows.filter(f"id = {anchor.id}" if anchor else "false")
    return sinks.publish_file(anchor_rows, output, ["row_pos"], ["row_pos"], sinks.TAB)


def _filter_available_on(
    candidates: DataFrame, inputs: Inputs, date: datetime.date | None
) -> DataFrame:
    if date is None:
        return candidates
    available_ids = (
        inputs.calendar(date)
        .filter("available")
        .selectExpr("listing_id AS id")
        .distinct()
    )
    return candidates.join(available_ids, "id", "left_semi")


def _best(candidates: DataFrame, n: int) -> DataFrame:
    if n < 1:
        raise InvalidArgumentError(f"n must be at least 1, not {n}")
    return candidates.orderBy(
        F.desc("number_of_common_amenities"), "distance", "id"
    ).limit(n)
