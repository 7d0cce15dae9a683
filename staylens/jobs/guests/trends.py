"""Bookings and guests per city over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.figures import SKETCH_BITS
from staylens.operators.joins import lookup_join
from staylens.plans.staging import scratch_path, stage_if_large
from staylens.sources import sinks
from staylens.sources.inputs import Inputs, Source


def compute_booking_trend(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute monthly bookings, new guests, running total and prior-year bookings per city."""
    bookings = stage_if_large(
        _get_dated_bookings(listings, reviews).selectExpr(
            "city", "reviewer_id", "trunc(date, 'MONTH') AS month_start"
        ),
        "bookings",
    )
    first_visits = (
        bookings.filter("reviewer_id IS NOT NULL")
        .groupBy("city", "reviewer_id")
        .agg(F.expr("min(month_start) AS month_start"))
    )
    events = bookings.selectExpr("city", "month_start", "false AS is_first").union(
        first_visits.selectExpr("city", "month_start", "true")
    )
    # The windows run after aggregation, on just one row per city and month.
    monthly_window = (
        "PARTITION BY city ORDER BY year(month_start) * 12 + month(month_start)"
    )
    prior_year_window = f"{monthly_window} RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING"
    return (
        events.groupBy("city", "month_start")
        .agg(
            F.expr("count_if(NOT is_first) AS bookings"),
            F.expr("count_if(is_first) AS new_guests"),
        )
        .selectExpr(
            "*",
            f"sum(bookings) OVER ({monthly_window}) AS bookings_to_date",
            f"coalesce(sum(bookings) OVER ({prior_year_window}), 0) AS bookings_year_before",
        )
    )


def build_guest_sketches(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of guest ids per ``city`` and ``review_year``."""
    return (
        _get_dated_bookings(listings, reviews.filter("reviewer_id IS NOT NULL"))
        .groupBy("city", F.expr("year(date) AS review_year"))
        .agg(F.expr(f"hll_sketch_agg(reviewer_id, {SKETCH_BITS}) AS sketch"))
    )


def estimate_distinct_guests(sketches: DataFrame) -> DataFrame:
    """Estimate distinct guests per city and year; a null in either column marks a total.

    Sketches from several deliveries can be combined without double-counting guests.
    """
    return sketches.cube("city", "review_year").agg(
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_guests")
    )


def city_booking_trend(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Report monthly bookings and first-time guests per city, with a year-over-year comparison."""
    return sinks.publish_table(
        compute_booking_trend(*_tables(Inputs.of(spark, source))), output
    )


def approx_city_guest_counts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write guest sketches per city and year, then estimate all totals from the sketches alone."""
    sinks.require_new_path(spark, output)
    output_dir = output or scratch_path(spark, "guest-counts")
    sketches = build_guest_sketches(*_tables(Inputs.of(spark, source)))
    stored_sketches = sinks.write_table(sketches, f"{output_dir}/sketches")
    return sinks.publish_table(
        estimate_distinct_guests(stored_sketches), output and f"{output}/estimates"
    )


def _get_dated_bookings(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    listing_cities = listings.selectExpr("id AS listing_id", "city")
    return lookup_join(
        reviews.filter("date IS NOT NULL"), listing_cities, ["listing_id"]
    )


def _tables(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    return inputs.listings("city"), inputs.typed(
        "reviews", "listing_id", "reviewer_id", "date"
    )
