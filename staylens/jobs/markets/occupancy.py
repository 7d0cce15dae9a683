"""City-level occupancy and demand metrics computed from calendar data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.figures import NIGHTS_PER_STAY, REVIEW_RATE, StayModel
from staylens.jobs import nights
from staylens.operators.sampling import DEFAULT_SEED, sample_rows
from staylens.sources import sinks
from staylens.sources.inputs import Inputs, Source


def compute_monthly_occupancy(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute booked and available row counts, occupancy rate and income per city and month."""
    monthly_counts = calendar.groupBy(
        F.expr("listing_id AS id"), F.expr("trunc(date, 'MONTH') AS month_start")
    ).agg(
        F.expr("count_if(date IS NOT NULL AND NOT available) AS booked"),
        F.expr("count_if(date IS NOT NULL AND available) AS free"),
    )
    return (
        monthly_counts.filter("booked + free > 0")
        .join(listings, "id")
        .groupBy("city", "month_start")
        .agg(
            F.expr("sum(booked) AS booked_nights"),
            F.expr("sum(free) AS free_nights"),
            F.expr("sum(booked) / (sum(booked) + sum(free)) AS occupancy"),
            F.expr("sum(booked * if(price > 0, price, 0)) AS income"),
        )
    )


def count_runs_by_length(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count runs of consecutive booked nights and distinct listings per city and run length."""
    return (
        nights.find_booked_runs(calendar)
        .groupBy("id", "nights")
        .agg(F.expr("count(*) AS runs"))
        .join(listings, "id")
        .groupBy("city", "nights")
        .agg(F.expr("sum(runs) AS runs"), F.expr("count(*) AS listings"))
    )


def estimate_demand(
    listings: DataFrame,
    reviews: DataFrame,
    calendar: DataFrame,
    stay_model: StayModel = StayModel(),
) -> DataFrame:
    """Estimate annual nights per city from reported review rates, review counts and calendars."""
    calendar_estimates = (
        nights.build_day_bitmaps(calendar)
        .groupBy("id")
        .agg(
            F.expr(
                "365 * sum(booked_rows) / sum(bit_count(booked | free)) AS calendar_nights"
            )
        )
    )
    return (
        listings.join(nights.count_last_year_reviews(reviews), "id", "left")
        .join(calendar_estimates, "id", "left")
        .groupBy("city")
        .agg(
            stay_model.nights("12 * coalesce(sum(reviews_per_month), 0)").alias(
                "nights_from_rate"
            ),
            stay_model.nights("coalesce(sum(reviews), 0)").alias("nights_from_reviews"),
            F.expr("coalesce(sum(calendar_nights), 0) AS nights_from_calendar"),
        )
    )


def city_monthly_occupancy(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Report occupancy and income per city and month from the calendar."""
    inputs = Inputs.of(spark, source)
    occupancy = compute_monthly_occupancy(
        inputs.listings("city", "price"), inputs.calendar()
    )
    return sinks.publish_table(occupancy, output)


def booked_stay_lengths(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Report the distribution of booked run lengths per city to check the assumed stay length."""
    inputs = Inputs.of(spark, source)
    return sinks.publish_table(
        count_runs_by_length(inputs.listings("city"), inputs.calendar()), output
    )


def demand_estimate_comparison(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    review_rate: float = REVIEW_RATE,
    nights_per_stay: float = NIGHTS_PER_STAY,
) -> DataFrame:
    """Compare the review-rate estimate of annual nights with review and calendar data."""
    inputs = Inputs.of(spark, source)
    estimates = estimate_demand(
        inputs.listings("city", "reviews_per_month"),
        inputs.typed("reviews", "listing_id", "date"),
        inputs.calendar(),
        StayModel(review_rate, nights_per_stay),
    )
    return sinks.publish_table(estimates, output)


def sampled_city_booked_nights(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    fraction: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate booked nights per city from a calendar sample for a quick preview."""
    inputs = Inputs.of(spark, source)
    sample = sample_rows(
        inputs.typed("calendar", "listing_id", "available"), fraction, seed
    )
    estimate_sql = (
        f"bigint(round(try_divide(sampled_nights, {fraction}))) AS estimated_nights"
    )
    preview = (
        inputs.listings("city")
        .join(nights.count_booked_nights(sample), "id", "left")
        .groupBy("city")
        .agg(F.expr("coalesce(sum(nights), 0) AS sampled_nights"))
        .selectExpr("*", estimate_sql)
    )
    return sinks.publish_table(preview, output)
