"""Price history and booking cancellations derived from repeated scrape observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.jobs.updates.upserts import (
    calendar_days,
    day_sightings,
    listing_sightings,
)
from staylens.operators.periods import build_state_periods
from staylens.plans.staging import stage_if_large
from staylens.sources import sinks
from staylens.sources.inputs import Inputs, Source

_MIN_TIMESTAMP_SQL = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def build_price_periods(observations: DataFrame) -> DataFrame:
    """Build validity periods for each listing's price; removing a listing closes its period.

    Observations of a listing with the same timestamp are deduplicated, keeping the latest update.
    """
    states = (
        observations.groupBy("id", "scraped_at")
        .agg(
            F.expr("max_by(removed, update_id) AS gone"),
            F.expr("max_by(if(removed, NULL, price), update_id) AS price"),
        )
        .selectExpr("id", "scraped_at", "struct(gone, price) AS state")
    )
    return (
        build_state_periods(states, "id", "scraped_at", "state")
        .filter("NOT state.gone")
        .selectExpr("id AS listing_id", "valid_from", "valid_to", "state.price")
    )


def compute_cancellations(
    listings: DataFrame, calendar: DataFrame, observations: DataFrame
) -> DataFrame:
    """Aggregate booked nights, cancellations and mean booking lead time by city.

    An observed night's initial state comes from the calendar, falling back to its first
    observation. Initially booked nights count as ``nights_held``: they can be cancelled, but their
    booking time is unknown. An available night that is booked, cancelled and rebooked counts as two
    bookings and one cancellation.
    """
    day_keys = ["listing_id", "date"]
    latest_availability = F.expr("max_by(available, update_id) AS available")
    deduplicated = stage_if_large(
        observations.groupBy(*day_keys, "scraped_at").agg(latest_availability),
        "sighted",
    )
    initial_states = calendar_days(calendar).join(
        deduplicated.select(day_keys).distinct(), day_keys, "left_semi"
    )
    states = deduplicated.union(
        initial_states.selectExpr(*day_keys, _MIN_TIMESTAMP_SQL, "available")
    )
    periods = build_state_periods(
        states.withColumn("night", F.struct(*day_keys)),
        "night",
        "scraped_at",
        "available",
    )
    lead_days_sql = "if(available, 0, datediff(night.date, date(valid_from)))"
    return (
        periods.groupBy("night")
        .agg(
            F.expr("int(NOT min_by(available, valid_from)) AS held"),
            F.expr("count_if(NOT available) AS taken"),
            F.expr("count_if(NOT available AND valid_to IS NOT NULL) AS cancelled"),
            F.expr(
                f"sum({lead_days_sql}) - min_by({lead_days_sql}, valid_from) AS lead_days"
            ),
        )
        .groupBy(F.expr("night.listing_id AS id"))
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("held", "taken", "cancelled", "lead_days")
            )
        )
        .filter("taken > 0")
        .join(listings, "id")
        .groupBy("city")
        .agg(
            F.expr("sum(held) AS nights_held"),
            F.expr("sum(taken - held) AS nights_booked"),
            F.expr("sum(cancelled) AS nights_cancelled"),
            F.expr("sum(cancelled) / sum(taken) AS cancellation_rate"),
            F.expr("try_divide(sum(lead_days), sum(taken - held)) AS mean_lead_days"),
        )
    )


def listing_price_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build each listing's price history from the listing updates."""
    observations = listing_sightings(
        Inputs.of(spark, source).raw("listing_updates"), "price"
    )
    return sinks.publish_table(build_price_periods(observations), output)


def city_cancellations(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Report booking lead time and cancellation rate by city."""
    inputs = Inputs.of(spark, source)
    observations = day_sightings(inputs.raw("calendar_updates"))
    metrics = compute_cancellations(
        inputs.listings("city"), inputs.calendar(), observations
    )
    return sinks.publish_table(metrics, output)
