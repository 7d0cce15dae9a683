"""Distinguish nights blocked by the host from paid nights.

The calendar only records that a night is unavailable, and the income reports treat all such nights
as paid. Real bookings, however, produce reviews and gaps between stays. A run of unavailable nights
that is far longer than the listing's demand can explain is classified as blocked.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.figures import NIGHTS_PER_STAY, REVIEW_RATE, StayModel
from staylens.jobs import nights
from staylens.sources import sinks
from staylens.sources.inputs import Inputs, Source

# Clamp demand: a listing without reviews may be new, and even the busiest has occasional vacancies.
_MIN_DEMAND = 0.05
_MAX_DEMAND = 0.9


def score_unavailable_runs(
    listings: DataFrame,
    calendar: DataFrame,
    reviews: DataFrame,
    significance: float = 0.002,
    stay_model: StayModel = StayModel(),
) -> DataFrame:
    """Score each run of unavailable nights by the probability of bookings producing one that long.

    ``demand`` is last year's occupancy rate, estimated from the listing's reviews. A paid run ends
    after a night if the stay ends (probability ``1 / nights_per_stay``) and no new guest arrives
    (probability ``1 - demand``). Only nights beyond the minimum stay lower the resulting ``chance``.
    A run with ``chance`` below ``significance`` is flagged as ``blocked`` and earns no ``income``.
    """
    demand = stay_model.nights("coalesce(reviews, 0)") / 365
    continuation_prob_sql = f"1 - (1 - demand) / {stay_model.nights_per_stay}"
    excess_nights_sql = "greatest(nights - greatest(minimum_nights, 1), 0)"
    return (
        listings.join(nights.count_last_year_reviews(reviews), "id", "left")
        .withColumn(
            "demand",
            F.least(F.greatest(demand, F.lit(_MIN_DEMAND)), F.lit(_MAX_DEMAND)),
        )
        .join(nights.find_booked_runs(calendar), "id")
        .selectExpr("*", f"pow({continuation_prob_sql}, {excess_nights_sql}) AS chance")
        .selectExpr("*", f"chance < {significance} AS blocked")
        .selectExpr(
            "id AS listing_id",
            "first_night",
            "nights",
            "demand",
            "chance",
            "blocked",
            "if(NOT blocked AND price > 0, price * nights, 0) AS income",
        )
    )


def blocked_night_detection(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    significance: float = 0.002,
    review_rate: float = REVIEW_RATE,
    nights_per_stay: float = NIGHTS_PER_STAY,
) -> DataFrame:
    """Classify every run of unavailable nights as paid or as blocked by the host."""
    inputs = Inputs.of(spark, source)
    runs = score_unavailable_runs(
        inputs.listings("price", "minimum_nights"),
        inputs.calendar(),
        inputs.typed("reviews", "listing_id", "date"),
        significance,
        StayModel(review_rate, nights_per_stay),
    )
    return sinks.publish_table(runs, output)
