"""Streaming aggregations over reviews that may be duplicated or arrive late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.joins import lookup_join
from staylens.operators.ranking import top_dense_ranks
from staylens.plans.staging import stage
from staylens.sources import schemas, sinks
from staylens.sources.inputs import Source
from staylens.streaming.runner import StreamRun


def stream_city_monthly_bookings(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    inbox: str | None = None,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Aggregate bookings and spending per city and month from a deduplicated review stream."""
    run = StreamRun(spark, source, output, inbox, files_per_batch, follow)
    listings = stage(run.inputs.listings("city", "price"), "listings")
    totals_table = run.table("monthly_bookings", "city", "month_start")
    booking_columns = ("listing_id", "review_id", "reviewer_id", "date")
    reviews = schemas.typed(run.rows("reviews"), "reviews", *booking_columns)

    def apply_batch(batch_df: DataFrame, version: int) -> None:
        monthly_totals = (
            batch_df.selectExpr(
                "listing_id AS id", "trunc(date, 'MONTH') AS month_start"
            )
            .groupBy("id", "month_start")
            .agg(F.expr("count(*) AS bookings"))
            .join(listings, "id")
            .groupBy("city", "month_start")
            .agg(
                F.expr("sum(bookings) AS bookings"),
                F.expr("sum(bookings * price) AS amount_spent"),
            )
        )
        # Staging consumes the batch exactly once, which the state store requires even on a retry.
        totals_table.add(stage(monthly_totals, "monthly"), version)

    run.process(
        reviews.dropna(subset=["listing_id", "date"]).dropDuplicates(), apply_batch
    )
    return sinks.cast_decimals_to_double(totals_table.read())


def stream_top_guests(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    levels: int = 3,
    inbox: str | None = None,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Update each city's top guests by booking count as reviews arrive.

    Counts are stored for all guests: when two top counts become tied, a guest whose count has not
    changed can move into the top ``levels`` dense ranks. Only then are all of a city's guests
    reloaded. Otherwise a batch ranks only the previous top guests and the guests it updated.
    """
    run = StreamRun(spark, source, output, inbox, files_per_batch, follow)
    listings = run.inputs.listings("city").withColumnRenamed("id", "listing_id")
    city_lookup = stage(listings.filter("city <> ''"), "cities")
    seen_table = run.table("seen_reviews", "city", "reviewer_id", "review_id")
    counts_table = run.table("guest_bookings", "city", "reviewer_id")
    leaders_table = run.table("leaders", "city", "reviewer_id")
    booking_columns = ("listing_id", "reviewer_id", "review_id")
    reviews = schemas.typed(run.rows("reviews"), "reviews", *booking_columns)

    def apply_batch(batch_df: DataFrame, version: int) -> None:
        new_reviews = seen_table.put_unseen(
            lookup_join(batch_df, city_lookup, ["listing_id"]).drop("listing_id"),
            version,
        )
        counts_table.add(
            new_reviews.selectExpr("city", "reviewer_id", "1L AS bookings"), version
        )
        updated_counts = counts_table.rows_with(
            new_reviews.select("city", "reviewer_id"), version
        )
        previous_leaders = (
            leaders_table.read(version - 1) if version > 1 else updated_counts.limit(0)
        )
        grouped_by_guest = previous_leaders.union(updated_counts).groupBy(
            "city", "reviewer_id"
        )
        candidates = stage(
            grouped_by_guest.agg(F.expr("max(bookings) AS bookings")), "contenders"
        )
        reloaded_counts = counts_table.rows_with(
            _find_cities_to_rerank(previous_leaders, candidates, levels), version
        )
        new_leaders = top_dense_ranks(
            candidates.union(reloaded_counts).distinct(), ["city"], "bookings", levels
        )
        leaders_table.replace(new_leaders.drop("rank"), version)

    run.process(reviews.dropna(), apply_batch)
    return leaders_table.read()


def _find_cities_to_rerank(
    previous_leaders: DataFrame, candidates: DataFrame, levels: int
) -> DataFrame:
    """Return the cities where a count below the previous cutoff may now reach the top ranks."""
    cutoffs = previous_leaders.groupBy("city").agg(
        F.expr("min(bookings) AS floor"), F.expr("count(DISTINCT bookings) AS taken")
    )
    return (
        candidates.select("city", "bookings")
        .distinct()
        .join(cutoffs.filter(f"taken = {levels}"), "city")
        .groupBy("city")
        .agg(F.expr("count_if(bookings >= floor) AS remaining"))
        .filter(f"remaining < {levels}")
        .select("city")
    )
