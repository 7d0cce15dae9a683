"""Per-listing calendar and review aggregates shared by many jobs.

Each function pre-aggregates its input to roughly one row per listing, so listings with a
disproportionate number of rows do not skew downstream joins. All outputs name the listing key
``id``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions import daysets


def count_booked_nights(calendar: DataFrame) -> DataFrame:
    """Count booked rows per listing as ``nights``. Duplicate rows count as separate units."""
    booked = calendar.filter("NOT available").selectExpr("listing_id AS id")
    return booked.groupBy("id").agg(F.expr("count(*) AS nights"))


def build_day_bitmaps(calendar: DataFrame) -> DataFrame:
    """Compute ``booked`` and ``free`` day bitmaps and ``booked_rows`` per listing and ``block``."""
    return (
        calendar.filter("listing_id IS NOT NULL AND available IS NOT NULL")
        .groupBy(
            F.expr("listing_id AS id"), daysets.day_block_index("date").alias("block")
        )
        .agg(
            daysets.day_bitmap_agg("date", "NOT available").alias("booked"),
            daysets.day_bitmap_agg("date", "available").alias("free"),
            F.expr("count_if(NOT available) AS booked_rows"),
        )
        # Drop rows with a null date. Filtering on the date itself would parse every date twice.
        .filter("(booked | free) <> 0")
    )


def find_booked_runs(calendar: DataFrame) -> DataFrame:
    """Find all maximal runs of consecutive booked days, as ``first_night`` and ``nights``.

    A day counts as booked if at least one row marks it booked and no row marks it available.
    """
    blocks = build_day_bitmaps(calendar).selectExpr(
        "id", "block", "booked & ~free AS taken"
    )
    starts = daysets.explode_days(
        blocks.repartition("id"), "block", "taken & ~shiftleft(taken, 1)"
    )
    # Gaps and islands: parts of a run that spans blocks share the count of preceding unbooked days.
    run_id_sql = "day + nights - sum(nights) OVER (PARTITION BY id ORDER BY day)"
    return (
        starts.select("id", "day", daysets.run_length("taken", "day").alias("nights"))
        .selectExpr("*", f"{run_id_sql} AS run")
        .groupBy("id", "run")
        .agg(
            F.expr("date_from_unix_date(min(day)) AS first_night"),
            F.expr("int(sum(nights)) AS nights"),
        )
        .drop("run")
    )


def count_last_year_reviews(reviews: DataFrame) -> DataFrame:
    """Count ``reviews`` per listing over the 365 days ending on the latest date in the table."""
    max_date = reviews.agg(F.max("date")).scalar()
    recent = reviews.filter(F.datediff(max_date, "date") < 365).selectExpr(
        "listing_id AS id"
    )
    return recent.groupBy("id").agg(F.expr("count(*) AS reviews"))
