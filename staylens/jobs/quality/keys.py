"""Audit null, orphaned and duplicate keys, which cause reports to drop or duplicate rows."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions import daysets
from staylens.sources import schemas, sinks
from staylens.sources.inputs import Inputs, Source


def count_key_violations(
    listing_rows: DataFrame, reviews: DataFrame, calendar: DataFrame, labels: DataFrame
) -> DataFrame:
    """Count total rows, null and orphaned listing ids, and duplicate keys in each table."""
    tables = dict(
        zip(schemas.LISTING_ID_COLUMNS, (listing_rows, reviews, calendar, labels))
    )
    duplicate_counts = {
        "listings": _count_duplicate_rows(listing_rows, "id"),
        "reviews": _count_duplicate_rows(reviews, "review_id"),
        "calendar": _count_duplicate_days(calendar),
        "neighborhood_test": _count_duplicate_rows(labels, "id"),
    }
    return _count_listing_id_violations(tables).join(
        _union_tables(duplicate_counts), "table_name"
    )


def key_integrity_audit(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Count null, orphaned and duplicate keys in listings, reviews, calendar and labels."""
    inputs = Inputs.of(spark, source)
    violations = count_key_violations(
        inputs.typed("listings", "id"),
        inputs.typed("reviews", "listing_id", "review_id"),
        inputs.typed("calendar", "listing_id", "date"),
        inputs.typed("neighborhood_test", "id"),
    )
    return sinks.publish_table(violations, output)


def _union_tables(tables: dict[str, DataFrame]) -> DataFrame:
    tagged = (
        df.selectExpr(f"'{name}' AS table_name", "*") for name, df in tables.items()
    )
    return reduce(DataFrame.union, tagged)


def _count_listing_id_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Count null and orphaned listing ids with one group-by instead of three anti-joins."""
    listing_ids = {
        name: df.selectExpr(f"{schemas.LISTING_ID_COLUMNS[name]} AS id")
        for name, df in tables.items()
    }
    violations_sql = ", ".join(
        f"""struct(
            '{name}' AS table_name,
            coalesce(sum({name}), 0) AS total_rows,
            coalesce(sum(if(id IS NULL, {name}, 0)), 0) AS null_id_rows,
            coalesce(sum(if(id IS NOT NULL AND listings = 0, {name}, 0)), 0) AS orphan_rows)"""
        for name in tables
    )
    return (
        _union_tables(listing_ids)
        .groupBy("id")
        .agg(*(F.expr(f"count_if(table_name = '{name}') AS {name}") for name in tables))
        .selectExpr(f"array({violations_sql}) AS faults")
        .selectExpr("inline(faults)")
    )


def _count_duplicate_rows(df: DataFrame, key: str) -> DataFrame:
    return df.selectExpr(f"count({key}) - count(DISTINCT {key}) AS surplus_rows")


def _count_duplicate_days(calendar: DataFrame) -> DataFrame:
    return (
        calendar.filter("listing_id IS NOT NULL")
        .groupBy("listing_id", daysets.day_block_index("date"))
        .agg(
            F.expr("count(date) AS dated_rows"),
            daysets.day_bitmap_agg("date").alias("days"),
        )
        .selectExpr("coalesce(sum(dated_rows - bit_count(days)), 0) AS surplus_rows")
    )
