"""Load tab-separated files into typed tables and audit line counts.

Given an output directory, a load writes its table as ``<table>.parquet`` so that other jobs can use
the directory as a source. Lines with the wrong number of fields are written to ``quarantine``.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from staylens.plans.staging import scratch_path
from staylens.sources import schemas, sinks
from staylens.sources.delimited import Delivery
from staylens.sources.inputs import Inputs, Source

LISTING_COLUMNS = (
    "id",
    "name",
    "city",
    "room_type",
    "price",
    "reviews_per_month",
    "host_id",
    "host_name",
    "host_listings_count",
    "latitude",
    "longitude",
    "amenities",
    "beds",
    "square_feet",
)

# Maps each table to its filename prefix and the columns to cast.
_DELIVERY_TABLES = {
    "listings": ("listings_", LISTING_COLUMNS),
    "reviews": ("reviews_", tuple(schemas.TABLE_SCHEMAS["reviews"])),
    "calendar": ("calendar_", tuple(schemas.TABLE_SCHEMAS["calendar"])),
    "neighborhood_test": ("labels_", tuple(schemas.TABLE_SCHEMAS["neighborhood_test"])),
}


def read_typed_records(
    delivery: Delivery, table: str, columns: Sequence[str], keep_others: bool = False
) -> DataFrame:
    """Read records and cast ``columns`` to their schema types, leaving amenities as raw strings.

    ``keep_others`` includes all remaining source columns as strings and, for listings, each row's
    position in the delivery as ``row_pos``.
    """
    position_column = "row_pos" if keep_others and table == "listings" else None
    column_names = list(columns)
    if keep_others:
        column_names += [
            name
            for name in delivery.column_names()
            if name not in (*columns, position_column)
        ]
    raw_records = delivery.records(column_names, position_column)
    return raw_records.withColumns(
        {
            name: schemas.typed_column(raw_records, table, name)
            for name in columns
            if name != "amenities"
        }
    )


def scan_listings(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load the listings_ files, whose headers differ, into one typed table."""
    return _scan_table(Inputs.of(spark, source), "listings", output)


def scan_reviews(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load the reviews_ files into one typed table."""
    return _scan_table(Inputs.of(spark, source), "reviews", output)


def scan_calendar(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load the calendar_ files into one typed table."""
    return _scan_table(Inputs.of(spark, source), "calendar", output)


def scan_labels(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load the labels_ files, which contain hand-labelled neighbourhoods, into one typed table."""
    return _scan_table(Inputs.of(spark, source), "neighborhood_test", output)


def file_load_audit(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Audit a delivery's line counts and quarantine malformed lines.

    With ``strict`` the job fails on a malformed line before it writes anything.
    """
    sinks.require_new_path(spark, output)
    delivery = Inputs.of(spark, source).delivery()
    if strict:
        delivery.require_well_formed()
    if output:
        sinks.write_table(delivery.malformed(), f"{output}/quarantine")
    return sinks.publish_table(delivery.line_counts(), output and f"{output}/audit")


def load_delivery(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load all four tables into one directory that the reports can use as a source.

    Source columns are stored as raw strings, so reports give the same results on the tables as on
    the original files. Returns the number of loaded rows and quarantined lines for each table.
    """
    sinks.require_new_path(spark, output)
    inputs = Inputs.of(spark, source)
    output_dir = output or scratch_path(spark, "delivery")
    deliveries = [
        (table, inputs.delivery(prefix), names)
        for table, (prefix, names) in _DELIVERY_TABLES.items()
    ]
    counts = []
    for table, delivery, columns in deliveries:
        position_column = "row_pos" if table == "listings" else None
        records = delivery.records(delivery.column_names() or columns, position_column)
        loaded = sinks.write_table(records, f"{output_dir}/{table}.parquet")
        quarantined = sinks.write_table(
            delivery.malformed(), f"{output_dir}/quarantine/table={table}"
        )
        counts.append(
            loaded.selectExpr(
                f"'{table}' AS table_name", "count(*) AS rows_loaded"
            ).withColumn("lines_set_aside", quarantined.selectExpr("count(*)").scalar())
        )
    return reduce(DataFrame.union, counts)


def _scan_table(inputs: Inputs, table: str, output: str | None) -> DataFrame:
    sinks.require_new_path(inputs.spark, output)
    prefix, columns = _DELIVERY_TABLES[table]
    delivery = inputs.delivery(prefix)
    records = read_typed_records(delivery, table, columns, keep_others=bool(output))
    if output:
        sinks.write_table(delivery.malformed(), f"{output}/quarantine")
        records = sinks.write_table(records, f"{output}/{table}.parquet")
    return sinks.cast_decimals_to_double(records.select(*columns))
