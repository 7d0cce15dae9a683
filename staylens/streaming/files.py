"""Streaming aggregations over tab-separated files that land in a folder."""

from pyspark.sql import DataFrame, SparkSession

from staylens.functions.figures import rounded_ratio
from staylens.jobs.ingest.files import read_typed_records
from staylens.sources import sinks
from staylens.sources.delimited import Delivery
from staylens.sources.inputs import Source
from staylens.streaming.runner import StreamRun


def stream_listing_files(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    inbox: str | None = None,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Update the average price per city as listings_ files land in the inbox or source folder.

    The stream contains only the paths of new files. Each micro-batch reads them as a ``Delivery``,
    parsing each file with its own header, and writes malformed lines to ``quarantine``.
    """
    run = StreamRun(spark, source, output, inbox, files_per_batch, follow)
    totals_table = run.table("city_prices", "city")
    quarantine_table = run.table("quarantine")
    avg_price = rounded_ratio("price_sum", "priced").alias("avg_booking_price")

    def apply_batch(batch_df: DataFrame, version: int) -> None:
        delivery = Delivery.from_files(spark, [row.path for row in batch_df.collect()])
        quarantine_table.put(delivery.malformed(), version)
        increments = read_typed_records(
            delivery, "listings", ["city", "price"]
        ).selectExpr(
            "city",
            "1L AS listing_rows",
            "if(price IS NULL, 0L, 1L) AS priced",
            "cast(price AS decimal(28,2)) AS price_sum",
        )
        totals_table.add(increments, version, avg_price)

    run.process(run.file_paths("listings_*"), apply_batch)
    return sinks.cast_decimals_to_double(
        totals_table.read().drop("priced", "price_sum")
    )
