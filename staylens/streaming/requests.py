"""Process a stream of requests for alternative listings."""

from pyspark.sql import DataFrame, SparkSession

from staylens.jobs.alternatives.market import Market
from staylens.jobs.alternatives.requests import (
    OFFER_COLUMNS,
    REQUEST_COLUMNS,
    get_anchor_statuses,
    with_request_status,
)
from staylens.plans.staging import stage
from staylens.sources import schemas, sinks
from staylens.sources.inputs import Source
from staylens.streaming.runner import StreamRun


def stream_alternatives(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    inbox: str | None = None,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Answer each request exactly once, even if late or duplicated, and quarantine invalid ones."""
    run = StreamRun(spark, source, output, inbox, files_per_batch, follow)
    listings = stage(run.inputs.listings(*OFFER_COLUMNS), "listings")
    market = Market(listings, run.inputs.calendar())
    anchor_statuses = get_anchor_statuses(listings)
    answers_table = run.table("answers")
    rejected_table = run.table("rejected")
    requests = schemas.typed(
        run.rows("requests"), "requests", *REQUEST_COLUMNS, "requested_at"
    )

    def apply_batch(batch_df: DataFrame, version: int) -> None:
        requests_with_status = stage(
            with_request_status(batch_df, anchor_statuses), "requests"
        )
        rejected_table.put(requests_with_status.filter("status <> 'valid'"), version)
        answers_table.put(market.answer(requests_with_status), version)

    run.process(requests.dropDuplicates(["request_id"]), apply_batch)
    return sinks.cast_decimals_to_double(answers_table.read())
