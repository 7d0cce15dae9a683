"""Run the standard reports over one delivery, and finish them after a stop."""

import logging
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target

from staylens.errors import InvalidArgumentError
from staylens.jobs.guests import bookings
from staylens.jobs.hosts import income, portfolios
from staylens.jobs.markets import cities
from staylens.jobs.neighbourhoods.accuracy import assignment_accuracy
from staylens.jobs.neighbourhoods.profiles import neighbourhood_amenities
from staylens.jobs.quality.profiles import column_distinct_counts
from staylens.plans.staging import scratch_path
from staylens.sources import filesystem, schemas, sinks
from staylens.sources.inputs import Inputs, Source

_log = logging.getLogger(__name__)

Report = Callable[[SparkSession, Source, str], DataFrame]

_SUCCESS_MARKER = "_SUCCESS"
_GUEST_REVIEW_INPUTS = {"reviews": ["listing_id", "reviewer_id", "reviewer_name"]}
_BOUNDARY_INPUTS = {"boundaries": ["feature_pos", "neighbourhood", "geometry_json"]}
_LOCATION_COLUMNS = ["row_pos", "id", "latitude", "longitude"]

# Every report with the columns that it reads of each table.
REPORTS: dict[Report, dict[str, list[str]]] = {
    column_distinct_counts: {"listings": []},
    cities.city_count: {"listings": ["city"]},
    cities.city_names: {"listings": ["city"]},
    cities.city_avg_price: {"listings": ["city", "price"]},
    cities.city_room_type_avg_price: {"listings": ["city", "room_type", "price"]},
    cities.city_avg_reviews: {"listings": ["city", "reviews_per_month"]},
    cities.city_nights_booked: {"listings": ["city", "reviews_per_month"]},
    cities.city_annual_spend: {"listings": ["city", "reviews_per_month", "price"]},
    portfolios.listings_per_host: {"listings": ["id", "host_id"]},
    portfolios.multi_listing_host_pct: {"listings": ["host_id", "host_listings_count"]},
    income.top_hosts_by_income: {
        "listings": ["id", "city", "host_id", "host_name", "price"],
        "calendar": ["listing_id", "available"],
    },
    bookings.top_guests_by_city: {"listings": ["id", "city"], **_GUEST_REVIEW_INPUTS},
    bookings.top_spending_guest: {"listings": ["id", "price"], **_GUEST_REVIEW_INPUTS},
    assignment_accuracy: {
        "listings": _LOCATION_COLUMNS,
        "neighborhood_test": ["id", "neighbourhood"],
        **_BOUNDARY_INPUTS,
    },
    neighbourhood_amenities: {
        "listings": [*_LOCATION_COLUMNS, "amenities"],
        **_BOUNDARY_INPUTS,
    },
}


def run_all_reports(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    reports: tuple[str, ...] = (),
    at_once: int = 4,
) -> DataFrame:
    """Write the named reports, or all fifteen, each to its own folder; return their row counts.

    A report is written under ``_unfinished`` and moved into place when it is complete. Run again
    on the same output folder, the job produces only the reports that are not there yet.
    """
    inputs = Inputs.of(spark, source)
    folder = output or scratch_path(spark, "reports")
    chosen = _chosen(reports)
    pending = [
        report
        for report in chosen
        if not filesystem.exists(spark, f"{folder}/{report.__name__}/{_SUCCESS_MARKER}")
    ]
    for report in pending:
        for table, columns in REPORTS[report].items():
            schemas.require_columns(inputs.raw(table), table, columns)
    if len(pending) > 1:
        inputs.parse_once("listings")

    def finish(report: Report) -> DataFrame:
        if report in pending:
            _run_report(report, inputs, folder)
        written = sinks.read_text(spark, f"{folder}/{report.__name__}")
        return written.selectExpr(
            f"'{report.__name__}' AS report", "count(*) AS rows_written"
        )

    with ThreadPoolExecutor(at_once) as pool:
        # The later reports take longest, so they start first.
        runs = {
            report: pool.submit(inheritable_thread_target(spark)(finish), report)
            for report in reversed(chosen)
        }
    return reduce(DataFrame.union, (runs[report].result() for report in chosen))


def _chosen(names: tuple[str, ...]) -> list[Report]:
    known = {report.__name__: report for report in REPORTS}
    if unknown := [name for name in names if name not in known]:
        raise InvalidArgumentError(f"no such report: {', '.join(unknown)}")
    return [report for name, report in known.items() if name in names or not names]


def _run_report(report: Report, inputs: Inputs, folder: str) -> None:
    spark = inputs.spark
    target = f"{folder}/{report.__name__}"
    attempt = f"{folder}/_unfinished/{report.__name__}-{uuid.uuid4().hex[:12]}"
    report(spark, inputs, attempt)
    if not filesystem.exists(spark, f"{attempt}/{_SUCCESS_MARKER}"):
        filesystem.touch(spark, f"{attempt}/{_SUCCESS_MARKER}")
    if filesystem.exists(spark, target) and not filesystem.exists(
        spark, f"{target}/{_SUCCESS_MARKER}"
    ):
        # Left by a stop on a store that moves folders file by file; kept for inspection.
        filesystem.move(spark, target, f"{attempt}-interrupted")
    filesystem.move(spark, attempt, target)
    _log.info("finished %s", report.__name__)
