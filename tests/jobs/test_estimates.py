"""Check that sample and sketch estimates stay within their error bounds of the exact values."""

import math

import pytest

from staylens.jobs.guests.trends import (
    approx_city_guest_counts,
    estimate_distinct_guests,
)
from staylens.jobs.hosts.dominance import approx_dominant_hosts, find_dominant_hosts
from staylens.jobs.ingest.samples import sample_linked_tables, sample_listings
from staylens.jobs.markets.occupancy import sampled_city_booked_nights
from staylens.jobs.quality.profiles import approx_column_distinct_counts
from staylens.sources.inputs import Inputs
from tests.comparing import assert_matches_definition, run_reference_query


def is_close_count(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_distinct_counts_are_within_error_bounds(spark, any_folder):
    estimates = approx_column_distinct_counts(spark, any_folder).collect()
    assert len(estimates) == 27
    for table, column, estimate in estimates:
        query = f"SELECT count(DISTINCT coalesce({column}::VARCHAR, '')) FROM {table}"
        assert is_close_count(
            estimate, run_reference_query(any_folder, query)[0][0]
        ), column


def test_guest_count_sketches_are_mergeable(spark, any_folder, tmp_path):
    query = """SELECT city, year(date) AS y, count(DISTINCT reviewer_id)
        FROM first_rows JOIN typed_reviews ON listing_id = id
        WHERE date IS NOT NULL AND reviewer_id IS NOT NULL GROUP BY CUBE (city, y)"""
    exact = {row[:2]: row[2] for row in run_reference_query(any_folder, query)}
    result_df = approx_city_guest_counts(spark, any_folder, str(tmp_path / "out"))
    sketches_df = spark.read.parquet(str(tmp_path / "out" / "sketches"))
    for df in (result_df, estimate_distinct_guests(sketches_df.union(sketches_df))):
        estimates = {row[:2]: row[2] for row in df.collect()}
        assert estimates.keys() == exact.keys()
        assert all(is_close_count(estimates[key], exact[key]) for key in exact)


def test_approx_dominant_hosts_are_within_error_bounds(spark, any_folder):
    query = """SELECT city, host_id, count(*), sum(count(*)) OVER (PARTITION BY city)
        FROM first_rows JOIN reviews ON listing_id = id
        WHERE host_id IS NOT NULL GROUP BY city, host_id"""
    estimates = {
        row[:2]: row for row in approx_dominant_hosts(spark, any_folder).collect()
    }
    for city, host_id, bookings, total in run_reference_query(any_folder, query):
        if row := estimates.pop((city, host_id), None):
            assert row.city_bookings == total
            assert abs(row.approx_bookings - bookings) <= total / 100 <= bookings
        else:
            assert bookings < total / 50
    assert not estimates


def test_finds_dominant_hosts_when_cardinality_exceeds_sketch_capacity(spark):
    host_expr = (
        "CASE WHEN id % 50 = 0 THEN -1 WHEN id % 125 = 1 THEN -2 ELSE id END AS host_id"
    )
    listings_df = spark.range(50_000).selectExpr("id", "'Alpha' AS city", host_expr)
    (row,) = find_dominant_hosts(
        listings_df, spark.range(50_000).toDF("listing_id")
    ).collect()
    assert (row.host_id, row.approx_bookings) == (-1, pytest.approx(1000, abs=250))


def test_sampled_booked_nights_are_within_error_bounds(spark, any_folder):
    query = """SELECT city, count(available)
        FROM first_rows LEFT JOIN calendar ON listing_id = id AND available = 'f' GROUP BY city"""
    exact = dict(run_reference_query(any_folder, query))
    estimates = sampled_city_booked_nights(spark, any_folder).collect()
    assert {row.city for row in estimates} == exact.keys()
    for city, sampled, estimated in estimates:
        assert estimated == 10 * sampled
        assert abs(estimated - exact[city]) <= 15 * math.sqrt(exact[city]) + 30


def test_row_sample_is_deterministic_for_seed(spark, sample_folder):
    total = Inputs(spark, sample_folder).raw("listings").count()
    sample = sample_listings(spark, sample_folder).collect()
    assert abs(len(sample) - total / 10) <= 1.5 * math.sqrt(total) + 3
    assert sample == sample_listings(spark, sample_folder).collect()
    assert sample != sample_listings(spark, sample_folder, seed=8).collect()
    assert sample_listings(spark, sample_folder, fraction=1).count() == total


def test_linked_sample_writes_all_tables_with_source_schemas(
    spark, odd_folder, tmp_path
):
    output = str(tmp_path / "sample")
    sample_linked_tables(spark, odd_folder, output)
    resampled_df = sample_linked_tables(spark, output, fraction=1)
    assert_matches_definition(resampled_df, sample_linked_tables, odd_folder)
    sampled_inputs = Inputs(spark, output)
    source_inputs = Inputs(spark, odd_folder)
    for table in ("listings", "reviews", "calendar", "neighborhood_test"):
        assert sampled_inputs.raw(table).schema == source_inputs.raw(table).schema
