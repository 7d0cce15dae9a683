import datetime
import random
from decimal import Decimal

import pytest

from staylens.errors import InvalidArgumentError, UnknownListingError
from staylens.jobs.alternatives import single
from staylens.jobs.alternatives.catalogue import (
    alternatives_for_all_listings,
    recommendation_exposure_rank,
)
from staylens.jobs.alternatives.evaluation import stale_alternatives_audit
from staylens.jobs.alternatives.market import Market
from staylens.jobs.alternatives.requests import (
    OFFER_COLUMNS,
    alternative_listings_batch,
    request_validation,
)
from staylens.sources.inputs import Inputs
from tests.comparing import assert_matches_definition, assert_same_rows
from tests.operators.graphs import power_iteration
from tests.shuffles import collect_shuffles
from tests.tables import START, listing, write_tables


@pytest.fixture(scope="module")
def street(tmp_path_factory) -> str:
    listings = [
        listing(1),
        listing(2, price="$115.00", amenities="{TV}"),
        listing(3, price="$115.01"),
        listing(4, latitude="10.01"),
        listing(5, latitude="10.02"),
        listing(6, room_type="private room"),
        listing(7, amenities="{}"),
        listing(8, price=""),
    ]
    calendar = [
        {"listing_id": 2, "date": "2016-12-15", "available": "t"},
        {"listing_id": 4, "date": "2016-12-15", "available": "f"},
    ]
    return write_tables(
        tmp_path_factory.mktemp("street"), listings=listings, calendar=calendar
    )


@pytest.fixture(scope="module")
def crowd(tmp_path_factory) -> str:
    """Write a skewed dataset: identical listings with different calendars, plus varied listings."""
    rng = random.Random(8)
    listings = [listing(listing_id) for listing_id in range(0, 600, 3)] + [
        listing(
            listing_id,
            latitude=f"{rng.gauss(10, 0.002):.6f}",
            price=str(rng.randrange(80, 130)),
            amenities=",".join(rng.sample(["TV", "Wifi", "Desk", "Lift", "Pool"], 3)),
        )
        for listing_id in range(1, 1500, 3)
    ]
    calendar = [
        {"listing_id": row["id"], "date": f"2016-12-0{day}", "available": "t"}
        for row in listings
        for day in (1, 2, 3)
        if rng.random() < 0.1 * day
    ]
    requests = [
        {
            "request_id": request_id,
            "requested_at": START,
            "listing_id": rng.choice(listings)["id"],
            "date": rng.choice([None, datetime.date(2016, 12, rng.randint(1, 4))]),
            "max_price_increase_pct": Decimal(rng.choice([-5, 0, 10])),
            "max_distance_km": rng.choice([0, 0.1, 2]),
            "n": rng.choice([1, 2, 5]),
        }
        for request_id in range(150)
    ]
    folder = tmp_path_factory.mktemp("crowd")
    return write_tables(folder, listings=listings, calendar=calendar, requests=requests)


def test_ranks_alternatives_and_applies_exact_price_limit(spark, street):
    result_df = single.alternative_listings(
        spark, street, date=None, max_price_increase_pct=15
    )
    assert [row.listing_id for row in result_df.collect()] == [4, 2, 7]


def test_date_filter_requires_available_calendar_row(spark, street):
    result_df = single.alternative_listings(
        spark, street, listing_id=7, max_price_increase_pct=15
    )
    assert_same_rows(result_df, [(2, "Home 2", 0, 0.0, 115.0)])


def test_map_export_narrowing_is_opt_in(spark, street):
    request = {
        "date": datetime.date(2016, 12, 15),
        "max_price_increase_pct": 15.9,
        "n": 1,
    }
    full_df = single.alternatives_map_export(spark, street, **request)
    narrowed_df = single.alternatives_map_export(spark, street, **request, narrow=True)
    assert_same_rows(full_df.select("id"), [(1,), (2,), (4,), (7,)])
    assert_same_rows(narrowed_df.select("id"), [(2,)])


@pytest.mark.parametrize(
    "job",
    [
        single.alternative_listings,
        single.alternatives_map_export,
        single.anchor_listing_export,
    ],
)
def test_rejects_unknown_anchor_listing(spark, street, job):
    with pytest.raises(UnknownListingError, match="99"):
        job(spark, street, listing_id=99)


def test_rejects_anchor_listing_without_price(spark, street):
    with pytest.raises(InvalidArgumentError, match="no readable price"):
        single.alternative_listings(spark, street, listing_id=8)


def test_skew_optimizations_preserve_results(spark, crowd, either_size):
    inputs = Inputs(spark, crowd)
    market = Market(inputs.listings(*OFFER_COLUMNS), inputs.calendar(), crowd_size=15)
    result_df = market.answer(inputs.typed("requests"))
    assert_matches_definition(result_df, alternative_listings_batch, crowd)
    assert_matches_definition(
        market.best_for_all(), alternatives_for_all_listings, crowd
    )


def test_all_listings_job_ranks_without_shuffling_candidate_pairs(
    spark, as_if_large, tmp_path
):
    rng = random.Random(3)
    listings = [
        listing(
            i,
            latitude=f"{rng.gauss(i % 40, 0.005):.6f}",
            longitude=f"{rng.gauss(20, 0.005):.6f}",
        )
        for i in range(1200)
    ]
    listings += [listing(None), listing(5, price="1"), listing(2000, latitude=None)]
    listings += [listing(i, room_type=None, amenities=None) for i in (2001, 2002, 2002)]
    folder = write_tables(tmp_path, listings=listings)
    result_df = alternatives_for_all_listings(spark, folder)
    assert_matches_definition(result_df, alternatives_for_all_listings, folder)
    assert sum(
        shuffle.rows for shuffle in collect_shuffles(lambda: result_df)
    ) < 4 * len(listings)


def test_batch_shuffles_only_top_n_candidates_per_request(spark, tmp_path):
    rng = random.Random(9)
    listings = [
        listing(
            i,
            latitude=f"{rng.gauss(i % 20 + 1, 0.005):.6f}",
            longitude=f"{rng.gauss(20, 0.005):.6f}",
        )
        for i in range(1000)
    ]
    requests = [
        {
            "request_id": i,
            "requested_at": START,
            "listing_id": i if i % 50 < 49 else None,
            "date": rng.choice([None, datetime.date(2016, 12, 1)]),
            "max_price_increase_pct": Decimal(10),
            "max_distance_km": rng.choice([None, 0, 0.5, 2, 2, 5]) if i > 1 else 2,
            "n": {0: 200, 1: 5000}.get(i, 2),
        }
        for i in range(1000)
    ]
    nights = [
        {"listing_id": i, "date": "2016-12-01", "available": "t"}
        for i in range(0, 1000, 3)
    ]
    folder = write_tables(
        tmp_path, listings=listings, calendar=nights, requests=requests + requests[:50]
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        result_df = alternative_listings_batch(spark, folder)
        assert_matches_definition(result_df, alternative_listings_batch, folder)
        shuffles = collect_shuffles(lambda: alternative_listings_batch(spark, folder))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert max(shuffle.rows for shuffle in shuffles) < 3 * len(requests)


def test_batch_is_empty_when_all_requests_are_invalid(spark, either_size, tmp_path):
    requests = [{"request_id": 1, "requested_at": START, "listing_id": 1}]
    folder = write_tables(
        tmp_path, listings=[listing(1)], calendar=[], requests=requests
    )
    assert alternative_listings_batch(spark, folder).isEmpty()


def test_empty_market_has_no_alternatives(spark, either_size, tmp_path):
    folder = write_tables(tmp_path, listings=[listing(1, price=None)])
    assert alternatives_for_all_listings(spark, folder).isEmpty()


def test_rejected_requests_are_quarantined(spark, odd_folder, tmp_path):
    status_df = request_validation(spark, odd_folder, str(tmp_path / "out"))
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert "max_distance_km" in quarantine_df.columns
    assert_same_rows(
        quarantine_df.select(status_df.columns), status_df.filter("status <> 'valid'")
    )


def test_exposure_rank_matches_pagerank_of_alternatives_graph(spark, odd_folder):
    anchors_df = (
        Inputs(spark, odd_folder).located_listings("price").filter("price IS NOT NULL")
    )
    adjacency = {row.id: [] for row in anchors_df.collect()}
    for row in alternatives_for_all_listings(spark, odd_folder).collect():
        adjacency[row.anchor_id].append(row.listing_id)
    scores_df = recommendation_exposure_rank(spark, odd_folder)
    assert_same_rows(scores_df, power_iteration(adjacency, 20).items())


def test_updates_after_the_last_request_are_not_shuffled(spark, tmp_path):
    request = {
        "request_id": 1,
        "requested_at": START,
        "listing_id": 1,
        "date": datetime.date(2016, 12, 15),
        "max_price_increase_pct": Decimal(10),
        "max_distance_km": 2,
        "n": 5,
    }
    night = {"date": "2016-12-15", "available": "t"}
    updates = [
        {"update_id": i, "scraped_at": START + datetime.timedelta(hours=i)}
        for i in range(500)
    ]
    folder = write_tables(
        tmp_path,
        listings=[listing(listing_id) for listing_id in (1, 2, 3, 4)],
        calendar=[night | {"listing_id": listing_id} for listing_id in (2, 3, 4)],
        requests=[request, request],
        listing_updates=[row | {"listing_id": 2, "removed": True} for row in updates],
        calendar_updates=[
            row | night | {"listing_id": 3, "available": "f"} for row in updates
        ],
    )
    assert_same_rows(stale_alternatives_audit(spark, folder), [(1, 3, 1, 1, 0, 1)])
    shuffles = collect_shuffles(lambda: stale_alternatives_audit(spark, folder))
    assert sum(shuffle.rows for shuffle in shuffles) < len(updates)
