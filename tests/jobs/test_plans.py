"""Check that query plan optimizations are applied and preserve results."""

import random

from staylens.jobs.hosts.income import host_income
from staylens.jobs.quality.duplicates import (
    find_duplicate_groups,
    duplicate_listing_groups,
)
from staylens.sources.inputs import Inputs
from tests.comparing import assert_matches_definition
from tests.tables import listing, write_tables


def test_booked_filter_is_pushed_down_to_calendar_scan(spark, odd_folder):
    plan = (
        host_income(spark, odd_folder)._jdf.queryExecution().executedPlan().toString()
    )
    assert "EqualTo(available,f)" in plan


def test_blocking_on_rare_amenities_finds_all_duplicates(spark, tmp_path):
    rng = random.Random(5)
    templates = [rng.sample(range(90), rng.randint(1, 25)) for _ in range(30)]
    listings = [
        listing(
            i,
            host_id=1 if i < 380 else 2,
            latitude=f"{rng.gauss(10, 0.0004):.6f}",
            amenities=",".join(
                f"a{n}" for n in rng.choice(templates) if rng.random() < 0.9
            ),
        )
        for i in range(400)
    ] + [listing(i, latitude=f"{rng.gauss(10, 0.0002):.6f}") for i in range(400, 500)]
    folder = write_tables(tmp_path, listings=listings)
    df = Inputs(spark, folder).located_listings("host_id", "room_type", "amenities")
    assert_matches_definition(
        find_duplicate_groups(df, busy=50), duplicate_listing_groups, folder
    )
