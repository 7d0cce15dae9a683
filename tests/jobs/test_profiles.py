"""Check that listing amenity sets stay on the executors and are not broadcast."""

import re

import pytest

from staylens.jobs.neighbourhoods import profiles
from tests.comparing import assert_matches_definition
from tests.tables import box, listing, polygon, write_tables


@pytest.fixture
def town(tmp_path) -> str:
    return write_tables(
        tmp_path,
        listings=[listing(i, amenities=f"TV,Extra {i % 4}") for i in range(40)],
        boundaries=[
            {"neighbourhood": "Centre", "geometry_json": polygon(box(19, 9, 21, 11))}
        ],
    )


def get_id_join_strategies(df) -> list[str]:
    return re.findall(
        r"(\w+Join) \[id#", df._jdf.queryExecution().sparkPlan().toString()
    )


def test_distinctive_amenities_avoids_broadcast_join(spark, town, monkeypatch):
    join_strategies = []
    original_fn = profiles.distinctive_amenities

    def record_join_strategies(assigned_df, *args):
        join_strategies.extend(get_id_join_strategies(assigned_df))
        return original_fn(assigned_df, *args)

    monkeypatch.setattr(profiles, "distinctive_amenities", record_join_strategies)
    job = profiles.neighbourhood_distinctive_amenities
    assert_matches_definition(job(spark, town), job, town)
    assert join_strategies == ["SortMergeJoin"]


def test_neighbourhood_amenities_avoids_broadcast_join(spark, town):
    amenities_df = profiles.neighbourhood_amenities(spark, town)
    assert_matches_definition(amenities_df, profiles.neighbourhood_amenities, town)
    assert get_id_join_strategies(amenities_df) == ["SortMergeJoin"]
