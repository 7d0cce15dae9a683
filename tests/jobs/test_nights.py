import datetime

from staylens.jobs.nights import find_booked_runs
from tests.comparing import assert_same_rows


def epoch_day_to_date(epoch_day: int) -> datetime.date:
    return datetime.date(1970, 1, 1) + datetime.timedelta(epoch_day)


def test_finds_booked_runs_at_and_across_64_day_block_boundaries(spark):
    runs = [
        (start, nights)
        for start in (-65, -1, 0, 1, 63)
        for nights in (1, 63, 64, 65, 200)
    ]
    rows = [
        (listing_id, epoch_day_to_date(epoch_day), epoch_day == start + nights)
        for listing_id, (start, nights) in enumerate(runs)
        for epoch_day in range(start, start + nights + 2)
    ]
    expected = [
        run
        for listing_id, (start, nights) in enumerate(runs)
        for run in [
            (listing_id, epoch_day_to_date(start), nights),
            (listing_id, epoch_day_to_date(start + nights + 1), 1),
        ]
    ]
    calendar_df = spark.createDataFrame(
        rows, "listing_id bigint, date date, available boolean"
    )
    assert_same_rows(find_booked_runs(calendar_df), expected)
