"""Test that a stream restarted between writes produces the same result as an uninterrupted run."""

import pytest

from staylens.catalog import JOBS
from staylens.errors import InvalidArgumentError
from staylens.streaming.files import stream_listing_files
from staylens.streaming.reviews import stream_city_monthly_bookings, stream_top_guests
from tests.tables import listing, write_rows, write_tables


def test_guest_can_leave_and_reenter_top_ranks(spark, tmp_path):
    source = write_tables(tmp_path / "tables", listings=[listing(1)])
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def ingest_and_get_top_guests(*reviews: tuple[int, int]) -> set[int]:
        rows = [
            {"listing_id": 1, "reviewer_id": reviewer_id, "review_id": review_id}
            for reviewer_id, review_id in reviews
        ]
        write_rows(inbox / f"{len(list(inbox.iterdir()))}.parquet", "reviews", rows)
        result = stream_top_guests(
            spark, source, str(tmp_path / "out"), levels=2, inbox=str(inbox)
        )
        return {row.reviewer_id for row in result.collect()}

    assert ingest_and_get_top_guests((7, 1), (8, 1), (8, 2), (9, 1), (9, 2)) == {
        7,
        8,
        9,
    }
    assert ingest_and_get_top_guests((9, 3), (7, 1)) == {8, 9}
    assert ingest_and_get_top_guests((8, 3)) == {7, 8, 9}


def make_reviews(*review_ids: int) -> list[dict]:
    return [
        {"listing_id": 1, "review_id": review_id, "date": "2016-05-05"}
        for review_id in review_ids
    ]


def test_resumed_stream_reads_new_source_files(spark, tmp_path):
    source = write_tables(tmp_path / "tables", listings=[listing(1)])
    reviews_dir = tmp_path / "tables" / "reviews.parquet"
    output = str(tmp_path / "out")
    reviews_dir.mkdir()
    write_rows(reviews_dir / "1.parquet", "reviews", make_reviews(1, 2))
    assert stream_city_monthly_bookings(spark, source, output).first().bookings == 2
    write_rows(reviews_dir / "2.parquet", "reviews", make_reviews(2, 3, 4))
    assert stream_city_monthly_bookings(spark, source, output).first().bookings == 4


def test_resumed_stream_rejects_modified_single_file_source(spark, tmp_path):
    source = write_tables(
        tmp_path / "tables", listings=[listing(1)], reviews=make_reviews(1)
    )
    stream_city_monthly_bookings(spark, source, str(tmp_path / "out"))
    write_tables(tmp_path / "tables", reviews=make_reviews(1, 2))
    with pytest.raises(InvalidArgumentError, match="cannot be followed"):
        stream_city_monthly_bookings(spark, source, str(tmp_path / "out"))


@pytest.mark.parametrize(
    "name",
    [
        "stream_alternatives",
        "stream_city_monthly_bookings",
        "stream_listing_files",
        "stream_top_guests",
    ],
)
def test_empty_inbox_returns_no_rows(spark, odd_folder, tmp_path, name):
    assert JOBS[name](spark, odd_folder, inbox=str(tmp_path)).count() == 0
