"""Check jobs against hand-computed results. All data, including invalid values, is synthetic."""

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest

from staylens.catalog import JOBS
from tests.comparing import assert_same_rows
from tests.tables import START, box, listing, polygon, write_tables

# Distance spanned by 0.0001 degrees of latitude.
STEP_KM = 6371 * math.radians(0.0001)
HOURS = [START + timedelta(hours=hours) for hours in range(6)]
DECEMBER = date(2016, 12, 1)
JANUARY = date(2017, 1, 1)
ROOM, HOME = "Private room", "Entire home"


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def nights(*values: tuple) -> list[dict]:
    return rows("listing_id date available", *values)


def make_updates(columns: str, *values: tuple) -> list[dict]:
    return rows(f"update_id {columns}", *((n, *row) for n, row in enumerate(values)))


def make_requests(*values: tuple) -> list[dict]:
    columns = "request_id listing_id date max_price_increase_pct max_distance_km n"
    return [row | {"requested_at": HOURS[2]} for row in rows(columns, *values)]


TOWN_TABLES = {
    "listings": rows(
        "id host_id host_name host_listings_count city room_type price reviews_per_month"
        " latitude longitude amenities",
        (1, 1, "Ann", "2.0", " Alpha ", ROOM, "$100", "0.7", "10", "20", "{TV,Wifi}"),
        (2, 1, "ann", "3", "Alpha", ROOM, "$50", "1.4", "10.0001", "20", "{wifi,TV}"),
        (
            3,
            2,
            "Bo",
            "1",
            "Alpha",
            HOME,
            "$200",
            "",
            "10.005",
            "20",
            '{TV,"Tea/Coffee Set",tv}',
        ),
        (3, 2, "Bo", "1", "Alpha", HOME, "$100", "x", "50", "50", "{Pool}"),
        (None, 3, "Cy", "1.5", None, ROOM, "$0", "0.01", "91", "20", "{Pool}"),
        (4, None, None, "", "Beta", ROOM, "nan", "0.35", "10.02", "20", "{}"),
    ),
    "calendar": nights(
        *(
            (1, day, "f")
            for day in ("2016-12-30", "2016-12-31", "2016-12-31", "2017-01-01")
        ),
        *((listing_id, "2016-12-30", "f") for listing_id in (2, 3, 4, 99, None)),
        (1, "2017-01-02", "t"),
        (2, "2016-12-30", "t"),
        (2, "soon", "f"),
        (3, "2016-12-31", "F"),
    ),
    "reviews": rows(
        "listing_id review_id date reviewer_id reviewer_name",
        (1, 1, "2015-11-30", 7, "Gil"),
        (2, 2, "2016-11-01", 7, "Gil"),
        (2, 2, "2016-11-01", 7, "Gil"),
        (3, 3, "2016-11-02", 7, "gil"),
        (3, 4, "2016-11-30", 8, "Hal"),
        (3, 5, "lately", 8, "Hal"),
        (4, 6, "2016-10-05", None, None),
        (99, 7, "2016-10-05", 8, "Hal"),
        (None, None, "2016-10-05", 8, "Hal"),
    ),
    "boundaries": rows(
        "neighbourhood geometry_json",
        ("Old Town", polygon(box(19.99, 9.99, 20.01, 10.001))),
        ("Wide", polygon(box(19.9, 9.9, 20.1, 10.01))),
        ("Broken", None),
    ),
    "neighborhood_test": rows(
        "id neighbourhood",
        *[(1, "Old Town"), (1, "Old Town"), (2, "old town"), (3, ""), (4, "Old Town")],
        *[(99, "Wide"), (None, "Wide")],
    ),
    "requests": make_requests(
        *[(1, 1, None, Decimal(0), 1.0, 1)] * 2,
        (2, 1, None, Decimal(0), 0.0, 2),
        (3, 2, None, Decimal(100), 1.0, 5),
        (4, 4, None, Decimal(10), 9.0, 1),
    ),
    "listing_updates": make_updates(
        "listing_id scraped_at removed price",
        (2, HOURS[1], False, "50.0"),
        (2, HOURS[2], False, "70"),
        (2, HOURS[2], False, "60"),
        (2, HOURS[3], True, "60"),
        (2, HOURS[4], False, "ask"),
        (2, HOURS[0], False, "$50"),
        (1, HOURS[5], True, None),
    ),
    "calendar_updates": make_updates(
        "listing_id date scraped_at available",
        # Initially booked: one night is re-scraped unchanged, and one becomes available.
        (1, "2016-12-30", HOURS[0], "f"),
        (1, "2016-12-31", HOURS[0], "t"),
        # Initially available: booked, unchanged, cancelled and rebooked, with a 32-day lead time.
        *((1, "2017-01-02", hour, flag) for hour, flag in zip(HOURS, "fftf")),
        # Missing from the calendar, and already booked when first scraped.
        (4, "2017-03-01", HOURS[0], "f"),
    ),
}

OMITTED_COLUMNS = ("accommodates", "beds", "square_feet", "minimum_nights")

DELIVERY = {
    "file_lines": [
        {"file_name": name, "line_text": line}
        for name, lines in {
            "reviews_1": [
                "date\tlisting_id\tcomments",
                '2016-02-30\t2.0\t"a',
                "",
                "x",
                "\t\t\t",
            ],
            "reviews_2": ["review_id\tdate", "5\t2016-02-29", "review_id\tdate"],
            "labels_1": ["id\tneighbourhood", "1\t", "one\t Harbour"],
            "listings_1": ["id", "1"],
            "calendar_1": ["", "", "1"],
        }.items()
        for line in lines
    ]
}
PRICES = {1: "40", 2: "30", 3: "20", 4: "20", 5: "10"}
STAYS = {1: 4, 2: 3, 3: 2, 4: 2, 5: 1}

# Each case is (job name, input tables, expected rows).
SPECIAL_CASES = [
    (
        "top_hosts_by_income",
        {
            "listings": [
                listing(n, host_id=n, price=price) for n, price in PRICES.items()
            ],
            "calendar": nights(*((n, "2016-12-01", "f") for n in PRICES)),
        },
        [
            ("Alpha", host, "", income)
            for host, income in enumerate([40.0, 30.0, 20.0, 20.0], 1)
        ],
    ),
    (
        "top_guests_by_city",
        {
            "listings": [listing(1), listing(2, city=" ")],
            "reviews": rows(
                "listing_id reviewer_id",
                (2, 5),
                *((1, n) for n in STAYS for _ in range(STAYS[n])),
            ),
        },
        [
            ("Alpha", 1, "", 4),
            ("Alpha", 2, "", 3),
            ("Alpha", 3, "", 2),
            ("Alpha", 4, "", 2),
        ],
    ),
    (
        "top_spending_guest",
        {
            "listings": [listing(1)],
            "reviews": rows(
                "listing_id reviewer_id reviewer_name",
                *[(1, None, "A"), (1, 3, "A"), (1, 2, "a"), (1, 2, "Z")],
            ),
        },
        [(2, "Z", 100.0)],
    ),
    (
        "multi_listing_host_pct",
        {"listings": [listing(1, host_listings_count="2")]},
        [(100.0,)],
    ),
    ("listings_per_host", {"listings": [listing(1, host_id=None)]}, [(None,)]),
    (
        "price_outliers",
        {
            "listings": [
                listing(n, price=p) for n, p in enumerate("-5 10 15 20 35.01".split())
            ]
        },
        [(4, "Alpha", ROOM, 35.01, 10.0, 20.0)],
    ),
    (
        "listing_hotspots",
        {
            "listings": [
                listing(n, latitude=f"10.00{max(0, 2 * n - 16)}") for n in range(12)
            ]
        },
        [*((n, True, 0) for n in range(10)), (10, False, 0), (11, False, None)],
    ),
    (
        "amenity_price_premium",
        {
            "listings": [
                listing(1, price="150"),
                listing(2, price="50", amenities="{TV}"),
            ]
        },
        [("tv", 2, 1.0, None), ("wifi", 1, 1.5, 0.5)],
    ),
    (
        "neighbourhood_distinctive_amenities",
        {
            "listings": [listing(n) for n in range(5)]
            + [listing(n, latitude="10.005", amenities="{TV}") for n in range(5, 9)],
            "boundaries": TOWN_TABLES["boundaries"],
        },
        [(0, 1, "wifi", 5, 1.8), (0, 2, "tv", 5, 1.0)],
    ),
    (
        "stale_alternatives_audit",
        {
            "listings": [listing(n) for n in range(5)],
            "calendar": nights(*((n, "2017-01-01", "t") for n in range(5))),
            "requests": make_requests((1, 0, JANUARY, Decimal(0), 1.0, 9)),
            "listing_updates": make_updates(
                "listing_id scraped_at removed price",
                *[(1, HOURS[0], True, "500"), (2, HOURS[0], False, "500")],
                *[(3, HOURS[0], True, "500"), (3, HOURS[1], False, "100")],
            ),
            "calendar_updates": make_updates(
                "listing_id date scraped_at available",
                *[(1, "2017-01-01", HOURS[0], "f"), (2, "2017-01-01", HOURS[2], "f")],
                *[(3, "2017-01-02", HOURS[0], "f"), (4, "2017-01-01", HOURS[3], "f")],
            ),
        },
        [(1, 4, 1, 1, 0, 2)],
    ),
    (
        "alternatives_backtest",
        {
            "listings": [listing(0), listing(30, latitude="10.01")]
            + [listing(n, amenities="{}") for n in range(1, 21)],
            "reviews": rows(
                "reviewer_id listing_id date",
                *[(7, 0, "2016-01-01"), (7, 30, "2016-01-02"), (7, 0, "2016-01-03")],
            ),
        },
        [("Alpha", 1, 1, 0)],
    ),
    (
        "scan_reviews",
        DELIVERY,
        [(2, None, None, None, "", '"a'), (None, 5, date(2016, 2, 29), None, "", "")],
    ),
    ("scan_labels", DELIVERY, [(1, ""), (None, " Harbour")]),
    (
        "file_load_audit",
        DELIVERY,
        [
            ("reviews_1", 3, 1, 0, 1, 1, 1),
            ("reviews_2", 2, 1, 1, 0, 0, 0),
            ("labels_1", 2, 2, 0, 0, 0, 0),
            ("listings_1", 1, 1, 0, 0, 0, 0),
            ("calendar_1", 1, 1, 0, 1, 0, 0),
        ],
    ),
    (
        "load_delivery",
        DELIVERY,
        [
            ("listings", 1, 0),
            ("reviews", 2, 2),
            ("calendar", 1, 0),
            ("neighborhood_test", 2, 0),
        ],
    ),
]


@pytest.fixture(scope="module")
def town(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("town"), **TOWN_TABLES)


@pytest.mark.parametrize("case", SPECIAL_CASES, ids=lambda case: case[0])
def test_edge_case_returns_expected_rows(spark, tmp_path, case):
    job_name, tables, expected = case
    assert_same_rows(JOBS[job_name](spark, write_tables(tmp_path, **tables)), expected)
