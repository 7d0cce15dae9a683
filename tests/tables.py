"""Builders for test input tables. All names, locations and text are synthetic."""

import datetime
import json
import math
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from staylens.sources.schemas import ID, TABLE_SCHEMAS

_STORED_TYPES = {
    "requested_at": pa.timestamp("us"),
    "scraped_at": pa.timestamp("us"),
    "removed": pa.bool_(),
    "max_price_increase_pct": pa.decimal128(7, 2),
    "max_distance_km": pa.float64(),
    "n": pa.int32(),
}

START = datetime.datetime(2016, 12, 1)

# Includes towns on the antimeridian, at the North Pole and on the equator.
TOWNS = [(10.0, 20.0), (-16.5, 179.995), (89.995, 0.0), (0.0, 0.0)]


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write rows as raw Parquet tables.

    Position columns default to the row index; other missing values are null.
    """
    folder.mkdir(exist_ok=True)
    for table_name, rows in tables.items():
        write_rows(folder / f"{table_name}.parquet", table_name, rows)
    return str(folder)


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    types = _STORED_TYPES | ({"date": pa.date32()} if table_name == "requests" else {})
    schema = pa.schema(
        (name, pa.int64() if field is ID else types.get(name, pa.string()))
        for name, field in TABLE_SCHEMAS[table_name].items()
    )
    indexed_rows = [
        dict.fromkeys(("row_pos", "feature_pos", "line_id"), index) | row
        for index, row in enumerate(rows)
    ]
    pq.write_table(pa.Table.from_pylist(indexed_rows, schema), path)


def listing(listing_id: int | None, **values) -> dict:
    """Build a listings row, overriding the defaults with the given values."""
    defaults = {
        "id": listing_id,
        "name": f"Home {listing_id}",
        "host_id": 1,
        "city": "Alpha",
        "latitude": "10",
        "longitude": "20",
        "room_type": "Private room",
        "price": "$100.00",
        "amenities": "{TV,Wifi}",
    }
    return defaults | values


def box(west: float, south: float, east: float, north: float) -> list[list[float]]:
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def polygon(*rings: list) -> str:
    return json.dumps({"type": "Polygon", "coordinates": rings})


def haversine_km(start: tuple[float, float], end: tuple[float, float]) -> float:
    """Compute the great-circle distance between (latitude, longitude) pairs from chord length."""

    def to_unit_vector(position: tuple[float, float]) -> tuple[float, float, float]:
        lat, lon = map(math.radians, position)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return 12742 * math.asin(
        min(1, math.dist(to_unit_vector(start), to_unit_vector(end)) / 2)
    )


def random_position(rng: random.Random, spread: float = 0.004) -> tuple[float, float]:
    town_lat, town_lon = rng.choice(TOWNS)
    lon_offset = rng.uniform(-180, 180) if town_lat > 89 else rng.gauss(0, spread)
    lat = min(90, town_lat + rng.gauss(0, spread))
    return round(lat, 7), round((town_lon + lon_offset + 180) % 360 - 180, 7)


def edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all nine tables with nulls, duplicates, hot keys and malformed values."""
    gen = _EdgeCaseGenerator(random.Random(seed))
    return {
        "listings": gen.with_copies([gen.listing(index) for index in range(240)]),
        "reviews": gen.with_copies([gen.review() for _ in range(700)]),
        "calendar": gen.with_copies([gen.night() for _ in range(3000)]),
        "neighborhood_test": gen.with_copies([gen.label() for _ in range(150)]),
        "boundaries": _edge_case_boundaries(),
        "requests": gen.with_copies([gen.request(index) for index in range(120)]),
        "listing_updates": gen.with_copies(
            [gen.sighting(index) for index in range(300)]
        ),
        "calendar_updates": gen.with_copies(
            [gen.day_sighting(index) for index in range(600)]
        ),
        "file_lines": gen.file_lines(),
    }


class _EdgeCaseGenerator:
    def __init__(self, rng: random.Random):
        self._rng = rng

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self._rng.sample(rows, len(rows) // 10)

    def listing(self, index: int) -> dict:
        pick = self._rng.choice
        amenity_pool = [
            "TV",
            "tv",
            '"Tea/Coffee Set"',
            " Wifi ",
            "CAFÉ",
            "畳",
            "Desk",
            "Lift",
            "( )",
        ]
        amenities = (
            "{"
            + ",".join(self._rng.sample(amenity_pool, self._rng.randint(0, 9)))
            + "}"
        )
        row = {
            "id": self._mostly(index, None, 7, -3),
            "name": pick(["Loft", '"Unclosed', "a,b\\", " padded ", None]),
            "description": pick(["x" * 100, "x" * 100 + "y", "", None]),
            "host_id": pick([None, 1, 1, 1, 2, 3, index]),
            "host_name": pick(["Ann", "ann", "", None]),
            "host_listings_count": pick(
                ["1", "2.0", " 3 ", "1.5", "", "99999999999", None]
            ),
            "accommodates": pick(["2", "4", "0", "-1", "many", None]),
            "beds": pick(["1", "2.00", "1e1", ""]),
            "minimum_nights": pick(["1", "30", " ", None]),
            "amenities": self._mostly(
                amenities, None, "", "{}", f"{{Oddity {index},TV}}"
            ),
            "reviews_per_month": pick(
                ["0.7", "1.005", "-0.335", "12", "nan", "1,5", "", None]
            ),
            **self._seen(),
        }
        shared_fields = {
            "latitude": "10.0001",
            "longitude": "20.0001",
            "amenities": "{TV,Wifi}",
        }
        return row | shared_fields if index % 4 == 0 else row

    def review(self) -> dict:
        day = f"{self._rng.randint(2015, 2016)}-{self._rng.randint(1, 12):02d}-15"
        return {
            "listing_id": self._listing_id(),
            "review_id": self._mostly(self._rng.randrange(900), None),
            "date": self._date(day),
            "reviewer_id": self._rng.choice(
                [1, self._mostly(self._rng.randrange(150), None)]
            ),
            "reviewer_name": self._mostly("Bo", "bo", "", None),
            "comments": 'It said "fine',
        }

    def night(self) -> dict:
        day = START + datetime.timedelta(
            self._rng.choice([*range(10, 18), *range(57, 82, 3)])
        )
        return {
            "listing_id": self._listing_id(),
            "date": self._date(f"{day:%Y-%m-%d}"),
            "available": self._mostly(self._rng.choice("tf"), "F", "f ", "", None),
        }

    def label(self) -> dict:
        names = ["Ring", "ring", "Wide", 'East, "far"', "", None]
        return {"id": self._listing_id(), "neighbourhood": self._rng.choice(names)}

    def request(self, request_id: int) -> dict:
        pick = self._rng.choice
        return {
            "request_id": request_id,
            "requested_at": START,
            "listing_id": self._listing_id(),
            "date": pick(
                [None, datetime.date(2016, 12, 15), datetime.date(1969, 12, 31)]
            ),
            "max_price_increase_pct": self._mostly(
                Decimal(pick(["15", "-10", "0.01"])), None
            ),
            "max_distance_km": self._mostly(
                pick([0.0, 0.3, 2.5, 3000.0, 1e300]), None, -1.0, math.nan, math.inf
            ),
            "n": self._mostly(pick([1, 3, 20]), 0, None, 2**31 - 1),
        }

    def sighting(self, update_id: int) -> dict:
        update = {"listing_id": self._listing_id(), "removed": self._rng.random() < 0.2}
        return self._arrival(update_id) | update | self._seen()

    def day_sighting(self, update_id: int) -> dict:
        return self._arrival(update_id) | self.night()

    def file_lines(self) -> list[dict]:
        row_factories = {
            "listings": lambda: self.listing(self._rng.randrange(99)),
            "reviews": self.review,
            "calendar": self.night,
            "labels": self.label,
            "notes": self.label,
        }
        lines = [{"file_name": "labels_header_only.tsv", "line_text": "id"}]
        for kind, make_row in row_factories.items():
            for index in range(3):
                columns = self._rng.sample(
                    list(make_row()), len(make_row()) - index % 2
                )
                columns += ["export note", columns[0], columns[0].upper()][
                    : index + index // 2
                ]
                header = "\t".join(columns)
                rows = (make_row() for _ in range(12))
                texts = [
                    "\t".join(str(row.get(name) or "") for name in columns)
                    for row in rows
                ]
                texts = [
                    header,
                    *texts,
                    "",
                    header,
                    "short",
                    header + "\tlong",
                    texts[0],
                ]
                lines += [
                    {"file_name": f"{kind}_{index}.tsv", "line_text": t} for t in texts
                ]
        return lines

    def _seen(self) -> dict:
        latitude, longitude = random_position(self._rng)
        price = self._rng.choice(
            ["$100.00", "$115.00", "$115.01", "85", " $1,250.50 ", "$99.995"]
        )
        return {
            "city": self._rng.choice(
                ["Alpha", " Alpha ", "alpha", "Béta", "Be-ta", "?", "", None]
            ),
            "room_type": self._mostly(
                "Private room", "Private room ", "Tent", "", None
            ),
            "price": self._mostly(
                price, "$0.00", "-$15.00", "n/a", "1e3", "9" * 11, "", None
            ),
            "latitude": self._mostly(
                f"{latitude:.7f}", "0.29", "-0.07", "90.1", "nan", "", None
            ),
            "longitude": self._mostly(
                f"{longitude:.7f}", "20", " 0.57", "-180.5", None
            ),
        }

    def _arrival(self, update_id: int) -> dict:
        minutes = 10 * self._rng.randrange(30)
        return {
            "update_id": update_id,
            "scraped_at": START + datetime.timedelta(minutes=minutes),
        }

    def _listing_id(self) -> int | None:
        return self._rng.choice(
            [8, self._rng.randrange(250), self._mostly(12, None, 999)]
        )

    def _date(self, default: str) -> str | None:
        return self._mostly(
            default, "2016-02-30", "2016-1-5", "0000-01-01", "1969-12-31", "", None
        )

    def _mostly(self, default, *edge_cases):
        return default if self._rng.random() < 0.85 else self._rng.choice(edge_cases)


def _edge_case_boundaries() -> list[dict]:
    circle = [
        [
            20 + 0.005 * math.cos(step * math.tau / 90),
            10 + 0.005 * math.sin(step * math.tau / 90),
        ]
        for step in range(90)
    ]
    dateline_parts = [
        [box(179.993, -16.51, 180, -16.5)],
        [box(-180, -16.51, -179.99, -16.49)[::-1]],
    ]
    geometries = {
        "Ring": polygon(circle, box(20.001, 9.998, 20.003, 10.002)),
        None: polygon([[0, 0, 5], [0.01, 0], [0.01, 0.01], [0.005, 0.002], [0, 0.01]]),
        "Wide": polygon(box(-1, -0.001, 20.004, 10.004)),
        'East, "far"': json.dumps(
            {"coordinates": dateline_parts, "type": "MultiPolygon"}
        ),
        "Pole": polygon(box(-90, 89.99, 90, 89.998)),
        " Inner ": polygon(box(19.999, 9.999, 20.002, 10.001)),
        "Cut": polygon(circle)[:50],
        "Dot": '{"type": "Point", "coordinates": [20, 10]}',
        "Line": polygon([[0, 0], [1, 1]]),
        "Empty": polygon(),
        "Missing": None,
    }
    return [
        {"neighbourhood": name, "geometry_json": text}
        for name, text in geometries.items()
    ]
