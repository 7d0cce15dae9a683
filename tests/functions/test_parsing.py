import datetime
import itertools
import re
from decimal import Decimal

import pytest

from staylens.functions import parsing


def read(spark, parser, raw_values) -> list:
    df = spark.createDataFrame([(text,) for text in raw_values], "raw string")
    return [row[0] for row in df.select(parser("raw")).collect()]


@pytest.mark.parametrize(
    "reader, expected",
    [
        (
            parsing.money,
            {
                " $1,250.00 ": Decimal("1250.00"),
                "-$15": Decimal("-15.00"),
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                **dict.fromkeys(
                    ["n/a", "1e3", "€9", ".5", "5.", "+5", "5\n", "9" * 11, "", None]
                ),
            },
        ),
        (
            parsing.whole_number,
            {
                "2.0": 2,
                " -007 ": -7,
                **dict.fromkeys(["1.5", "2147483648", "٣", "", None]),
            },
        ),
        (parsing.identifier, {"9007199254740993.00": 9007199254740993, "9" * 19: None}),
        (
            parsing.latitude,
            {
                "-90.0": -90.0,
                "007.5": 7.5,
                "90.000000000000000001": None,
                "91": None,
                "nan": None,
            },
        ),
        (
            parsing.longitude,
            {"180": 180.0, "-179.9": -179.9, "99": 99.0, "180.1": None},
        ),
        (parsing.flag, {"t": True, "f": False, "F": None, "f ": None, None: None}),
        (
            parsing.trimmed,
            {"  A b ": "A b", "A\u00a0": "A\u00a0", "\tA": "\tA", None: ""},
        ),
        (
            parsing.amenity_set,
            {
                '{TV,"Tea/Coffee Set",tv}': ["teacoffee set", "tv"],
                '{" Towels & Soap ",CAFÉ,"( )"}': ["café", "towels  soap"],
                "{}": [],
                None: [],
            },
        ),
    ],
)
def test_parsers_return_expected_values(spark, reader, expected):
    assert read(spark, reader, expected) == list(expected.values())


def test_day_parser_accepts_only_strict_iso_dates(spark):
    def parse_iso_date(text: str) -> datetime.date | None:
        try:
            format_match = re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text)
            return datetime.date.fromisoformat(text) if format_match else None
        except ValueError:
            return None

    # Mutate a valid date at every single position and every pair of positions.
    raw_values = {
        "0000-01-01",
        "0001-01-01",
        "9999-12-31",
        "2015-02-29",
        "2016-12-01 ",
        "2016-12",
    }
    for positions in itertools.combinations(range(10), 2):
        for replacements in itertools.product(
            ["", " ", "-", "+", "T", "0", "é", "\t"], repeat=2
        ):
            mutations = dict(zip(positions, replacements))
            raw_values.add(
                "".join(mutations.get(i, c) for i, c in enumerate("2016-02-29"))
            )
    assert read(spark, parsing.day, sorted(raw_values)) == [
        parse_iso_date(text) for text in sorted(raw_values)
    ]
