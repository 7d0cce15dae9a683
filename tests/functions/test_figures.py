import math
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from staylens.errors import InvalidArgumentError
from staylens.functions import sphere
from staylens.functions.figures import StayModel, rounded_ratio

RATIOS = st.tuples(st.decimals(-(10**20), 10**20, places=4), st.integers(0, 10**12))


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(RATIOS, min_size=30, max_size=60))
@example([(Decimal("10049996"), 10**7), (Decimal("-2.01"), 2), (Decimal("1"), 0)])
def test_ratio_rounds_half_away_from_zero_without_double_rounding(spark, ratios):
    df = spark.createDataFrame(ratios, "a decimal(38,4), b bigint")
    for numerator, denominator, actual in df.select(
        "*", rounded_ratio("a", "b")
    ).collect():
        if denominator == 0:
            assert actual is None
        else:
            hundredths = math.floor(
                abs(Fraction(numerator)) * 100 / denominator + Fraction(1, 2)
            )
            assert Fraction(actual) * 100 == (
                -hundredths if numerator < 0 else hundredths
            )


def test_yearly_spend_is_product_of_group_aggregates(spark):
    rows = [
        (Decimal("0.7"), Decimal(100)),
        (Decimal("1.4"), Decimal(200)),
        (None, Decimal(600)),
    ]
    df = spark.createDataFrame(rows, "rate decimal(8,2), price decimal(12,2)")
    default_model = StayModel()
    half_rate_model = StayModel(review_rate=0.35)
    metrics = df.agg(
        default_model.yearly_nights("rate"),
        default_model.yearly_spend("rate", "price"),
        half_rate_model.yearly_nights("rate"),
    )
    assert tuple(metrics.first()) == (108, 32400, 216)


def test_rejects_invalid_review_rate():
    with pytest.raises(InvalidArgumentError):
        StayModel(review_rate=0)


def test_known_distances(spark):
    rows = [(0, 0, 0, 1), (5, 5, 5, 5), (8, 0, -8, 180), (0, None, 0, 0)]
    df = spark.createDataFrame(rows, "a int, b int, c int, d int")
    actual = [row[0] for row in df.select(sphere.distance_km(*"abcd")).collect()]
    assert actual == pytest.approx([111.195, 0, 20015.087, None], abs=1e-3)
