import datetime
import itertools
import random
from decimal import Decimal

import pytest

from staylens.operators.ordering import number_rows, percentiles
from staylens.operators.periods import build_state_periods
from staylens.operators.ranking import top_dense_ranks, top_rows
from tests.comparing import assert_same_rows
from tests.tables import START


def test_top_dense_ranks_keeps_all_ties(spark, either_size):
    rows = [("a", score) for score in (9, 9, 7, 5, 5, 3)] + [("b", 1)]
    ranked = top_dense_ranks(
        spark.createDataFrame(rows, "k string, score int"), ["k"], "score", 3
    )
    assert_same_rows(
        ranked, [("a", 9, 1)] * 2 + [("a", 7, 2), ("b", 1, 1)] + [("a", 5, 3)] * 2
    )


@pytest.mark.parametrize("limit", [2, 1200])
def test_top_rows(spark, limit):
    df = spark.range(3000).selectExpr("id", "id % 2 AS k")
    expected = [(2999 - n, (2999 - n) % 2, n // 2 + 1) for n in range(2 * limit)]
    assert_same_rows(top_rows(df, ["k"], "id DESC", limit), expected)


def test_rows_are_numbered_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = number_rows(
            spark.range(500).selectExpr("id * 7 % 500 AS v"), ["v"], "n"
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_same_rows(numbered, [(value, value) for value in range(500)])


def test_weighted_percentiles_match_percentiles_of_repeated_values(spark):
    rng = random.Random(3)
    rows = [
        (0, Decimal(rng.randint(-900, 9000)) / 100, rng.randint(1, 9))
        for _ in range(300)
    ]
    values = sorted(value for _, value, weight in rows for _ in range(weight))
    percentile_by_column = {f"p{p}": p for p in (1, 25, 50, 100)}
    df = spark.createDataFrame(rows, "k int, v decimal(12,2), w int")
    expected = [
        values[-(-len(values) * p // 100) - 1] for p in percentile_by_column.values()
    ]
    assert_same_rows(
        percentiles(df, ["k"], "v", percentile_by_column, "w"), [(0, *expected)]
    )


def test_state_periods_are_merged_across_hour_boundaries(spark):
    rng = random.Random(5)
    rows, expected = [], []
    for key, states in enumerate(["ab", "aaaaaaaaaaaaab", "a"]):
        times = [
            START + datetime.timedelta(minutes=m)
            for m in sorted(rng.sample(range(900), 90))
        ]
        observations = [(key, time, rng.choice(states)) for time in times]
        starts = [
            next(run)
            for _, run in itertools.groupby(observations, key=lambda row: row[2])
        ]
        ends = [time for _, time, _ in starts[1:]] + [None]
        expected += [
            (key, state, time, end) for (_, time, state), end in zip(starts, ends)
        ]
        rows += observations
    df = spark.createDataFrame(rows, "k int, seen timestamp_ntz, state string")
    assert_same_rows(build_state_periods(df, "k", "seen", "state"), expected)
