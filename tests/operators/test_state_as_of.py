"""Compare as-of state lookups with brute force and check their shuffle behaviour."""

import datetime
import random

from pyspark.sql import functions as F

from staylens.operators.periods import state_as_of
from tests.comparing import assert_same_rows
from tests.shuffles import collect_shuffles
from tests.tables import START


def minute(offset: int) -> datetime.datetime:
    return START + datetime.timedelta(minutes=offset)


def run_state_as_of(spark, events: list[tuple], observations: list[tuple]):
    return state_as_of(
        spark.createDataFrame(events, "k int, at timestamp_ntz"),
        spark.createDataFrame(observations, "k int, at timestamp_ntz, state int"),
        ["k"],
        "at",
        "state",
    )


def make_skewed_history() -> tuple[list[tuple], list[tuple]]:
    """Generate events and observations, with about half of the events on key 0.

    The data includes duplicate events, tied timestamps and null states.
    """
    rng = random.Random(4)

    def sample_key_and_time() -> tuple:
        return rng.choice([0, rng.randrange(60)]), minute(20 * rng.randrange(200))

    key_times = sorted({sample_key_and_time() for _ in range(200)})
    observations = [(*key_time, rng.choice([None, 1, 2, 3])) for key_time in key_times]
    return [sample_key_and_time() for _ in range(600)], observations


def test_returns_latest_non_null_state_as_of_each_event(spark, either_size):
    events, observations = make_skewed_history()
    expected = []
    for key, event_time in events:
        prior_states = [
            state
            for k, observed_at, state in observations
            if k == key and observed_at <= event_time and state
        ]
        expected.append((key, event_time, prior_states[-1] if prior_states else None))
    assert_same_rows(run_state_as_of(spark, events, observations), expected)


def test_state_with_null_key_or_time_is_not_forward_filled_across_buckets(
    spark, either_size
):
    observations = [(None, minute(0), 1), (7, None, 2), (8, minute(0), 3)]
    expected = [
        (None, minute(30), 1),
        (None, minute(90), None),
        (7, None, 2),
        (7, minute(30), None),
        (8, None, None),
    ]
    assert_same_rows(
        run_state_as_of(spark, [row[:2] for row in expected], observations), expected
    )


def test_handles_empty_events_or_observations(spark):
    assert_same_rows(run_state_as_of(spark, [(1, START)], []), [(1, START, None)])
    assert_same_rows(run_state_as_of(spark, [], [(1, START, 1)]), [])


def test_every_row_is_shuffled_once(spark):
    events, observations = make_skewed_history()
    shuffles = collect_shuffles(lambda: run_state_as_of(spark, events, observations))
    assert sum(shuffle.rows for shuffle in shuffles) == len(events) + len(observations)


def test_hot_key_is_distributed_across_partitions(spark, as_if_large):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = (
            run_state_as_of(spark, *make_skewed_history())
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    partition_ids = [row.task for row in rows if row.k == 0]
    assert max(map(partition_ids.count, partition_ids)) < 0.5 * len(partition_ids)
