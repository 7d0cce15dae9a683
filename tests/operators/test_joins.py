import pytest
from pyspark.sql import functions as F

from staylens.operators.joins import lookup_join, pair_join
from tests.comparing import assert_same_rows
from tests.shuffles import collect_shuffles


def make_skewed_table(spark, num_rows: int, id_col: str):
    """Build a DataFrame where half of the rows have key 0 and a few have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 25 > 0 THEN id % 101 END AS key"
    return spark.range(0, num_rows, 1, 16).selectExpr(key_expr, f"id AS {id_col}")


def largest_task_share(df) -> float:
    partition_sizes = [
        row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def by_remainder(left, right):
    refined_keys = ["key", "rest"]
    return (
        left.selectExpr("*", "a % 3 AS rest"),
        right.selectExpr("*", "b % 3 AS rest"),
        refined_keys,
    )


@pytest.fixture
def many_tasks(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, as_if_large, how):
    facts = make_skewed_table(spark, 2000, "fact")
    lookup = spark.range(120).selectExpr("id % 60 AS key", "id AS detail")
    assert_same_rows(
        lookup_join(facts, lookup, ["key"], how), facts.join(lookup, "key", how)
    )


def test_lookup_join_distributes_hot_key_with_identical_rows(
    spark, as_if_large, many_tasks
):
    facts = make_skewed_table(spark, 4000, "fact").drop("fact")
    lookup = spark.range(101).toDF("key")
    assert largest_task_share(facts.join(lookup, "key")) > 0.5
    assert largest_task_share(lookup_join(facts, lookup, ["key"])) < 0.25


def test_lookup_join_distributes_hot_key_from_single_input_partition(
    spark, as_if_large, many_tasks
):
    facts = make_skewed_table(spark, 4000, "fact").repartition(16, "key")
    assert (
        largest_task_share(lookup_join(facts, spark.range(101).toDF("key"), ["key"]))
        < 0.25
    )


def test_pair_join_distributes_hot_key_matches(spark, as_if_large, many_tasks):
    left = make_skewed_table(spark, 300, "a")
    right = make_skewed_table(spark, 200, "b")
    joined = pair_join(left, right, ["key"])
    assert_same_rows(joined, left.join(right, "key"))
    assert largest_task_share(joined) < 0.25


@pytest.mark.parametrize("split_right", [True, False])
def test_refined_join_matches_plain_join_on_composite_key(
    spark, either_size, split_right
):
    left = make_skewed_table(spark, 300, "a")
    right = make_skewed_table(spark, 100, "b")
    right = right.union(right)
    joined = pair_join(
        left, right, ["key"], refine=by_remainder, split_right=split_right
    )
    expected = left.join(right, "key").filter("a % 3 = b % 3")
    assert_same_rows(joined.select(expected.columns), expected)


def test_pair_join_without_right_split_balances_partitions_with_bounded_replication(
    spark, as_if_large, many_tasks
):
    left, right = (
        make_skewed_table(spark, 400, id_col).filter("key = 0 OR key = 1")
        for id_col in "ab"
    )
    joined = pair_join(left, right, ["key"], refine=by_remainder, split_right=False)
    assert largest_task_share(joined) < 0.25
    assert (
        sum(shuffle.rows for shuffle in collect_shuffles(lambda: joined))
        < 35 * left.count()
    )


def test_sampling_detects_one_sided_key_skew(spark, many_tasks):
    def with_unknown_size(df):
        return df.union(spark.createDataFrame([], df.schema))

    left = spark.range(303).selectExpr("id % 101 AS key")
    right = make_skewed_table(spark, 100_000, "b")
    joined = pair_join(with_unknown_size(left), with_unknown_size(right), ["key"])
    assert joined.count() == left.join(right, "key").count()
    assert largest_task_share(joined) < 0.25


def test_pair_join_with_small_batch_does_not_shuffle_large_table(spark):
    joined = pair_join(spark.range(3), spark.range(5_000_000), ["id"])
    assert (
        "hashpartitioning" not in joined._jdf.queryExecution().executedPlan().toString()
    )
    assert joined.count() == 3


def test_lookup_join_broadcasts_only_when_estimated_size_is_small(spark):
    def has_broadcast_hint(lookup) -> bool:
        joined = lookup_join(spark.range(10), lookup, ["id"])
        return "broadcast" in joined._jdf.queryExecution().analyzed().toString()

    assert has_broadcast_hint(spark.range(1000))
    assert not has_broadcast_hint(spark.range(10**9).filter("id < 5"))
    assert not has_broadcast_hint(spark.createDataFrame([(1,)], "id bigint"))
