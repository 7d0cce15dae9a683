"""Equi-joins that handle skewed join keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, and
it measures skew by input bytes rather than output rows. Here one side is usually an aggregate
already partitioned by the join key, so hot keys are detected and salted explicitly.
"""

import math
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from staylens.functions.parsing import quote_identifier
from staylens.plans.sizing import is_small, parallelism, source_bytes

TASK_COLUMN = "_join_task"

# Takes both sides of a join and returns them with a finer join key. Rows that match on the finer
# key must also match on the coarser one.
Refinement = Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame, list[str]]]

_SAMPLE_FRACTION = 0.02
_SPLITS_PER_TASK = 4
_MIN_ROWS_PER_PIECE = 50_000
_LOPSIDED = 100
# Shuffling and sorting a row costs about as much as evaluating this many matches.
_MATCHES_PER_ROW = 32
_COPIES_PER_LEFT_ROW = 32
_LARGE_BLOCK_WORK = 4_000_000


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    growth: int = 1,
) -> DataFrame:
    """Join ``fact_df``, which may have hot keys, to ``lookup_df``, which has few rows per key.

    ``lookup_df`` is broadcast if it is small enough (see ``is_small`` for ``growth``). If both
    sides are large, hot keys are detected by sampling; their fact rows are salted and their lookup
    rows are replicated for each salt value. ``how`` is inner, left, semi or anti.
    """
    on = _validate_join_keys(fact_df, lookup_df, on)
    if is_small(lookup_df, growth):
        return fact_df.join(F.broadcast(lookup_df), on, how)
    if is_small(fact_df):
        return fact_df.join(lookup_df, on, how)

    sampled_keys = fact_df.select(_key_hash(on)).sample(_SAMPLE_FRACTION, seed=0)
    key_costs = sampled_keys.groupBy("_key").agg(
        F.expr(f"count(*) / {_SAMPLE_FRACTION}D AS work")
    )
    hot_keys = _find_hot_keys(key_costs, parallelism(fact_df.sparkSession))
    salt_counts = {row["_key"]: salt_count for row, salt_count in hot_keys}
    if not salt_counts:
        return fact_df.join(lookup_df, on, how)

    # Hashing the values spreads rows from the same partition, and the partition id spreads
    # duplicate rows. Both are stable across task retries.
    salt_count = _salt_count_for_key(on, salt_counts)
    hashable_cols = [
        quote_identifier(name) for name, dtype in fact_df.dtypes if "map<" not in dtype
    ]
    salt = F.pmod(F.hash(F.spark_partition_id(), *hashable_cols), salt_count)
    fact_df = fact_df.withColumn("_salt", F.when(salt_count > 1, salt).otherwise(0))
    lookup_df = lookup_df.withColumn("_salt", _explode_salts(salt_count))
    return fact_df.join(lookup_df, [*on, "_salt"], how).drop("_salt")


def pair_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    growth: tuple[int, int] = (1, 1),
    min_tasks: int = 1,
    refine: Refinement | None = None,
    split_right: bool = True,
) -> DataFrame:
    """Perform a many-to-many inner join where both sides may have hot keys.

    ``right`` is broadcast if it is small enough. Failing that, ``left`` is broadcast if it is small
    enough and much smaller than ``right``, such as a micro-batch. Otherwise hot keys are detected
    by sampling and salted into a grid of blocks to balance output across at least ``min_tasks``
    tasks. If ``split_right`` is false, only the left rows of a hot key are salted, so all matches
    for a left row are produced in one task.

    With ``refine``, rows are shuffled by ``on`` but joined on the finer key, so the rows that it
    replicates are never shuffled. Unless a side is broadcast, the result then includes
    ``TASK_COLUMN`` and can be grouped by it without another shuffle.

    Avoid float or constant join keys: Spark rewrites them, which causes an extra shuffle.
    """
    on = _validate_join_keys(left, right, on)
    left_growth, right_growth = growth
    apply_refinement = refine or (lambda left, right: (left, right, on))
    if is_small(right, right_growth):
        left, right, on = apply_refinement(left, right)
        return left.join(F.broadcast(right), on)
    if is_small(left, left_growth) and source_bytes(left) * _LOPSIDED < source_bytes(
        right
    ):
        left, right, on = apply_refinement(left, right)
        return F.broadcast(left).join(right, on)

    all_keys = left.select(_key_hash(on), F.lit(True).alias("is_left")).union(
        right.select(_key_hash(on), F.lit(False))
    )
    key_costs = (
        all_keys.sample(_SAMPLE_FRACTION, seed=0)
        .groupBy("_key")
        .agg(
            F.expr(f"count_if(is_left) / {_SAMPLE_FRACTION}D AS lefts"),
            F.expr(f"count_if(NOT is_left) / {_SAMPLE_FRACTION}D AS rights"),
        )
        .selectExpr(
            "*", f"lefts * rights + {_MATCHES_PER_ROW} * (lefts + rights) AS work"
        )
    )
    tasks = max(parallelism(left.sparkSession), min_tasks)
    left_salt_counts, right_salt_counts = {}, {}
    for row, block_count in _find_hot_keys(key_costs, tasks):
        left_salt_counts[row["_key"]], right_salt_counts[row["_key"]] = (
            _choose_salt_counts(row, block_count, split_right)
        )

    salt_cols = []
    if left_salt_counts:
        left_splits = _salt_count_for_key(on, left_salt_counts)
        right_splits = _salt_count_for_key(on, right_salt_counts)
        left = _add_salt(left, "_row", left_splits).withColumn(
            "_column", _explode_salts(right_splits)
        )
        right = _add_salt(right, "_column", right_splits).withColumn(
            "_row", _explode_salts(left_splits)
        )
        salt_cols = ["_row", "_column"]
    if refine:
        # Coarse keys spread unevenly, so use one task per split that the data volume requires.
        tasks = max(tasks, _SPLITS_PER_TASK * min_tasks)
        # Partitioning by id survives a join on more keys; hash partitioning would shuffle again.
        partition_id = F.pmod(
            _partition_key(on, left_salt_counts, right_salt_counts), tasks
        )
        left, right = (
            df.withColumn(TASK_COLUMN, partition_id).repartitionById(tasks, TASK_COLUMN)
            for df in (left, right)
        )
        left, right, refined_keys = refine(left, right)
        return left.join(
            right.hint("merge"), [*refined_keys, *salt_cols, TASK_COLUMN]
        ).drop("_row", "_column")
    join_keys = [*on, *salt_cols]
    return (
        left.repartition(tasks, *join_keys)
        .join(right.repartition(tasks, *join_keys).hint("merge"), join_keys)
        .drop("_row", "_column")
    )


def has_hot_key(df: DataFrame, on: Sequence[str]) -> Column:
    """Return a predicate matching keys with too many rows for one task, estimated by sampling."""
    sampled_keys = df.select(_key_hash(on)).sample(_SAMPLE_FRACTION, seed=0)
    key_costs = sampled_keys.groupBy("_key").agg(
        F.expr(f"count(*) / {_SAMPLE_FRACTION}D AS work")
    )
    hot_keys = [
        row["_key"]
        for row, _ in _find_hot_keys(key_costs, parallelism(df.sparkSession))
    ]
    return F.xxhash64(*on).isin(hot_keys)


def prefix_columns(
    df: DataFrame, prefix: str = "other_", keep: Sequence[str] = ()
) -> DataFrame:
    """Prefix all columns except ``keep`` to avoid ambiguous names in a self-join."""
    return df.toDF(*(name if name in keep else prefix + name for name in df.columns))


def _validate_join_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> list[str]:
    """Check that join key types match, since hot keys are identified by a type-dependent hash."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for name in on:
        if left_types[name] != right_types[name]:
            raise TypeError(
                f"the key {name} is both {left_types[name]} and {right_types[name]}"
            )
    return list(on)


def _find_hot_keys(key_costs: DataFrame, tasks: int) -> list[tuple[Row, int]]:
    """Return ``(row, split_count)`` for each key whose ``work`` exceeds the target split size.

    There cannot be more hot keys than total splits, which bounds the rows collected to the driver.
    """
    total_splits = _SPLITS_PER_TASK * tasks
    total_cost = key_costs.agg(F.sum("work")).scalar()
    top_keys = (
        key_costs.orderBy(F.desc("work"))
        .limit(total_splits)
        .withColumn("total", total_cost)
        .collect()
    )
    key_splits = (
        (row, math.ceil(row.work / max(row.total / total_splits, _MIN_ROWS_PER_PIECE)))
        for row in top_keys
    )
    return [(row, split_count) for row, split_count in key_splits if split_count > 1]


def _choose_salt_counts(
    key_stats: Row, block_count: int, split_right: bool
) -> tuple[int, int]:
    """Return the number of salt values for the left and right sides of a hot key."""
    left_right_ratio = (key_stats.lefts + 1) / (key_stats.rights + 1)
    if split_right:
        # Square blocks minimise row replication.
        left_splits = min(
            block_count, math.ceil(math.sqrt(block_count * left_right_ratio))
        )
        return left_splits, math.ceil(block_count / left_splits)
    # Each block replicates all right rows, so heavy replication only pays off for large blocks.
    max_splits = max(
        _COPIES_PER_LEFT_ROW * left_right_ratio, key_stats.work / _LARGE_BLOCK_WORK
    )
    return min(block_count, math.ceil(max_splits)), 1


def _key_hash(on: Sequence[str]) -> Column:
    return F.xxhash64(*on).alias("_key")


def _salt_count_for_key(on: Sequence[str], salt_counts: dict[int, int]) -> Column:
    """Return the salt count for each row's key, or 1 if the key is not hot."""
    key_hash = f"xxhash64({', '.join(on)})"
    hashes = ", ".join(f"{value}L" for value in salt_counts)
    counts = ", ".join(map(str, salt_counts.values()))
    return F.expr(
        f"if({key_hash} IN ({hashes}), map_from_arrays(array({hashes}), array({counts}))[{key_hash}], 1)"
    )


def _partition_key(
    on: Sequence[str],
    left_salt_counts: dict[int, int],
    right_salt_counts: dict[int, int],
) -> Column:
    """Return the key's hash or, for hot keys, a sequential block id for round-robin assignment."""
    if not left_salt_counts:
        return F.hash(*on)
    offsets = dict(
        zip(
            left_salt_counts,
            accumulate(
                (
                    left_salt_counts[key] * right_salt_counts[key]
                    for key in left_salt_counts
                ),
                initial=0,
            ),
        )
    )
    block_id = (
        _salt_count_for_key(on, offsets)
        + F.col("_row") * _salt_count_for_key(on, right_salt_counts)
        + F.col("_column")
    )
    return F.when(F.xxhash64(*on).isin(*left_salt_counts), block_id).otherwise(
        F.hash(*on)
    )


def _explode_salts(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))


def _add_salt(df: DataFrame, name: str, count: Column) -> DataFrame:
    return df.withColumn(name, F.pmod(F.hash(*df.columns), count))
