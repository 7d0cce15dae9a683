"""Row numbers, ranks and percentiles for data too large for a single window partition."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.plans.sizing import parallelism
from staylens.plans.staging import stage, stage_if_large

_BANDS_PER_DOUBLING = 16


def assign_range_slices(
    df: DataFrame, order_by: Sequence[str], num_slices: int | None = None
) -> DataFrame:
    """Range-partition by ``order_by`` into roughly equal slices and add their id as ``slice``."""
    partitioned = df.repartitionByRange(
        *([num_slices] if num_slices else []), *order_by
    )
    with_slice = partitioned.withColumn("slice", F.spark_partition_id())
    # A window partitioned by slice would otherwise hash the ids and put several slices in one task.
    return with_slice.repartitionById(parallelism(df.sparkSession), "slice")


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, weight: str = "1"
) -> DataFrame:
    """Add a zero-based row number, or the total ``weight`` of all preceding rows.

    ``order_by`` must have no ties. Rows are numbered within slices, and only the slice totals are
    collected to the driver.
    """
    running_sum = f"sum({weight}) OVER (PARTITION BY slice ORDER BY {', '.join(order_by)}) AS _running"
    numbered = stage(
        assign_range_slices(df, order_by).selectExpr("*", running_sum), "numbered"
    )
    slice_totals = dict(numbered.groupBy("slice").max("_running").collect())
    preceding_totals = (
        slice_totals.get(slice_id, 0)
        for slice_id in range(max(slice_totals, default=0))
    )
    offsets = ", ".join(
        f"{offset}L" for offset in accumulate(preceding_totals, initial=0)
    )
    return numbered.selectExpr(
        *df.columns, f"array({offsets})[slice] + _running - {weight} AS {output_col}"
    )


def compute_value_ranks(
    df: DataFrame, group_cols: Sequence[str], value_col: str, weight: str = "1"
) -> DataFrame:
    """Compute the weighted rank of each distinct value within its group.

    Returns ``group_cols`` and ``value_col`` with the weight of rows ``equal`` to the value, the
    weight ``below`` it and the group's ``total``. Running sums are computed within narrow value
    bands, and band totals are accumulated separately, to spread a large group across many tasks.
    """
    group_sql = ", ".join(group_cols)
    band_sql = f"floor(signum({value_col}) * log2(1 + abs({value_col})) * {_BANDS_PER_DOUBLING})"
    value_counts = stage_if_large(
        df.groupBy(*group_cols, value_col)
        .agg(F.expr(f"sum({weight}) AS equal"))
        .selectExpr("*", f"{band_sql} AS band"),
        "value-counts",
    )
    band_offsets = (
        value_counts.groupBy(*group_cols, "band")
        .agg(F.expr("sum(equal) AS size"))
        .selectExpr(
            *group_cols,
            "band",
            f"sum(size) OVER (PARTITION BY {group_sql} ORDER BY band) - size AS below_band",
            f"sum(size) OVER (PARTITION BY {group_sql}) AS total",
        )
    )
    running_sum = (
        f"sum(equal) OVER (PARTITION BY {group_sql}, band ORDER BY {value_col})"
    )
    return value_counts.join(band_offsets, [*group_cols, "band"]).selectExpr(
        *group_cols,
        value_col,
        "equal",
        f"below_band + {running_sum} - equal AS below",
        "total",
    )


def percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles_by_name: Mapping[str, int],
    weight: str = "1",
) -> DataFrame:
    """Compute exact percentiles per group, with one column per entry in ``percentiles_by_name``.

    Uses the nearest-rank method: percentile p of n values has 1-based rank ``ceil(n * p / 100)``.
    """
    return (
        compute_value_ranks(df, group_cols, value_col, weight)
        .groupBy(*group_cols)
        .agg(
            *(
                F.expr(
                    f"min({value_col}) FILTER (WHERE (below + equal) * 100 >= total * {p}) {name}"
                )
                for name, p in percentiles_by_name.items()
            )
        )
    )
