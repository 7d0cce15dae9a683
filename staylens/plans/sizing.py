"""Size estimates that guard every broadcast and determine task counts."""

from pyspark.sql import DataFrame, SparkSession

# Growth factor for a DataFrame that must never count as small, regardless of its source size.
UNKNOWN_SIZE_BYTES = 1 << 62

_HEAVY_TASK_BYTES = 256 * 1024
_ROWS_PER_TASK = 500_000


def source_bytes(df: DataFrame) -> int:
    """Return the total size of the DataFrame's sources. Unknown sizes are treated as very large.

    Unlike the optimizer's estimate, this ignores filters, projections and aggregations.
    """
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(index).computeStats().sizeInBytes())
        for index in range(sources.size())
    )


def is_small(df: DataFrame, growth: int = 1) -> bool:
    """Whether the table's sources fit under ``spark.sql.autoBroadcastJoinThreshold``.

    ``growth`` is the factor by which the table may be larger than its sources. A table with no
    such bound, like the result of a many-to-many join, must be staged before it is measured.
    """
    return source_bytes(df) * growth <= broadcast_limit(df.sparkSession)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes, which is negative if broadcasting is disabled."""
    return spark._jconf.autoBroadcastJoinThreshold()


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small DataFrame across more cores before expensive per-row work.

    Spark sizes tasks by bytes, so a small input would run as one task. A large one already has many.
    """
    if not is_small(df):
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(min(cores, 1 + source_bytes(df) // _HEAVY_TASK_BYTES), *keys)


def parallelism(spark: SparkSession) -> int:
    """Return the task count for work that is expensive relative to its input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def task_count_for_rows(spark: SparkSession, rows: int) -> int:
    """Return the task count needed to group or sort this many rows with bounded memory per task."""
    return max(spark.sparkContext.defaultParallelism, 1 + rows // _ROWS_PER_TASK)
