"""Top-N rows per group, without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.joins import lookup_join
from staylens.plans.staging import stage_if_large

# Up to this rank, by default, Spark prunes each group in every task before the shuffle.
PRUNED_RANKS = 1000


def top_rows(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group, with a 1-based ``rank``.

    ``order_by`` is an SQL ordering such as ``"score DESC, id"`` and should break all ties.
    """
    if limit > PRUNED_RANKS:
        with_partition_id = df.withColumn("_task", F.spark_partition_id())
        df = _rank_and_limit(with_partition_id, [*keys, "_task"], order_by, limit).drop(
            "_task", "rank"
        )
    return _rank_and_limit(df, keys, order_by, limit)


def top_dense_ranks(
    df: DataFrame, keys: Sequence[str], score_col: str, max_rank: int
) -> DataFrame:
    """Return the rows with their group's top ``max_rank`` distinct scores, with a dense ``rank``.

    Ties can make up most of a group, so only the distinct scores are ranked and then joined back.
    """
    df = stage_if_large(df, "scores")
    scores = df.select(*keys, score_col).distinct()
    top_scores = top_rows(scores, keys, f"{score_col} DESC", max_rank)
    return lookup_join(df, top_scores, [*keys, score_col]).select(*df.columns, "rank")


def _rank_and_limit(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    rank_sql = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS rank"
    return df.selectExpr("*", rank_sql).filter(f"rank <= {limit}")
