"""Bitmask encoding of string sets for fast, exact comparison.

``array_intersect`` builds a hash table for every pair it is called on. A packed set stores the 64
most frequent members in a bitmask, ``bits``, and only the remainder in an array, ``rest``, so that
nearly every comparison is one bitwise AND and one bit count.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BITS = 64


def most_common_members(
    df: DataFrame, column: str, limit: int = WORD_BITS
) -> list[str]:
    """Return the most frequent members of an array column, in deterministic order."""
    counts = df.select(F.explode(column).alias("word")).groupBy("word").count()
    return [row.word for row in counts.orderBy(F.desc("count"), "word").take(limit)]


def pack_set(column: str, common_members: list[str]) -> Column:
    """Encode an array of distinct strings as a packed set.

    Sets are comparable only if they were packed with the same ``common_members``.
    """
    bit_index = F.from_json(
        F.lit(json.dumps({member: bit for bit, member in enumerate(common_members)})),
        "map<string,int>",
    )
    one = F.lit(1).cast("bigint")

    def set_bit(bits: Column, member: Column) -> Column:
        return F.coalesce(
            bits.bitwiseOR(F.call_function("shiftleft", one, bit_index[member])), bits
        )

    return F.struct(
        F.aggregate(column, F.lit(0).cast("bigint"), set_bit).alias("bits"),
        F.filter(column, lambda member: bit_index[member].isNull()).alias("rest"),
    )


def intersection_count_sql(left: str, right: str) -> str:
    """Return SQL for the size of the intersection of two packed sets."""
    return (
        f"(bit_count({left}.bits & {right}.bits) + if(size({left}.rest) = 0"
        f" OR size({right}.rest) = 0, 0, size(array_intersect({left}.rest, {right}.rest))))"
    )


def intersection_upper_bound_sql(left: str, right: str) -> str:
    """Return SQL for an upper bound on ``intersection_count_sql`` without comparing the arrays."""
    return f"(bit_count({left}.bits & {right}.bits) + least(size({left}.rest), size({right}.rest)))"


def union_count_sql(left: str, right: str) -> str:
    """Return SQL for the size of the union of two packed sets."""
    return (
        f"(bit_count({left}.bits | {right}.bits) + if(size({left}.rest) = 0,"
        f" size({right}.rest), size(array_union({left}.rest, {right}.rest))))"
    )
