"""Approximate nearest-neighbour search over sets by Jaccard similarity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators import packed_sets
from staylens.operators.joins import lookup_join
from staylens.operators.ordering import assign_range_slices
from staylens.plans.sizing import parallelism, repartition_if_small
from staylens.plans.staging import stage, stage_if_large

# Sets are not compared across slice boundaries, so slices must be large.
_MIN_SETS_PER_SLICE = 5000


def find_similar_sets(
    sets: DataFrame, column: str, num_orderings: int = 8, num_neighbours: int = 3
) -> DataFrame:
    """Return ``id``, ``match_id`` and their exact ``similarity`` for sorted, non-empty sets.

    Duplicate sets match each other. Distinct sets are sorted by their member hashes, smallest hash
    first, so the probability that two sets are adjacent grows with their similarity, as in an LSH
    forest. Each set is compared with ``num_neighbours`` sets on either side in each of
    ``num_orderings`` such sorts. There are no buckets to overflow, so the work per set is constant.
    """
    sets = stage_if_large(sets.selectExpr("id", f"{column} AS members"), "sets")
    common_members = packed_sets.most_common_members(sets, "members")
    distinct_sets = stage(
        sets.groupBy("members")
        .agg(F.expr("min(id) AS first_id"), F.expr("max(id) AS last_id"))
        .withColumn("packed", packed_sets.pack_set("members", common_members)),
        "distinct-sets",
    )
    duplicate_sets = distinct_sets.filter("first_id < last_id").drop("packed")
    exact_matches = lookup_join(sets, duplicate_sets, ["members"]).selectExpr(
        "id", "if(id = first_id, last_id, first_id) AS match_id", "1D AS similarity"
    )
    return exact_matches.union(
        _find_best_neighbours(distinct_sets, num_orderings, num_neighbours)
    )


def _find_best_neighbours(
    distinct_sets: DataFrame, num_orderings: int, num_neighbours: int
) -> DataFrame:
    """Return the most similar candidate for each set that has no exact duplicate."""
    # One sort covers all orderings. It uses a string key, which compares faster than an array.
    hashes = "sort_array(transform(members, member -> hash(ordering, member) & 4095))"
    keyed = (
        repartition_if_small(distinct_sets, "first_id")
        .selectExpr("*", f"explode(sequence(1, {num_orderings})) AS ordering")
        .selectExpr(
            "struct(first_id AS id, first_id < last_id AS has_twin, packed) AS one",
            "ordering",
            f"concat(ordering, string({hashes})) AS sort_key",
        )
    )
    candidates = ", ".join(
        f"lead(one, {offset}) OVER (PARTITION BY slice, ordering ORDER BY sort_key)"
        for offset in range(1, num_neighbours + 1)
    )
    intersection_size = packed_sets.intersection_count_sql("one.packed", "other.packed")
    union_size = packed_sets.union_count_sql("one.packed", "other.packed")
    symmetric_pairs = (
        "stack(2, one.id, one.has_twin, other.id, other.id, other.has_twin, one.id)"
    )
    num_slices = min(
        1 + distinct_sets.count() * num_orderings // _MIN_SETS_PER_SLICE,
        parallelism(distinct_sets.sparkSession),
    )
    return (
        assign_range_slices(keyed, ["sort_key"], num_slices)
        .selectExpr("one", f"array({candidates}) AS others")
        .selectExpr("one", "explode(others) AS other")
        .filter("one.id <> other.id")
        .selectExpr("*", f"{intersection_size} / {union_size} AS similarity")
        .selectExpr(f"{symmetric_pairs} AS (id, has_twin, match_id)", "similarity")
        .filter("NOT has_twin")
        .groupBy("id")
        .agg(
            F.expr("max_by(match_id, similarity) match_id"),
            F.expr("max(similarity) similarity"),
        )
    )
