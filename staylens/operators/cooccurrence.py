"""Top-k item co-occurrence, ranked by the number of shared visitors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.joins import lookup_join, pair_join, prefix_columns
from staylens.operators.ranking import top_rows
from staylens.plans.sizing import task_count_for_rows
from staylens.plans.staging import stage

HUB_VISIT_THRESHOLD = 500

_RANK_ORDER = "shared DESC, other_item"
# A 128-bit hash of a visitor set, computed without collecting the set.
_VISITOR_SET_HASH_SQL = "struct(bit_xor(xxhash64(1, visitor)) AS a, bit_xor(xxhash64(2, visitor)) AS b) AS kind"


def top_cooccurring(
    visits: DataFrame, k: int, hub_visits: int = HUB_VISIT_THRESHOLD
) -> DataFrame:
    """Return each item's exact top ``k`` as ``item``, ``other_item``, ``shared`` and ``rank``.

    ``visits`` is a materialised table of distinct ``visitor`` and ``item`` pairs. Ties are broken
    by the lowest ``other_item``.

    A visitor with more than ``hub_visits`` items is a hub. Only non-hub visits are self-joined at
    the item level. Items with the same hubs form an equivalence class (``kind``); shared hubs are
    counted per pair of classes and added to the non-hub pair counts. Items in a class are otherwise
    interchangeable, so only its lowest ``k + 1`` can reach the top ``k`` through hubs alone.
    """
    hub_counts = visits.groupBy("visitor").count().filter(f"count > {hub_visits}")
    hubs = stage(hub_counts.select("visitor"), "hubs")
    if hubs.isEmpty():
        return top_rows(
            _count_item_pairs(visits).filter("item <> other_item"),
            ["item"],
            _RANK_ORDER,
            k,
        )

    visits_by_hubs = lookup_join(visits, hubs, ["visitor"], "left_semi")
    item_classes = stage(
        visits_by_hubs.groupBy("item").agg(F.expr(_VISITOR_SET_HASH_SQL)), "kinds"
    )
    representatives = stage(
        top_rows(item_classes, ["kind"], "item", k + 1), "lowest-of-kind"
    )
    class_visits = lookup_join(
        visits_by_hubs, representatives.filter("rank = 1"), ["item"]
    ).select("visitor", "kind")
    shared_hub_counts = stage(
        _count_item_pairs(stage(class_visits, "kind-visits")), "common-hubs"
    )

    non_hub_visits = lookup_join(
        lookup_join(visits, hubs, ["visitor"], "left_anti"),
        item_classes,
        ["item"],
        "left",
    )
    pairs = stage(
        _count_item_pairs(stage(non_hub_visits, "visits")).filter("item <> other_item"),
        "pairs",
    )
    direct_pairs = lookup_join(
        pairs,
        shared_hub_counts.withColumnRenamed("shared", "hubs"),
        ["kind", "other_kind"],
        "left",
    ).selectExpr("item", "other_item", "shared + coalesce(hubs, 0) AS shared")

    class_candidates = lookup_join(
        shared_hub_counts, prefix_columns(representatives.drop("rank")), ["other_kind"]
    )
    top_per_class = stage(
        top_rows(class_candidates, ["kind"], _RANK_ORDER, k + 1), "best-of-kind"
    )
    hub_pairs = lookup_join(item_classes, top_per_class, ["kind"]).filter(
        "item <> other_item"
    )
    candidates = (
        direct_pairs.union(hub_pairs.select(direct_pairs.columns))
        .groupBy("item", "other_item")
        .agg(F.expr("max(shared) AS shared"))
    )
    return top_rows(candidates, ["item"], _RANK_ORDER, k)


def _count_item_pairs(visits: DataFrame) -> DataFrame:
    visit_counts = visits.groupBy("visitor").count()
    tasks = task_count_for_rows(
        visits.sparkSession,
        visit_counts.selectExpr("sum(count * count)").first()[0] or 0,
    )
    other_visits = prefix_columns(visits, keep=["visitor"])
    pairs = pair_join(visits, other_visits, ["visitor"], (1, 1), tasks).drop("visitor")
    return pairs.groupBy(pairs.columns).agg(F.expr("count(*) AS shared"))
