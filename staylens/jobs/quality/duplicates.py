"""Detect duplicate listings: the same property advertised under multiple ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import packed_sets
from staylens.operators.clusters import single_linkage_clusters
from staylens.operators.joins import lookup_join
from staylens.plans.staging import stage, stage_if_large
from staylens.sources import sinks
from staylens.sources.inputs import Inputs, Source

LARGE_HOST_THRESHOLD = 500


def find_duplicate_groups(
    listings: DataFrame,
    km: float = 0.05,
    overlap_pct: int = 80,
    busy: int = LARGE_HOST_THRESHOLD,
) -> DataFrame:
    """Return ``listing_id``, ``group_id`` and ``group_size`` for geolocated duplicate listings.

    Two listings match if they have the same host and room type, lie within ``km`` and their
    amenities have a Jaccard similarity of at least ``overlap_pct`` percent. Matches are grouped
    transitively. For hosts with more than ``busy`` listings, prefix filtering limits comparisons
    to listings that share a rare amenity, without missing any match.
    """
    candidates = stage(
        listings.filter("host_id IS NOT NULL AND size(amenities) > 0").select(
            "id", "latitude", "longitude", "host_id", "room_type", "amenities"
        ),
        "homes",
    )
    common_amenities = packed_sets.most_common_members(candidates, "amenities")
    intersection_size = packed_sets.intersection_count_sql(
        "amenities", "other_amenities"
    )
    union_size = packed_sets.union_count_sql("amenities", "other_amenities")
    max_intersection_size = packed_sets.intersection_upper_bound_sql(
        "amenities", "other_amenities"
    )
    min_union_size = "bit_count(amenities.bits | other_amenities.bits)"
    large_hosts = (
        candidates.groupBy("host_id")
        .count()
        .filter(f"count > {busy}")
        .select("host_id")
    )
    use_prefix_filter = overlap_pct > 0 and not large_hosts.isEmpty()
    if use_prefix_filter:
        candidates = _with_rarest_amenities(candidates, large_hosts, overlap_pct)
    groups = single_linkage_clusters(
        candidates.withColumn(
            "amenities", packed_sets.pack_set("amenities", common_amenities)
        ),
        km,
        same=["host_id", "room_type"],
        alike=f"""100 * {max_intersection_size} >= {overlap_pct} * {min_union_size}
                  AND 100 * {intersection_size} >= {overlap_pct} * {union_size}""",
        meet_on="rarest" if use_prefix_filter else None,
    )
    groups = stage_if_large(groups.select("id", "group_id"), "groups")
    group_sizes = groups.groupBy("group_id").agg(F.expr("count(*) AS group_size"))
    return lookup_join(
        groups, group_sizes.filter("group_size > 1"), ["group_id"]
    ).selectExpr("id AS listing_id", "group_id", "group_size")


def _with_rarest_amenities(
    listings: DataFrame, large_hosts: DataFrame, overlap_pct: int
) -> DataFrame:
    """Add ``rarest``, an amenity prefix long enough that any duplicate must share an element.

    Amenities are sorted by ascending frequency within the host's listings, so two duplicates both
    have their rarest shared amenity in their prefixes. Listings of hosts outside ``large_hosts``
    get a constant blocking key, so none of their pairs are filtered out.
    """
    exploded = lookup_join(listings, large_hosts, ["host_id"], "left_semi").selectExpr(
        "id", "host_id", "explode(amenities) AS amenity"
    )
    prefix_length = (
        f"greatest(int(count(*) - ceil(count(*) * {overlap_pct} / 100)), 0) + 1"
    )
    by_rarity = "sort_array(collect_list(struct(count, amenity))).amenity"
    prefixes = (
        lookup_join(
            exploded,
            exploded.groupBy("host_id", "amenity").count(),
            ["host_id", "amenity"],
        )
        .groupBy("id")
        .agg(F.expr(f"slice({by_rarity}, 1, {prefix_length}) AS rarest"))
    )
    keyed = listings.join(prefixes, "id", "left")
    return stage(
        keyed.withColumn("rarest", F.expr("coalesce(rarest, array(''))")), "keyed-homes"
    )


def duplicate_listing_groups(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    km: float = 0.05,
    overlap_pct: int = 80,
) -> DataFrame:
    """Group duplicate listings of the same property, which inflate counts and clutter results."""
    listings = Inputs.of(spark, source).located_listings(
        "host_id", "room_type", "amenities"
    )
    return sinks.publish_table(find_duplicate_groups(listings, km, overlap_pct), output)
