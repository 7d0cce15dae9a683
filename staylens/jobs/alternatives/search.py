"""Exact top-n search for alternatives to many anchor listings, including in dense areas.

The default plan is a single distance join that filters and scores pairs as they are generated, so
only each task's top pairs are shuffled. Dense areas add three pruning steps. First, duplicate
offers that can never reach the top n are dropped. Next, searching a sample gives each anchor a
score threshold that its final results are guaranteed to meet. Finally, similar offers are grouped
into buckets, and an anchor is joined only to buckets whose minimum price, amenity union and
bounding box could meet its threshold.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions import daysets, sphere
from staylens.operators import packed_sets
from staylens.operators.joins import TASK_COLUMN, lookup_join, pair_join, prefix_columns
from staylens.operators.nearby import join_within_distance
from staylens.operators.ordering import number_rows
from staylens.operators.ranking import top_rows
from staylens.plans.sizing import UNKNOWN_SIZE_BYTES, parallelism
from staylens.plans.staging import stage

PROFILE_COLUMNS = ["room_type", "cents", "latitude", "longitude", "amenities"]
DENSE_CUBE_THRESHOLD = 2000

_DENSE_CUBE_KM = 2.0
_CUBE_DIAGONAL_KM = 1.75 * _DENSE_CUBE_KM
_SAMPLE_ONE_IN = 16
_COMMON_AMENITIES_SQL = packed_sets.intersection_count_sql(
    "amenities", "other_amenities"
)
_CANDIDATE_FILTER = "other_cents <= ceiling AND id <> other_id"
_RANKING_ORDER = "number_of_common_amenities DESC, distance, listing_id"


def find_dense_cubes(offers: DataFrame, density_threshold: int) -> DataFrame:
    """Return the spatial cubes with more than ``density_threshold`` offers, with their ``count``."""
    counts = offers.groupBy(sphere.cube(_DENSE_CUBE_KM).alias("cube")).count()
    return counts.filter(f"count > {density_threshold}")


@dataclass(frozen=True)
class AlternativeSearch:
    """Search for the top ``n`` offers near each anchor, where ``key`` identifies an anchor.

    Anchors and offers have ``id`` and the ``PROFILE_COLUMNS``. Anchors also have ``ceiling``, the
    maximum price in cents, and ``n``, which must not exceed ``most``. ``km`` is a fixed radius or
    an anchor column name. If ``dated``, anchors have a ``date`` and offers have their availability.
    """

    key: str
    km: float | str
    most: int
    dated: bool = False

    def best(self, anchors: DataFrame, offers: DataFrame) -> DataFrame:
        """Return the ``listing_id``, scores and ``rank`` of each anchor's top offers."""
        pairs = join_within_distance(
            anchors, offers, self.km, ["room_type"], self.key, tiled=True
        )
        top_matches = self._chosen(pairs.filter(_CANDIDATE_FILTER))
        # With a per-anchor radius, an anchor's pairs may be spread across several tasks.
        return self._merged(top_matches) if isinstance(self.km, str) else top_matches

    def best_in_crowds(
        self, anchors: DataFrame, offers: DataFrame, density_threshold: int
    ) -> DataFrame:
        """Return the same result as ``best``, with extra pruning for dense cubes."""
        offers = stage(self._without_spare_copies(offers), "offers")
        return self._best_above_sample(anchors, offers, density_threshold, depth=1)

    def _best_above_sample(
        self, anchors: DataFrame, offers: DataFrame, density_threshold: int, depth: int
    ) -> DataFrame:
        dense_cubes = stage(
            find_dense_cubes(offers, density_threshold), "crowded-cubes"
        )
        if dense_cubes.isEmpty():
            return self.best(anchors, offers)
        offers_with_cube = offers.withColumn("cube", sphere.cube(_DENSE_CUBE_KM))
        dense_offers = lookup_join(offers_with_cube, dense_cubes, ["cube"])
        sparse_offers = lookup_join(
            offers_with_cube, dense_cubes, ["cube"], "left_anti"
        ).select(offers.columns)

        # The n-th best score in a sample is a lower bound on the n-th best score in the full set.
        sample = dense_offers.filter(
            f"pmod(xxhash64(id, {depth}), {_SAMPLE_ONE_IN}) = 0"
        )
        sample = stage(sample.select(offers.columns), "sample")
        score_thresholds = (
            self._best_above_sample(anchors, sample, density_threshold, depth + 1)
            .filter("rank = n")
            .selectExpr(
                self.key,
                "number_of_common_amenities AS bar_common",
                "distance AS bar_km",
            )
        )
        bounded_anchors = stage(
            anchors.join(score_thresholds, self.key, "left").fillna({"bar_common": -1}),
            "bars",
        )
        max_common_sql = packed_sets.intersection_upper_bound_sql(
            "amenities", "other_amenities"
        )
        threshold_filter = f"""{_CANDIDATE_FILTER} AND {max_common_sql} >= bar_common AND {_COMMON_AMENITIES_SQL} >= bar_common
            AND ({_COMMON_AMENITIES_SQL} > bar_common OR distance <= bar_km) AND distance <= {self.km}"""
        sparse_pairs = join_within_distance(
            bounded_anchors, sparse_offers, self.km, ["room_type"], self.key, tiled=True
        )
        dense_pairs = self.pairs_in_promising_bundles(bounded_anchors, dense_offers)
        top_matches = self._chosen(sparse_pairs.filter(threshold_filter)).union(
            self._chosen(dense_pairs.filter(threshold_filter))
        )
        return self._merged(top_matches)

    def pairs_in_promising_bundles(
        self, bounded_anchors: DataFrame, dense_offers: DataFrame
    ) -> DataFrame:
        """Join anchors to the offers in every bucket that could meet ``bar_common`` and ``bar_km``.

        A ``cube`` with ``count`` offers is split into about sqrt(count) buckets, keyed by ``bundle``.
        """
        with_sort_keys = dense_offers.withColumns(
            {
                "commonest_first": F.expr(
                    "reverse(lpad(bin(amenities.bits), 64, '0'))"
                ),
                "curve": sphere.z_order(),
            }
        )
        order = ["cube", "room_type", "commonest_first", "curve", "id"]
        bucketed_offers = number_rows(with_sort_keys, order, "place").withColumn(
            "bundle", F.expr("struct(cube, place DIV ceil(sqrt(count)) AS number)")
        )
        bucket_stats = (
            bucketed_offers.withColumns(sphere.cartesian_km("at_"))
            .groupBy("bundle", "room_type")
            .agg(
                *(
                    F.expr(f"min_by({name}, id) AS {name}")
                    for name in ("latitude", "longitude")
                ),
                *sphere.bounding_box("at_"),
                F.expr("min(cents) AS cents"),
                F.expr("bit_or(amenities.bits) AS bits"),
                F.expr("max(size(amenities.rest)) AS most_rare"),
                F.expr("max(bit_count(amenities.bits) + size(amenities.rest)) AS most"),
            )
        )
        search_radius = (
            "reach" if isinstance(self.km, str) else self.km + _CUBE_DIAGONAL_KM
        )
        origins = bounded_anchors.withColumns(
            {
                "reach": F.expr(f"{self.km} + {_CUBE_DIAGONAL_KM}D"),
                **sphere.cartesian_km("at_"),
            }
        )
        max_common_sql = """least(other_most, bit_count(amenities.bits & other_bits)
                                       + least(size(amenities.rest), other_most_rare))"""
        min_distance_sql = sphere.distance_to_box_sql("at_", "other_")
        candidate_buckets = (
            join_within_distance(
                origins,
                stage(bucket_stats, "bundles"),
                search_radius,
                ["room_type"],
                self.key,
            )
            .filter(f"other_cents <= ceiling AND {max_common_sql} >= bar_common")
            .filter(
                f"{min_distance_sql} <= if({max_common_sql} > bar_common, {self.km}, bar_km)"
            )
            .select(*bounded_anchors.columns, "other_bundle")
            # Also stops codegen from fusing both joins into one method too large for Java to compile.
            .repartition(parallelism(bounded_anchors.sparkSession), self.key)
        )
        offers = bucketed_offers.drop(
            "cube", "count", "commonest_first", "curve", "place"
        )
        offers = prefix_columns(offers, keep=["room_type"])
        pairs = pair_join(
            candidate_buckets,
            offers,
            ["other_bundle", "room_type"],
            growth=(UNKNOWN_SIZE_BYTES, 1),
        )
        return pairs.withColumn("distance", sphere.distance_km())

    def _chosen(self, pairs: DataFrame) -> DataFrame:
        if self.dated:
            is_available = daysets.contains_day(
                "other_free_blocks", "other_free_bits", "date"
            )
            pairs = pairs.filter(F.isnull("date") | is_available)
        group_keys = (
            [self.key, TASK_COLUMN] if TASK_COLUMN in pairs.columns else [self.key]
        )
        scored = pairs.selectExpr(
            *group_keys,
            "n",
            "other_id AS listing_id",
            f"{_COMMON_AMENITIES_SQL} AS number_of_common_amenities",
            "distance",
        )
        return (
            top_rows(scored, group_keys, _RANKING_ORDER, self.most)
            .filter("rank <= n")
            .drop(TASK_COLUMN)
        )

    def _merged(self, partial_rankings: DataFrame) -> DataFrame:
        """Merge partial rankings into one per anchor. They are too small to be worth pruning again."""
        rank_sql = (
            f"row_number() OVER (PARTITION BY {self.key} ORDER BY {_RANKING_ORDER})"
        )
        return partial_rankings.withColumn("rank", F.expr(rank_sql)).filter("rank <= n")

    def _without_spare_copies(self, offers: DataFrame) -> DataFrame:
        """Drop offers with duplicate profiles that can never reach the top n.

        Identical profiles always rank by id, so keep the lowest ``most + 1`` ids (one extra because
        the anchor may be among them). A dated search also keeps that many per available day.
        """
        top_per_profile = top_rows(
            offers.select("id", *PROFILE_COLUMNS), PROFILE_COLUMNS, "id", self.most + 1
        )
        retained_ids = top_per_profile.select("id")
        if self.dated:
            duplicate_groups = top_per_profile.filter(f"rank > {self.most}").selectExpr(
                *PROFILE_COLUMNS, "id AS stack"
            )
            availability_blocks = lookup_join(
                offers, duplicate_groups, PROFILE_COLUMNS
            ).selectExpr("id", "stack", "inline(arrays_zip(free_blocks, free_bits))")
            available_days = daysets.explode_days(
                availability_blocks, "free_blocks", "free_bits"
            )
            top_per_day = top_rows(
                available_days, ["stack", "day"], "id", self.most + 1
            )
            retained_ids = retained_ids.union(top_per_day.select("id"))
        return offers.join(retained_ids, "id", "left_semi")
