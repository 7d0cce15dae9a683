"""Prepare candidate listings for batch searches over many anchor listings."""

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.jobs import nights
from staylens.jobs.alternatives.search import (
    DENSE_CUBE_THRESHOLD,
    PROFILE_COLUMNS,
    AlternativeSearch,
    find_dense_cubes,
)
from staylens.operators import packed_sets
from staylens.operators.joins import lookup_join
from staylens.operators.ranking import PRUNED_RANKS
from staylens.plans.staging import stage, stage_if_large
from staylens.sources.inputs import HAS_POSITION

# Request defaults: at most 10 percent more expensive, within 2 km, top 20 results.
PRICE_MARGIN_PCT = Decimal(10)
MAX_DISTANCE_KM = 2.0
DEFAULT_TOP_N = 20

VALID_PARAMETERS_SQL = """((max_price_increase_pct IS NOT NULL AND n >= 1
    AND max_distance_km >= 0 AND max_distance_km < double('inf')) IS TRUE)"""


class Market:
    """Listings with a price and coordinates, materialized once and reused across searches.

    Candidates must match the anchor's room type and be within the distance and price limits. They
    are ranked by most shared amenities, then shortest distance, then lowest id. Amenities and
    availability are stored as bitmaps on each listing, so scoring a pair needs no extra join.
    """

    def __init__(
        self,
        listings: DataFrame,
        calendar: DataFrame | None = None,
        crowd_size: int = DENSE_CUBE_THRESHOLD,
    ):
        eligible_df = stage_if_large(
            listings.filter(f"price IS NOT NULL AND {HAS_POSITION}"), "priced"
        )
        frequent_amenities = packed_sets.most_common_members(eligible_df, "amenities")
        offers_df = eligible_df.withColumns(
            {
                "amenities": packed_sets.pack_set("amenities", frequent_amenities),
                "cents": F.expr("bigint(100 * price)"),
            }
        )
        if calendar is not None:
            offers_df = offers_df.join(
                _build_availability_bitmaps(calendar), "id", "left"
            )
        self.offers = stage(offers_df, "offers")
        self._crowd_size = crowd_size
        self._has_crowds = not find_dense_cubes(self.offers, crowd_size).isEmpty()

    def best_for_all(
        self,
        max_price_increase_pct: Decimal = PRICE_MARGIN_PCT,
        max_distance_km: float = MAX_DISTANCE_KM,
        n: int = DEFAULT_TOP_N,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Return the top ``n`` alternatives for each listing, ignoring availability.

        If ``among`` is given, only listings in its ``id`` column are used as anchors.
        """
        offers_df = self.offers.select("id", *PROFILE_COLUMNS)
        anchors_df = offers_df.selectExpr(
            "*", _price_ceiling_sql(str(max_price_increase_pct)), f"{n} AS n"
        )
        if among is not None:
            anchors_df = anchors_df.join(among, "id", "left_semi")
        return self._best(
            AlternativeSearch("id", max_distance_km, n), anchors_df, offers_df
        ).selectExpr(
            "id AS anchor_id",
            "rank",
            "listing_id",
            "number_of_common_amenities",
            "distance",
        )

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Return the top alternatives per request. Requires the calendar and deduplicated requests.

        Requests with invalid parameters, or whose anchor is not in ``offers``, produce no rows.
        """
        valid_df = requests_df.filter(VALID_PARAMETERS_SQL).withColumnRenamed(
            "listing_id", "id"
        )
        anchors_df = lookup_join(
            valid_df, self.offers.select("id", *PROFILE_COLUMNS), ["id"]
        ).selectExpr(
            "request_id",
            "id",
            *PROFILE_COLUMNS,
            _price_ceiling_sql("max_price_increase_pct"),
            "max_distance_km",
            "date",
            "n",
        )
        anchors_df = stage(anchors_df, "anchors")
        offers_df = self.offers.select(
            "id", *PROFILE_COLUMNS, "free_blocks", "free_bits"
        )
        # A very large n prevents early pruning; run those requests separately so others stay fast.
        n_ranges_df = anchors_df.groupBy(F.expr(f"n > {PRUNED_RANKS}")).agg(
            F.min("n"), F.max("n")
        )
        result_dfs = [
            self._best(
                AlternativeSearch("request_id", "max_distance_km", max_n, dated=True),
                anchors_df.filter(f"n BETWEEN {min_n} AND {max_n}"),
                offers_df,
            )
            for _, min_n, max_n in n_ranges_df.collect() or [(False, 1, 1)]
        ]
        top_df = stage_if_large(reduce(DataFrame.union, result_dfs), "answers")
        details_df = self.offers.selectExpr(
            "id AS listing_id", "name AS listing_name", "price"
        )
        return lookup_join(top_df, details_df, ["listing_id"]).select(
            "request_id",
            "rank",
            "listing_id",
            "listing_name",
            "number_of_common_amenities",
            "distance",
            "price",
        )

    def _best(
        self, search: AlternativeSearch, anchors_df: DataFrame, offers_df: DataFrame
    ) -> DataFrame:
        if self._has_crowds:
            return search.best_in_crowds(anchors_df, offers_df, self._crowd_size)
        return search.best(anchors_df, offers_df)


def _price_ceiling_sql(margin_pct: str) -> str:
    """Return SQL for the maximum allowed price in integer cents.

    This avoids floating-point error: with doubles, 100 plus 15 percent is less than 115.
    """
    return f"bigint(floor(cents * (100 + {margin_pct}) * 0.01)) AS ceiling"


def _build_availability_bitmaps(calendar: DataFrame) -> DataFrame:
    return (
        nights.build_day_bitmaps(calendar.filter("available"))
        .groupBy("id")
        .agg(F.expr("collect_list(struct(block, free)) AS blocks"))
        .selectExpr("id", "sort_array(blocks) AS blocks")
        .selectExpr("id", "blocks.block AS free_blocks", "blocks.free AS free_bits")
    )
