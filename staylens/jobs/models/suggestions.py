"""Recommend listings to returning guests using item-based collaborative filtering."""

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.jobs.guests import co_bookings
from staylens.jobs.models import scoring
from staylens.operators.joins import lookup_join, pair_join
from staylens.operators.ordering import number_rows
from staylens.operators.ranking import top_rows
from staylens.plans.sizing import task_count_for_rows
from staylens.plans.staging import stage, stage_if_large
from staylens.sources import sinks
from staylens.sources.inputs import Inputs, Source

DEFAULT_CUT_OFF = datetime.date(2016, 9, 1)
NEIGHBOURS = 20

_STAY_COLUMNS = ["reviewer_id", "listing_id"]
# Weights are integer millionths, so sums do not depend on row order. Adding 5 to the denominator
# is a shrinkage term that down-weights listings with few guests.
_VOTE_WEIGHT_SQL = "1000000 * shared_guests DIV (guests + 5)"
_STAYS_PER_PART = 5000


class StayRecommender:
    """Recommends listings from a DataFrame of distinct (``reviewer_id``, ``listing_id``) pairs."""

    def __init__(self, stays: DataFrame):
        self.stays = stage(stays, "stays")
        counts = self.stays.groupBy("listing_id").agg(F.expr("count(*) AS guests"))
        self._popularity = number_rows(
            counts.selectExpr("*", "-guests AS rarity"),
            ["rarity", "listing_id"],
            "popularity",
        ).drop("rarity")

    def suggestions(
        self, n: int = 10, min_stays: int = 2, neighbours: int = NEIGHBOURS
    ) -> DataFrame:
        """Rank the top ``n`` unvisited listings for each guest with at least ``min_stays`` stays.

        Uses item-based nearest neighbours: each listing a guest stayed at votes for its
        ``neighbours`` most co-booked listings, weighted by the share of its guests who also booked
        them. Guests with fewer than ``n`` results are topped up with other listings by popularity.
        """
        eligible = self._stay_counts().filter(f"stays >= {min_stays}")
        related = (
            co_bookings.find_top_co_booked(self.stays, neighbours)
            .join(self._popularity, "listing_id")
            .selectExpr("listing_id", "other_id", f"{_VOTE_WEIGHT_SQL} AS vote")
        )
        # Size tasks for the join's fan-out; Spark would size them by the much smaller input.
        num_tasks = task_count_for_rows(
            self.stays.sparkSession, self.stays.count() * (neighbours + 1)
        )
        history = stage_if_large(
            lookup_join(self.stays, eligible, ["reviewer_id"]), "voters"
        )
        partitioned = history.repartition(num_tasks, *_STAY_COLUMNS)
        pairs = pair_join(
            partitioned, stage(related, "related"), ["listing_id"], min_tasks=num_tasks
        )
        votes = pairs.selectExpr(
            "reviewer_id", "other_id AS listing_id", "stays", "vote", "false AS visited"
        )
        # Sum each guest's votes in one partition, salting guests with many stays to limit skew.
        scores = (
            votes.union(history.selectExpr(*_STAY_COLUMNS, "stays", "0", "true"))
            .withColumn(
                "part",
                F.expr(f"pmod(hash(listing_id), 1 + stays DIV {_STAYS_PER_PART})"),
            )
            .repartition(num_tasks, "reviewer_id", "part")
            .groupBy(*_STAY_COLUMNS, "part")
            .agg(F.expr("sum(vote) AS score"), F.expr("any(visited) AS visited"))
            .filter("NOT visited")
            .drop("visited", "part")
        )
        ranked = stage(_best(scores, n), "learned")
        needs_fallback = eligible.join(
            ranked.filter(f"rank = {n}"), "reviewer_id", "left_anti"
        )
        fallback = self.most_booked(needs_fallback, n).selectExpr(
            *_STAY_COLUMNS, "-rank AS score"
        )
        candidates = (
            ranked.drop("rank")
            .unionByName(fallback)
            .repartition(num_tasks, "reviewer_id")
        )
        merged = candidates.groupBy(_STAY_COLUMNS).max("score")
        return _best(merged.toDF(*_STAY_COLUMNS, "score"), n).select(
            "reviewer_id", "rank", "listing_id"
        )

    def most_booked(self, guests: DataFrame, n: int = 10) -> DataFrame:
        """Return the ``n`` most booked unvisited listings for each ``reviewer_id`` in ``guests``.

        In the popularity ranking, every result lies within ``n`` positions after either the start
        or a visited listing. Only those positions are checked, however many stays the guest has.
        """
        stay_counts = self._stay_counts().join(guests, "reviewer_id", "left_semi")
        visited = lookup_join(
            self.stays, stage_if_large(stay_counts, "guests"), ["reviewer_id"]
        )
        popular_visited = lookup_join(visited, self._popularity, ["listing_id"]).filter(
            f"popularity < stays + {n}"
        )
        num_tasks = task_count_for_rows(
            self.stays.sparkSession, self.stays.count() * (n + 1)
        )
        candidates = (
            popular_visited.select("reviewer_id", "popularity")
            .union(guests.selectExpr("reviewer_id", "-1"))
            .repartition(
                num_tasks, "reviewer_id", F.expr(f"popularity DIV {_STAYS_PER_PART}")
            )
            .selectExpr("*", f"explode(sequence(0, {n})) AS step")
            .groupBy("reviewer_id", F.expr("popularity + step AS popularity"))
            .agg(F.expr("min(step) > 0 AS is_new"))
        )
        top_n = top_rows(candidates.filter("is_new"), ["reviewer_id"], "popularity", n)
        return lookup_join(
            stage_if_large(top_n, "places"), self._popularity, ["popularity"]
        ).select("reviewer_id", "rank", "listing_id")

    def hit_rates(
        self, suggestions: DataFrame, later_stays: DataFrame, n: int = 10
    ) -> DataFrame:
        """Return one row of model and baseline hit rates for guests who later booked a new listing."""
        new_stays = stage(
            later_stays.join(self.stays, _STAY_COLUMNS, "left_anti"), "new-stays"
        )
        covered_guests = suggestions.filter("rank = 1").select("reviewer_id")
        active_guests = new_stays.select("reviewer_id").distinct()
        test_guests = stage(
            covered_guests.join(active_guests, "reviewer_id"), "testable"
        )
        predictions = suggestions.selectExpr(*_STAY_COLUMNS, "true AS learned").union(
            self.most_booked(test_guests, n).selectExpr(*_STAY_COLUMNS, "false")
        )
        hits = (
            predictions.join(new_stays, _STAY_COLUMNS)
            .groupBy("reviewer_id")
            .agg(
                F.expr("any(learned) AS hit"),
                F.expr("any(NOT learned) AS most_booked_hit"),
            )
        )
        return test_guests.join(hits, "reviewer_id", "left").selectExpr(
            "count(*) AS testable_guests",
            "try_divide(count_if(hit), count(*)) AS hit_rate",
            "try_divide(count_if(most_booked_hit), count(*)) AS most_booked_hit_rate",
        )

    def _stay_counts(self) -> DataFrame:
        return self.stays.groupBy("reviewer_id").agg(F.expr("count(*) AS stays"))


def guest_recommendations(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    cut_off: datetime.date = DEFAULT_CUT_OFF,
    n: int = 10,
    neighbours: int = NEIGHBOURS,
) -> DataFrame:
    """Recommend listings to returning guests from stays before ``cut_off``; evaluate on the rest.

    Each stay adds to the scores of the ``neighbours`` listings most often co-booked with it.
    """
    sinks.require_new_path(spark, output)
    inputs = Inputs.of(spark, source)
    listing_rows = inputs.typed("listings", "id")
    reviews = inputs.typed("reviews", *_STAY_COLUMNS, "date")
    before_cut_off = F.col("date") < cut_off
    recommender = StayRecommender(
        co_bookings.stays(listing_rows, reviews.filter(before_cut_off))
    )
    later_stays = co_bookings.stays(listing_rows, reviews.filter(~before_cut_off))
    evaluate = partial(recommender.hit_rates, later_stays=later_stays, n=n)
    suggestions = recommender.suggestions(n, neighbours=neighbours)
    return scoring.publish_model_results(
        "guest recommendations", suggestions, evaluate, output
    )


def _best(scores: DataFrame, n: int) -> DataFrame:
    return top_rows(scores, ["reviewer_id"], "score DESC, listing_id", n)
