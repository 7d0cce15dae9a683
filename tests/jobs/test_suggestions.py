from staylens.jobs.models import suggestions
from staylens.jobs.models.suggestions import StayRecommender
from staylens.plans import sizing
from tests.comparing import assert_same_rows, collect_rows
from tests.shuffles import collect_shuffles


def make_stay_history(spark, num_guests: int) -> StayRecommender:
    stays_df = spark.range(6 * num_guests).selectExpr(
        "id DIV 6 AS reviewer_id", f"pmod(xxhash64(id), {num_guests}) AS listing_id"
    )
    return StayRecommender(stays_df.distinct())


def test_shuffle_task_count_scales_with_vote_count(spark, monkeypatch):
    monkeypatch.setattr(sizing, "_ROWS_PER_TASK", 2000)
    vote_shuffle = max(collect_shuffles(make_stay_history(spark, 400).suggestions))
    assert vote_shuffle.rows > 20_000
    assert vote_shuffle.rows / vote_shuffle.tasks <= 2000


def test_partial_vote_aggregation_preserves_suggestions(spark, monkeypatch):
    recommender = make_stay_history(spark, 30)
    expected = collect_rows(recommender.suggestions(neighbours=2))
    monkeypatch.setattr(suggestions, "_STAYS_PER_PART", 2)
    assert_same_rows(recommender.suggestions(neighbours=2), expected)
