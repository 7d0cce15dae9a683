"""Neighbourhood classification from labelled listings, for areas without boundary polygons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions import sphere
from staylens.jobs.models import scoring
from staylens.operators.joins import lookup_join
from staylens.operators.nearby import CUBE, join_within_distance_by_origin
from staylens.operators.ranking import top_rows
from staylens.plans.sizing import task_count_for_rows
from staylens.plans.staging import stage
from staylens.sources import sinks
from staylens.sources.inputs import Inputs, Source

BANDWIDTH_KM = 0.35

_POSITION_COLUMNS = ["latitude", "longitude"]
_RADIUS_IN_BANDWIDTHS = 4
_CUBES_PER_BANDWIDTH = 8
# Upper estimate of the distinct labels near a query point, used to size tasks.
_TALLIES_PER_SITE = 16
# The largest cube covers the whole Earth, so every listing gets a fallback label.
_FALLBACK_CUBES_KM = [4.0**exponent for exponent in range(1, 8)]


def with_labels(listings: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``label``: the listing's non-blank neighbourhood, or null if missing or conflicting."""
    resolved_labels = (
        labels.filter("neighbourhood <> ''")
        .groupBy("id")
        .agg(
            F.expr(
                "if(min(neighbourhood) = max(neighbourhood), min(neighbourhood), NULL) label"
            )
        )
    )
    return listings.join(resolved_labels, "id", "left")


def compute_local_votes(
    listings: DataFrame, train_df: DataFrame, bandwidth_km: float = BANDWIDTH_KM
) -> DataFrame:
    """Return ``id`` and the ``voted`` label for listings with nearby training examples.

    Votes are weighted by distance with a Gaussian kernel. Training examples are pre-aggregated by
    grid cube and label, and listings in a cube share one query point, which bounds the join size
    in dense areas.
    """
    cube = sphere.cube(bandwidth_km / _CUBES_PER_BANDWIDTH).alias("cube")
    position_exprs = [
        F.expr(f"min_by({name}, id) AS {name}") for name in _POSITION_COLUMNS
    ]
    train_points = train_df.groupBy(cube, "label").agg(
        F.expr("count(*) AS examples"), *position_exprs
    )
    listing_cubes = listings.select("id", *_POSITION_COLUMNS, cube)
    query_points = stage(
        listing_cubes.groupBy("cube").agg(F.expr("min(id) AS id"), *position_exprs),
        "sites",
    )
    num_tasks = task_count_for_rows(
        query_points.sparkSession, query_points.count() * _TALLIES_PER_SITE
    )
    pairs = join_within_distance_by_origin(
        query_points,
        train_points.drop("cube"),
        _RADIUS_IN_BANDWIDTHS * bandwidth_km,
        num_tasks,
    )
    # Integer weights make the sum order-independent, so near-ties resolve deterministically.
    weight_sql = (
        f"other_examples * bigint(1e7 * exp(-pow(distance / {bandwidth_km}, 2) / 2))"
    )
    group_columns = [*CUBE, "id", "cube"]
    votes = pairs.groupBy(*group_columns, "other_label").agg(
        F.expr(f"sum({weight_sql}) AS votes")
    )
    top_labels = top_rows(votes, group_columns, "votes DESC, other_label", 1).select(
        "cube", "other_label"
    )
    return lookup_join(listing_cubes, top_labels, ["cube"]).selectExpr(
        "id", "other_label AS voted"
    )


def predict_labels(
    listings: DataFrame, train_df: DataFrame, bandwidth_km: float = BANDWIDTH_KM
) -> DataFrame:
    """Add ``predicted_neighbourhood`` using a distance-weighted vote.

    Falls back to the most frequent label in the smallest enclosing cube that has training data.
    """
    local_predictions = listings.join(
        compute_local_votes(listings, train_df, bandwidth_km), "id", "left"
    )
    local_predictions = stage(local_predictions, "votes")
    label_counts = _assign_cubes(train_df).groupBy("side", "cube", "label").count()
    top_labels = top_rows(label_counts, ["side", "cube"], "count DESC, label", 1)
    unmatched = _assign_cubes(
        local_predictions.filter("voted IS NULL").select("id", *_POSITION_COLUMNS)
    )
    fallback_predictions = (
        lookup_join(
            unmatched, top_labels, ["side", "cube"], growth=len(_FALLBACK_CUBES_KM)
        )
        .groupBy("id")
        .agg(F.expr("min_by(label, side) AS guess"))
    )
    return local_predictions.join(fallback_predictions, "id", "left").selectExpr(
        *listings.columns, "coalesce(voted, guess) AS predicted_neighbourhood"
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row with the classification accuracy on labelled held-out listings."""
    return predictions.filter("held_out AND label IS NOT NULL").selectExpr(
        "count(*) AS held_out_listings",
        "avg(int(label <=> predicted_neighbourhood)) AS accuracy",
    )


def neighbourhood_classifier(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    bandwidth_km: float = BANDWIDTH_KM,
) -> DataFrame:
    """Predict each listing's neighbourhood from nearby labels, holding out ids divisible by 5."""
    sinks.require_new_path(spark, output)
    inputs = Inputs.of(spark, source)
    labels = inputs.typed("neighborhood_test", "id", "neighbourhood")
    listings = with_labels(inputs.located_listings(), labels).selectExpr(
        "*", scoring.HELD_OUT_SQL
    )
    listings = stage(listings, "labelled")
    train_df = listings.filter("label IS NOT NULL AND NOT held_out")
    predictions = predict_labels(listings, train_df, bandwidth_km).selectExpr(
        "id AS listing_id", "held_out", "label", "predicted_neighbourhood"
    )
    return scoring.publish_model_results(
        "neighbourhood classifier", predictions, held_out_accuracy, output
    )


def _assign_cubes(points: DataFrame) -> DataFrame:
    exploded = points.withColumn("side", F.explode(F.lit(_FALLBACK_CUBES_KM)))
    return exploded.withColumn("cube", sphere.cube(F.col("side")))
