"""Market segmentation: k-means over amenity sets, with one feature per amenity."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.jobs.models.terms import build_term_encoder
from staylens.operators.joins import lookup_join
from staylens.operators.sampling import DEFAULT_SEED
from staylens.plans.staging import stage
from staylens.sources import sinks
from staylens.sources.inputs import Inputs, Source

_MAX_ITERATIONS = 40
_CONVERGENCE_TOLERANCE = 0.01
_MIN_CONVERGED_SHARE = 0.99


def fit_segments(
    listings: DataFrame, segments: int = 8, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, DataFrame]:
    """Return the assignments (``id``, ``segment``, ``squared_distance``) and the segment centres.

    Spark ML fits the initial clusters. The result is validated against a DataFrame of centres, and
    listings are reassigned until at least 99 percent of them belong to their nearest centre.
    """
    members = stage(_run_clustering(listings, segments, seed), "members")
    while True:
        centres = stage(compute_segment_centres(members), "centres")
        distances = stage(_compute_centre_distances(members, centres), "distances")
        if distances.selectExpr(
            f"avg(int(nearest = segment)) < {_MIN_CONVERGED_SHARE}"
        ).first()[0]:
            members = listings.join(
                distances.selectExpr("id", "nearest AS segment"), "id"
            )
        else:
            return distances.drop("nearest"), centres


def _run_clustering(listings: DataFrame, segments: int, seed: int) -> DataFrame:
    encoder, num_amenities = build_term_encoder(listings, "amenities", "features")
    if not num_amenities:
        return listings.withColumn("segment", F.lit(0))
    encoded = encoder.transform(listings)
    kmeans = KMeans(
        k=segments,
        seed=seed,
        maxIter=_MAX_ITERATIONS,
        tol=_CONVERGENCE_TOLERANCE,
        predictionCol="segment",
    )
    return kmeans.fit(encoded).transform(encoded).drop("features")


def compute_segment_centres(members: DataFrame) -> DataFrame:
    """Compute the ``share`` of each segment's listings that have each amenity."""
    segment_sizes = members.groupBy("segment").agg(F.expr("count(*) AS size"))
    grouped = members.selectExpr("segment", "explode(amenities) AS amenity").groupBy(
        "segment", "amenity"
    )
    return (
        grouped.agg(F.expr("count(*) AS listings"))
        # Safe to broadcast: one row per segment, regardless of input size.
        .join(F.broadcast(segment_sizes), "segment").selectExpr(
            "segment", "amenity", "listings", "listings / size AS share"
        )
    )


def _compute_centre_distances(members: DataFrame, centres: DataFrame) -> DataFrame:
    """Compute each listing's ``squared_distance`` to its own centre and its ``nearest`` segment."""
    sq_norms = centres.groupBy("segment").agg(
        F.expr("sum(share * share)")
    ).collect() or [(0, 0.0)]
    shares = centres.groupBy("amenity").agg(
        F.expr("map_from_entries(collect_list(struct(segment, share))) AS shares")
    )
    distance_entries = ", ".join(
        f"{segment}, greatest({sq_norm!r}D + sum(1 - 2 * coalesce(shares[{segment}], 0)), 0)"
        for segment, sq_norm in sorted(sq_norms)
    )
    min_distance = "array_min(map_values(distances))"
    nearest = f"map_keys(distances)[int(array_position(map_values(distances), {min_distance})) - 1]"
    listing_amenities = members.selectExpr(
        "id", "segment", "explode(amenities) AS amenity"
    )
    return (
        lookup_join(listing_amenities, shares, ["amenity"])
        .groupBy("id", "segment")
        .agg(F.expr(f"map({distance_entries}) AS distances"))
        .selectExpr(
            "id",
            "segment",
            "distances[segment] AS squared_distance",
            f"if(distances[segment] <= {min_distance} + 1e-9, segment, {nearest}) AS nearest",
        )
    )


def listing_segments(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    segments: int = 8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster listings into segments by their amenities; write ``centres`` and ``members``."""
    sinks.require_new_path(spark, output)
    listings = (
        Inputs.of(spark, source).listings("amenities").filter("size(amenities) > 0")
    )
    members, centres = fit_segments(stage(listings, "equipped"), segments, seed)
    if output:
        sinks.write_table(centres, f"{output}/centres")
    return sinks.publish_table(
        members.withColumnRenamed("id", "listing_id"), output and f"{output}/members"
    )
