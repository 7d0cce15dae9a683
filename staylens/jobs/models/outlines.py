"""Infer neighbourhood polygons from labelled listings."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.errors import InvalidArgumentError
from staylens.functions.sphere import KM_PER_DEGREE
from staylens.jobs.models.labels import compute_local_votes, with_labels
from staylens.operators import overlay
from staylens.operators.clusters import single_linkage_clusters
from staylens.operators.joins import lookup_join
from staylens.operators.ordering import number_rows
from staylens.plans.staging import stage
from staylens.sources import sinks
from staylens.sources.inputs import Inputs, Source

CELL_KM = 0.15
MARGIN_KM = 0.9
LINK_KM = 2.0


def infer_outlines(
    labelled_listings: DataFrame,
    link_km: float = LINK_KM,
    margin_km: float = MARGIN_KM,
    min_listings: int = 1,
    cell_km: float = CELL_KM,
) -> DataFrame:
    """Build a boundaries table with one feature per cluster of listings that share a label.

    Labels are trimmed and lowercased, and listings that disagree with the local vote are treated as
    mislabelled. The rest are grouped by single-linkage clustering within ``link_km``, which
    separates same-named neighbourhoods in different towns. Each cluster is assigned the grid cells
    within ``margin_km`` where its label wins the vote, so polygons can have any shape and never
    overlap.
    """
    if cell_km <= 0 or margin_km < 0:
        raise InvalidArgumentError(
            "the cell size must be positive, and the margin not negative"
        )
    normalized = stage(
        labelled_listings.selectExpr(
            "id",
            "latitude",
            "longitude",
            "city",
            "trim(label) AS name",
            "lower(trim(label)) label",
        ).filter("label <> ''"),
        "labelled",
    )
    members = _cluster_listings(normalized, link_km, min_listings)
    features = members.groupBy("part").agg(
        F.expr("mode(name, true) AS neighbourhood"),
        F.expr("mode(city, true) AS neighbourhood_group"),
        F.expr("count(*) AS listings"),
    )
    features = number_rows(features, ["part"], "feature_pos")
    members = lookup_join(members, features.select("part", "feature_pos"), ["part"])

    cells_per_degree = math.ceil(KM_PER_DEGREE / cell_km)
    candidate_cells = stage(
        _get_candidate_cells(members, cells_per_degree, margin_km), "claims"
    )
    cell_centres = (
        candidate_cells.select("x", "y")
        .distinct()
        .selectExpr(
            "shiftleft(x, 32) + y AS id",
            f"(y + 0.5D) / {cells_per_degree} AS latitude",
            f"(x + 0.5D) / {cells_per_degree} AS longitude",
        )
    )
    assigned_cells = (
        candidate_cells.join(
            compute_local_votes(cell_centres, normalized),
            F.expr("id = shiftleft(x, 32) + y"),
        )
        .filter("label = voted")
        .groupBy("x", "y")
        .agg(F.expr("min(feature_pos) AS owner"))
    )
    outlines = overlay.build_geometries(
        stage(overlay.cell_borders(assigned_cells, cells_per_degree), "borders")
    )
    return features.drop("part").join(outlines, "feature_pos")


def infer_neighbourhood_outlines(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    link_km: float = LINK_KM,
    margin_km: float = MARGIN_KM,
    min_listings: int = 1,
    cell_km: float = CELL_KM,
    first_pos: int = 0,
) -> DataFrame:
    """Infer neighbourhood polygons from labelled listings and return them as a boundaries table.

    To extend an existing boundary file, set ``first_pos`` above its highest ``feature_pos`` so that
    existing polygons take precedence.
    """
    inputs = Inputs.of(spark, source)
    labels = inputs.typed("neighborhood_test", "id", "neighbourhood")
    labelled_listings = with_labels(inputs.located_listings("city"), labels)
    outlines = infer_outlines(
        labelled_listings, link_km, margin_km, min_listings, cell_km
    )
    renumbered = outlines.withColumn("feature_pos", F.col("feature_pos") + first_pos)
    return sinks.publish_table(renumbered, output)


def _cluster_listings(
    listings: DataFrame, link_km: float, min_listings: int
) -> DataFrame:
    """Cluster listings whose label matches the local vote, adding ``part`` as the feature key."""
    valid_listings = listings.join(
        compute_local_votes(listings, listings), "id"
    ).filter("label = voted")
    valid_listings = stage(
        valid_listings.select("id", "latitude", "longitude", "label"), "trusted"
    )
    members = single_linkage_clusters(valid_listings, link_km, same=["label"])
    members = stage(
        members.join(listings.select("id", "name", "city"), "id"), "clusters"
    )
    cluster_stats = members.groupBy("group_id").agg(
        F.expr("count(*) AS size"),
        F.expr("max(longitude) - min(longitude) > 180 AS wraps"),
    )
    # GeoJSON polygons cannot cross the antimeridian, so split clusters that span it in two.
    return lookup_join(
        members, cluster_stats.filter(f"size >= {min_listings}"), ["group_id"]
    ).selectExpr("*", "struct(group_id, wraps AND longitude < 0 AS far_side) AS part")


def _get_candidate_cells(
    members: DataFrame, cells_per_degree: int, margin_km: float
) -> DataFrame:
    """Return candidate cells (``x``, ``y``) per feature. The margin shrinks near the poles."""
    radius_cells = margin_km / KM_PER_DEGREE * cells_per_degree
    max_y_offset = math.floor(radius_cells)
    lon_scale_sql = f"greatest(cos(radians(y / {cells_per_degree})), 0.1)"
    x_limit = 180 * cells_per_degree
    y_limit = 90 * cells_per_degree
    return (
        members.selectExpr(
            "feature_pos",
            "label",
            f"floor(longitude * {cells_per_degree}) AS x",
            f"floor(latitude * {cells_per_degree}) AS y",
        )
        .distinct()
        .selectExpr("*", f"explode(sequence(-{max_y_offset}, {max_y_offset})) AS up")
        .selectExpr(
            "*",
            f"floor(sqrt({radius_cells**2!r}D - up * up) / {lon_scale_sql}) AS across",
        )
        .withColumn("x", F.expr("explode(sequence(x - across, x + across))"))
        .selectExpr("feature_pos", "label", "x", "y + up AS y")
        .filter(
            f"x >= -{x_limit} AND x < {x_limit} AND y >= -{y_limit} AND y < {y_limit}"
        )
        .distinct()
    )
