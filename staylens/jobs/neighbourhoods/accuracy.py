"""Evaluate polygon-based neighbourhood assignment against manually assigned labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.jobs.neighbourhoods.assignment import neighbourhood_mapping
from staylens.operators.joins import lookup_join
from staylens.plans.staging import stage
from staylens.sources import sinks
from staylens.sources.inputs import HAS_POSITION, Inputs, Source


def labels_with_assignments(
    listings: DataFrame, labels: DataFrame, boundaries: DataFrame
) -> DataFrame:
    """Return ``test_rows`` and the nullable ``assigned_neighbourhood`` per listing and ``label``.

    Only labelled listings are matched against the polygons.
    """
    label_counts = labels.groupBy("id", F.expr("neighbourhood AS label")).agg(
        F.expr("count(*) AS test_rows")
    )
    labelled = stage(lookup_join(label_counts, listings, ["id"]), "tested")
    points = (
        labelled.filter(HAS_POSITION).select("id", "latitude", "longitude").distinct()
    )
    mapping = neighbourhood_mapping(points, boundaries).toDF(
        "id", "assigned_neighbourhood"
    )
    return lookup_join(labelled.select(label_counts.columns), mapping, ["id"], "left")


def compute_agreement(outcomes: DataFrame) -> DataFrame:
    """Aggregate the output of ``labels_with_assignments`` into one row of accuracy metrics."""

    def row_count_sql(condition: str) -> str:
        return f"coalesce(sum(if({condition}, test_rows, 0)), 0)"

    matched_sql = row_count_sql("label = assigned_neighbourhood")
    newly_labelled_sql = row_count_sql("label = '' AND assigned_neighbourhood <> ''")
    return outcomes.selectExpr(
        "coalesce(sum(test_rows), 0) AS tested",
        "count(DISTINCT if(assigned_neighbourhood IS NULL, NULL, id)) AS assigned",
        f"{matched_sql} AS matched",
        f"100 * {matched_sql} DIV sum(test_rows) AS match_percent",
        f"{newly_labelled_sql} AS newly_labelled",
    )


def compute_confusion_matrix(outcomes: DataFrame) -> DataFrame:
    """Count test rows per (label, assignment) pair, with their share of the label's total."""
    keys = ["label", "assigned_neighbourhood"]
    counts = stage(
        outcomes.groupBy(keys).agg(F.expr("sum(test_rows) AS test_rows")), "confusion"
    )
    label_totals = counts.groupBy("label").agg(F.expr("sum(test_rows) AS label_rows"))
    return lookup_join(counts, label_totals, ["label"]).selectExpr(
        *keys, "test_rows", "test_rows / label_rows AS share_of_label"
    )


def assignment_accuracy(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compare polygon-based assignments with the labelled test set."""
    return sinks.publish_file(
        compute_agreement(_load_outcomes(Inputs.of(spark, source))), output
    )


def neighbourhood_confusion(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Report the confusion matrix of test labels against polygon-based assignments."""
    return sinks.publish_table(
        compute_confusion_matrix(_load_outcomes(Inputs.of(spark, source))), output
    )


def _load_outcomes(inputs: Inputs) -> DataFrame:
    return labels_with_assignments(
        inputs.listings("latitude", "longitude"),
        inputs.typed("neighborhood_test", "id", "neighbourhood"),
        inputs.boundaries(),
    )
