"""Amenities, prices and top hosts per neighbourhood."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.figures import POSITIVE_PRICE_SQL, StayModel, rounded_mean
from staylens.jobs.hosts.income import with_income
from staylens.jobs.neighbourhoods import assignment
from staylens.operators.joins import lookup_join
from staylens.operators.polygons import PolygonIndex
from staylens.operators.ranking import top_dense_ranks, top_rows
from staylens.plans.staging import scratch_path, stage
from staylens.sources import filesystem, sinks
from staylens.sources.inputs import Inputs, Source


def collect_neighbourhood_amenities(
    listings: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Collect a sorted list of distinct listing amenities per neighbourhood name."""
    return (
        _with_amenities(mapping.toDF("id", "neighbourhood"), listings)
        .selectExpr("neighbourhood", "explode(amenities) AS amenity")
        .distinct()
        .groupBy("neighbourhood")
        .agg(F.expr("sort_array(collect_list(amenity)) AS amenities"))
    )


def distinctive_amenities(
    assigned: DataFrame, k: int = 3, min_listings: int = 5
) -> DataFrame:
    """Return the top ``k`` amenities per feature by lift (local share over overall share)."""
    # Append an empty-string sentinel amenity to every listing so its count gives the totals.
    counts = stage(
        assigned.selectExpr(
            "feature_pos", "explode(array_append(amenities, '')) AS amenity"
        )
        .groupBy("feature_pos", "amenity")
        .agg(F.expr("count(*) AS listings")),
        "amenity-counts",
    )
    overall = counts.groupBy("amenity").agg(F.expr("sum(listings) AS everywhere"))
    feature_sizes = counts.filter("amenity = ''").selectExpr(
        "feature_pos", "listings AS size"
    )
    eligible = counts.filter(f"amenity <> '' AND listings >= {min_listings}")
    # 25 decimal places distinguish any two of these ratios; doubles could produce false ties.
    share = "cast(listings AS decimal(38,25)) / cast(everywhere AS decimal(13,0))"
    top_amenities = top_rows(
        lookup_join(eligible, overall, ["amenity"]),
        ["feature_pos"],
        f"{share} DESC, amenity",
        k,
    )
    return (
        top_amenities.join(feature_sizes, "feature_pos")
        .withColumn("total", feature_sizes.agg(F.sum("size")).scalar())
        .selectExpr(
            "feature_pos",
            "rank",
            "amenity",
            "listings",
            "(listings / size) / (everywhere / total) AS lift",
        )
    )


def summarize_features(
    assigned: DataFrame, boundaries: DataFrame, stay_model: StayModel = StayModel()
) -> DataFrame:
    """Aggregate listings, hosts, mean price and yearly nights per feature, including empty ones."""
    metrics = assigned.groupBy("feature_pos").agg(
        F.expr("count(*) AS listings"),
        F.expr("count(DISTINCT host_id) AS hosts"),
        rounded_mean(POSITIVE_PRICE_SQL).alias("avg_price"),
        stay_model.yearly_nights("reviews_per_month").alias("nights_booked_per_year"),
    )
    features = boundaries.select("feature_pos", "neighbourhood")
    return features.join(metrics, "feature_pos", "left").fillna(
        0, ["listings", "hosts"]
    )


def rank_hosts_by_income(
    assigned: DataFrame, calendar: DataFrame, boundaries: DataFrame, levels: int = 3
) -> DataFrame:
    """Return the hosts in each feature's top ``levels`` dense ranks by income, with ``rank``."""
    incomes = stage(
        with_income(assigned.filter("host_id IS NOT NULL"), calendar)
        .groupBy("feature_pos", "host_id")
        .agg(F.expr("sum(income) AS income")),
        "host-incomes",
    )
    top_hosts = top_dense_ranks(incomes, ["feature_pos"], "income", levels)
    return assignment.with_names(top_hosts, boundaries).select(
        "feature_pos", "neighbourhood", "host_id", "income", "rank"
    )


def neighbourhood_amenities(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    mapping: str | None = None,
) -> DataFrame:
    """List the distinct amenities available in each neighbourhood.

    Assignments are read from the ``mapping`` path. If that directory does not exist yet, they
    are computed and written there first.
    """
    sinks.require_new_path(spark, output)
    inputs = Inputs.of(spark, source)
    mapping = mapping or scratch_path(spark, "mapping")
    if not filesystem.exists(spark, mapping):
        assignment.assign_neighbourhoods(spark, inputs, mapping)
    amenities = collect_neighbourhood_amenities(
        inputs.listings("amenities"), assignment.read_mapping(spark, mapping)
    )
    report = amenities.withColumn("amenities", F.array_join("amenities", ","))
    return sinks.publish_file(report, output, ["neighbourhood"])


def neighbourhood_distinctive_amenities(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    k: int = 3,
    min_listings: int = 5,
) -> DataFrame:
    """Find the most over-represented amenities in each neighbourhood."""
    inputs = Inputs.of(spark, source)
    assigned = _with_amenities(
        _load_assigned_listings(inputs), inputs.listings("amenities")
    )
    return sinks.publish_table(distinctive_amenities(assigned, k, min_listings), output)


def neighbourhood_market_summary(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Report price and demand metrics for each neighbourhood polygon."""
    inputs = Inputs.of(spark, source)
    assigned = _load_assigned_listings(inputs, "host_id", "price", "reviews_per_month")
    return sinks.publish_table(
        summarize_features(assigned, inputs.boundaries()), output
    )


def top_hosts_by_neighbourhood(
    spark: SparkSession, source: Source, output: str | None = None, *, levels: int = 3
) -> DataFrame:
    """Report the hosts with the highest incomes in each neighbourhood polygon, including ties."""
    inputs = Inputs.of(spark, source)
    top_hosts = rank_hosts_by_income(
        _load_assigned_listings(inputs, "host_id", "price"),
        inputs.booked_calendar(),
        inputs.boundaries(),
        levels,
    )
    return sinks.publish_table(top_hosts, output)


def _load_assigned_listings(inputs: Inputs, *columns: str) -> DataFrame:
    return PolygonIndex(inputs.boundaries()).assign(inputs.located_listings(*columns))


def _with_amenities(assigned: DataFrame, listings: DataFrame) -> DataFrame:
    """Add amenities using a sort-merge join on ``id``.

    Spark greatly underestimates the size of amenity arrays and would otherwise broadcast them.
    """
    return assigned.join(listings.hint("merge"), "id")
