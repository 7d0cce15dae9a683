"""Column profiling. Each profile scans its table once, regardless of the number of columns."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions import parsing
from staylens.functions.figures import SKETCH_BITS
from staylens.sources import schemas, sinks
from staylens.sources.inputs import Inputs, Source

NUMERIC_COLUMNS = (
    "price",
    "reviews_per_month",
    "latitude",
    "longitude",
    "host_listings_count",
    "accommodates",
    "beds",
    "square_feet",
    "minimum_nights",
)

_TEXT_CLEANERS = {"city": parsing.trimmed, "price": parsing.bare_amount}


def count_distinct_values(df: DataFrame) -> DataFrame:
    """Compute the exact distinct count of every column, treating null and empty as one value."""
    # Hash long strings to shrink the shuffle. Unhashed values are too short to equal a digest.
    compact_value_sql = "if(octet_length(value) < 64, value, sha2(value, 256)) AS value"
    values_sql = ", ".join(_as_string_sql(name) for name in df.columns)
    counts = (
        df.selectExpr(f"posexplode(array({values_sql})) AS (place, value)")
        .selectExpr("place", compact_value_sql)
        .distinct()
        .agg(
            *(F.expr(f"count_if(place = {index})") for index in range(len(df.columns)))
        )
    )
    return _unpivot_metrics(counts, df.columns, "distinct_values")


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Approximate ``count_distinct_values`` with HyperLogLog sketches to avoid shuffling values."""
    # The values are hashed first because the sketch would skip nulls and empty strings.
    values = (
        _as_string_sql(name) if dtype == "string" else parsing.quote_identifier(name)
        for name, dtype in df.dtypes
    )
    sketches = (f"hll_sketch_agg(xxhash64({value}), {SKETCH_BITS})" for value in values)
    estimates = df.selectExpr(
        *(f"hll_sketch_estimate({sketch})" for sketch in sketches)
    )
    return _unpivot_metrics(estimates, df.columns, "approx_distinct")


def profile_numeric_columns(raw_listings: DataFrame) -> DataFrame:
    """Return blank, parseable and unparseable row counts and the min and max per numeric column."""
    schemas.require_columns(raw_listings, "listings", NUMERIC_COLUMNS)
    parsed = raw_listings.select(
        *(
            F.expr(f"trim({_as_string_sql(name)}) = '' AS {name}_blank")
            for name in NUMERIC_COLUMNS
        ),
        *(
            schemas.typed_column(raw_listings, "listings", name)
            for name in NUMERIC_COLUMNS
        ),
    )
    profiles_sql = ", ".join(f"""struct(
            '{name}' AS column_name,
            count_if({name}_blank) AS blank_rows,
            count({name}) AS readable_rows,
            count_if(NOT {name}_blank AND {name} IS NULL) AS unreadable_rows,
            double(min({name})) AS min_value,
            double(max({name})) AS max_value)""" for name in NUMERIC_COLUMNS)
    return parsed.selectExpr(f"array({profiles_sql}) AS profiles").selectExpr(
        "inline(profiles)"
    )


def column_distinct_counts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Count the distinct values in every listings column, after cleaning city and price."""
    listings = Inputs.of(spark, source).raw("listings").drop("row_pos")
    for name, clean in _TEXT_CLEANERS.items():
        if name in listings.columns:
            listings = listings.withColumn(name, clean(name))
    return sinks.publish_file(count_distinct_values(listings), output, ["column_name"])


def approx_column_distinct_counts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    tables: tuple[str, ...] = ("listings", "reviews", "calendar"),
) -> DataFrame:
    """Estimate the distinct count of every raw column in the large tables, within a few percent."""
    inputs = Inputs.of(spark, source)
    profiles = (
        estimate_distinct_counts(inputs.raw(table).drop("row_pos")).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table in tables
    )
    return sinks.publish_table(reduce(DataFrame.union, profiles), output)


def listing_quality_profile(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Report missing and unparseable counts and the value range of each numeric listings column."""
    return sinks.publish_table(
        profile_numeric_columns(Inputs.of(spark, source).raw("listings")), output
    )


def _as_string_sql(name: str) -> str:
    return f"coalesce(string({parsing.quote_identifier(name)}), '')"


def _unpivot_metrics(
    metrics: DataFrame, column_names: list[str], metric_name: str
) -> DataFrame:
    renamed = metrics.toDF(*(f"figure_{index}" for index in range(len(column_names))))
    metrics_by_column = F.map_from_arrays(F.lit(column_names), F.expr("array(*)"))
    return renamed.select(
        F.explode(metrics_by_column).alias("column_name", metric_name)
    )
