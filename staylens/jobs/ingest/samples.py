"""Sample input tables for small-scale test runs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.sampling import DEFAULT_SEED, sample_keys, sample_rows
from staylens.sources import schemas, sinks
from staylens.sources.inputs import Inputs, Source

_ROW_COUNT_NAMES = {
    "listings": "listing_rows",
    "reviews": "review_rows",
    "calendar": "calendar_rows",
    "neighborhood_test": "label_rows",
}


def sample_listings(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    table: str = "listings",
    fraction: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Draw a reproducible random sample from listings or another input table.

    The sample is written with its original schema. Listings are sampled by ``row_pos``, so the
    result is the same on any cluster. For listings, returns ``row_pos``, ``id`` and ``city``.
    """
    raw = Inputs.of(spark, source).raw(table)
    if table == "listings":
        sample = sample_keys(raw, "row_pos", fraction, seed)
        result_columns = ("row_pos", "id", "city")
    else:
        sample = sample_rows(raw, fraction, seed)
        result_columns = ()
    if output:
        sample = sinks.write_table(sample, output)
    return sinks.cast_decimals_to_double(schemas.typed(sample, table, *result_columns))


def sample_linked_tables(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    fraction: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample listings, reviews, calendar rows and labels, preserving referential integrity.

    Each table is filtered independently by a hash of the listing id, which avoids a join. The
    output directory can be used as a source for other jobs. Returns per-table row counts for each
    sampled listing.
    """
    sinks.require_new_path(spark, output)
    inputs = Inputs.of(spark, source)
    id_dfs = []
    for table in _ROW_COUNT_NAMES:
        df = inputs.raw(table)
        listing_id = schemas.typed_column(df, table, schemas.LISTING_ID_COLUMNS[table])
        if output:
            sample = sample_keys(
                df.withColumn("_id", listing_id), "_id", fraction, seed
            )
            df = sinks.write_table(sample.drop("_id"), f"{output}/{table}.parquet")
        id_dfs.append(
            df.select(listing_id.alias("listing_id"), F.lit(table).alias("origin"))
        )
    count_exprs = (
        F.expr(f"count_if(origin = '{table}') AS {name}")
        for table, name in _ROW_COUNT_NAMES.items()
    )
    # Filter on an aggregate to prevent predicate pushdown, so each id is hashed once, not per row.
    grouped = reduce(DataFrame.union, id_dfs).groupBy("listing_id")
    row_counts = grouped.agg(*count_exprs, F.expr("max(listing_id) AS _id"))
    return sample_keys(row_counts, "_id", fraction, seed).drop("_id")
