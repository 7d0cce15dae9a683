"""Map city name variants to a canonical spelling."""

import sys
import unicodedata

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.joins import lookup_join
from staylens.operators.ranking import top_rows
from staylens.plans.staging import stage
from staylens.sources import sinks
from staylens.sources.inputs import Inputs, Source

# Pickle this module's UDF by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def get_canonical_spellings(listing_rows: DataFrame) -> DataFrame:
    """Return each city with its normalized ``city_key`` and that key's most frequent spelling.

    The key ignores case, accents, spaces and punctuation. Spark has no Unicode decomposition, so
    the key is computed in a Python UDF, once per distinct city.
    """
    spellings = stage(
        listing_rows.groupBy("city")
        .agg(F.expr("count(*) AS listing_rows"))
        .withColumn("city_key", F.arrow_udf(_normalize_city_names, "string")("city")),
        "spellings",
    )
    canonical = top_rows(
        spellings.filter("city_key <> ''"), ["city_key"], "listing_rows DESC, city", 1
    ).selectExpr("city_key", "city AS commonest")
    return lookup_join(spellings, canonical, ["city_key"], "left").selectExpr(
        "city",
        "listing_rows",
        "city_key",
        "coalesce(commonest, city) AS canonical_city",
    )


def city_spelling_variants(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Map each city spelling to its most frequent variant so reports can group them together."""
    listing_rows = Inputs.of(spark, source).typed("listings", "city")
    return sinks.publish_table(get_canonical_spellings(listing_rows), output)


def _normalize_city_names(cities: pa.Array) -> pa.Array:
    normalized = (
        unicodedata.normalize("NFD", city).lower() for city in cities.to_pylist()
    )
    keys = (
        "".join(c for c in city if c.isalpha() or c.isdecimal()) for city in normalized
    )
    return pa.array(keys, pa.string())
