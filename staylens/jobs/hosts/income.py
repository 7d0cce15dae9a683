"""Host income: a listing with a positive price earns that price for each booked calendar row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.jobs import nights
from staylens.operators.joins import lookup_join
from staylens.operators.ordering import compute_value_ranks
from staylens.operators.ranking import top_dense_ranks
from staylens.plans.staging import stage
from staylens.sources import sinks
from staylens.sources.inputs import Inputs, Source


def with_income(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``income`` to listings, deduplicated or not, and drop those that earned nothing."""
    return lookup_join(
        listings.filter("price > 0"), nights.count_booked_nights(calendar), ["id"]
    ).withColumn("income", F.expr("price * nights"))


def income_by_host(listing_rows: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sum ``income`` by city, host id and exact host name spelling."""
    return (
        with_income(listing_rows, calendar)
        .groupBy("city", "host_id", "host_name")
        .agg(F.expr("sum(income) AS income"))
    )


def compute_income_concentration(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute total income, multi-listing hosts' share of it and the Gini index per city."""
    host_incomes = stage(
        with_income(listings.filter("host_id IS NOT NULL"), calendar)
        .groupBy("city", "host_id")
        .agg(
            F.expr("sum(income) AS income"),
            F.expr(
                "sum(if(host_listings_count > 1, income, 0)) AS multi_listing_income"
            ),
        ),
        "host-incomes",
    )
    city_totals = host_incomes.groupBy("city").agg(
        F.expr("count(*) AS hosts"),
        F.expr("sum(income) AS income"),
        F.expr(
            "double(sum(multi_listing_income)) / double(sum(income)) AS multi_listing_share"
        ),
    )
    # In the sum of pairwise differences, each income is added once per lower income and
    # subtracted once per higher income, so its weight depends only on its rank.
    rank_weight_sql = "(2 * below + equal - total)"
    differences = (
        compute_value_ranks(host_incomes, ["city"], "income")
        .groupBy("city")
        .agg(F.expr(f"sum(income * equal * {rank_weight_sql}) AS differences"))
    )
    return city_totals.join(differences, "city").selectExpr(
        *city_totals.columns, "double(differences) / hosts / double(income) AS gini"
    )


def host_income(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compute each host's income per city from booked calendar nights."""
    return sinks.publish_table(_load_host_incomes(Inputs.of(spark, source)), output)


def top_hosts_by_income(
    spark: SparkSession, source: Source, output: str | None = None, *, levels: int = 3
) -> DataFrame:
    """Report the hosts with the highest incomes in each city, including ties."""
    top_hosts = top_dense_ranks(
        _load_host_incomes(Inputs.of(spark, source)), ["city"], "income", levels
    )
    order = ["city", "rank", "host_id", "host_name"]
    return sinks.publish_file(top_hosts, output, order, sort_only=["rank"])


def host_income_concentration(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Measure income inequality among the hosts in each city."""
    inputs = Inputs.of(spark, source)
    concentration = compute_income_concentration(
        inputs.listings("city", "host_id", "host_listings_count", "price"),
        inputs.booked_calendar(),
    )
    return sinks.publish_table(concentration, output)


def _load_host_incomes(inputs: Inputs) -> DataFrame:
    return income_by_host(
        inputs.typed("listings", "id", "city", "host_id", "host_name", "price"),
        inputs.booked_calendar(),
    )
