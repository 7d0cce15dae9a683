import pytest

from staylens.jobs.ingest.tables import clean_listings
from staylens.jobs.markets import cities
from staylens.jobs.markets.maps import map_grid_summary
from staylens.jobs.quality.spellings import city_spelling_variants
from staylens.sources import sinks
from tests.comparing import assert_matches_definition, assert_same_rows
from tests.tables import listing, write_tables


@pytest.fixture(scope="module")
def town(tmp_path_factory) -> str:
    prices = ["$0.00", "$100.00", "$200.00", ""]
    rows = [
        *(listing(1, price=price, city=" Alpha") for price in prices),
        listing(2, city=None),
    ]
    return write_tables(tmp_path_factory.mktemp("town"), listings=rows)


def test_drop_blank_excludes_blank_city(spark, town):
    assert_same_rows(cities.city_names(spark, town), [("Alpha",), ("",)])
    assert_same_rows(cities.city_names(spark, town, drop_blank=True), [("Alpha",)])
    assert_same_rows(cities.city_count(spark, town, drop_blank=True), [(1,)])


def test_positive_only_excludes_zero_prices(spark, town):
    assert_same_rows(
        cities.city_avg_price(spark, town), [("Alpha", 100.0), ("", 100.0)]
    )
    positive_only_df = cities.city_avg_price(spark, town, positive_only=True)
    assert_same_rows(positive_only_df, [("Alpha", 150.0), ("", 100.0)])


def test_scan_prunes_unused_columns(spark, town):
    plan = (
        cities.city_avg_price(spark, town)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "ReadSchema: struct<city:string,price:string>" in plan


def test_maps_city_variants_to_most_frequent_spelling(spark, tmp_path, either_size):
    names = ["São Tomé", " São Tomé", "SAO-TOME", "Sa\u0303o tome\u00a0"]
    names += ["b 2²", "B2", "?", "", "서"]
    folder = write_tables(tmp_path, listings=[listing(1, city=name) for name in names])
    expected = [
        ("São Tomé", 2, "saotome", "São Tomé"),
        ("SAO-TOME", 1, "saotome", "São Tomé"),
        ("Sa\u0303o tome\u00a0", 1, "saotome", "São Tomé"),
        ("b 2²", 1, "b2", "B2"),
        ("B2", 1, "b2", "B2"),
        ("?", 1, "", "?"),
        ("", 1, "", ""),
        ("서", 1, "\u1109\u1165", "서"),
    ]
    assert_same_rows(city_spelling_variants(spark, folder), expected)


def test_cleaned_and_raw_listings_give_same_results(spark, odd_folder, tmp_path):
    clean_listings(spark, odd_folder, str(tmp_path / "listings.parquet"))
    dtypes = dict(spark.read.parquet(str(tmp_path / "listings.parquet")).dtypes)
    assert (dtypes["price"], dtypes["amenities"]) == ("decimal(12,2)", "array<string>")
    assert "description" in dtypes
    for job in (cities.city_market_summary, map_grid_summary):
        assert_matches_definition(job(spark, tmp_path), job, odd_folder)


def test_writes_grid_cells_as_tsv(spark, odd_folder, tmp_path):
    df = map_grid_summary(spark, odd_folder, str(tmp_path / "out"))
    assert_same_rows(
        sinks.read_text(spark, str(tmp_path / "out"), df.schema, sinks.TAB), df
    )
