"""Input table schemas and the parsers for their raw string columns."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.errors import MissingColumnsError
from staylens.functions import parsing


class Field(NamedTuple):
    """A column's SQL type and an optional parser for string input."""

    sql_type: str
    read: Callable[[str], Column] | None = None


ID = Field("bigint", parsing.identifier)
TEXT = Field("string", parsing.text)
CITY = Field("string", parsing.trimmed)
COUNT = Field("int", parsing.whole_number)
MONEY = Field(parsing.MONEY_TYPE, parsing.money)
RATE = Field(parsing.RATE_TYPE, parsing.rate)
LATITUDE = Field("double", parsing.latitude)
LONGITUDE = Field("double", parsing.longitude)
DAY = Field("date", parsing.day)
FLAG = Field("boolean", parsing.flag)
AMENITIES = Field("array<string>", parsing.amenity_set)
TIMESTAMP = Field("timestamp_ntz")

TABLE_SCHEMAS: dict[str, dict[str, Field]] = {
    "listings": {
        "row_pos": ID,
        "id": ID,
        "name": TEXT,
        "description": TEXT,
        "host_id": ID,
        "host_name": TEXT,
        "host_listings_count": COUNT,
        "city": CITY,
        "latitude": LATITUDE,
        "longitude": LONGITUDE,
        "property_type": TEXT,
        "room_type": TEXT,
        "accommodates": COUNT,
        "beds": COUNT,
        "square_feet": COUNT,
        "amenities": AMENITIES,
        "price": MONEY,
        "minimum_nights": COUNT,
        "reviews_per_month": RATE,
    },
    "reviews": {
        "listing_id": ID,
        "review_id": ID,
        "date": DAY,
        "reviewer_id": ID,
        "reviewer_name": TEXT,
        "comments": TEXT,
    },
    "calendar": {"listing_id": ID, "date": DAY, "available": FLAG},
    "neighborhood_test": {"id": ID, "neighbourhood": TEXT},
    "boundaries": {
        "feature_pos": ID,
        "neighbourhood": TEXT,
        "neighbourhood_group": TEXT,
        "geometry_json": Field("string"),
    },
    "requests": {
        "request_id": ID,
        "requested_at": TIMESTAMP,
        "listing_id": ID,
        "date": DAY,
        "max_price_increase_pct": RATE,
        "max_distance_km": Field("double"),
        "n": COUNT,
    },
    "listing_updates": {
        "update_id": ID,
        "scraped_at": TIMESTAMP,
        "listing_id": ID,
        "removed": Field("boolean"),
        "city": CITY,
        "room_type": TEXT,
        "price": MONEY,
        "latitude": LATITUDE,
        "longitude": LONGITUDE,
    },
    "calendar_updates": {
        "update_id": ID,
        "scraped_at": TIMESTAMP,
        "listing_id": ID,
        "date": DAY,
        "available": FLAG,
    },
    "file_lines": {
        "line_id": ID,
        "file_name": Field("string"),
        "line_text": Field("string"),
    },
}

LISTING_ID_COLUMNS = {
    "listings": "id",
    "reviews": "listing_id",
    "calendar": "listing_id",
    "neighborhood_test": "id",
}


def require_columns(raw_df: DataFrame, table_name: str, columns: Iterable[str]) -> None:
    missing = [name for name in columns if name not in raw_df.columns]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks the columns: {', '.join(missing)}"
        )


def typed_column(raw_df: DataFrame, table_name: str, column_name: str) -> Column:
    """Parse or cast a column to its declared type. Already typed columns are not validated."""
    quoted_name = parsing.quote_identifier(column_name)
    field = TABLE_SCHEMAS[table_name].get(column_name)
    source_type = raw_df.schema[column_name].dataType.simpleString()
    if field and field.read and source_type == "string":
        return field.read(quoted_name).alias(column_name)
    if field and source_type != field.sql_type:
        return F.expr(f"try_cast({quoted_name} AS {field.sql_type}) AS {quoted_name}")
    return F.expr(quoted_name)


def typed(raw_df: DataFrame, table_name: str, *columns: str) -> DataFrame:
    """Select the given columns (all by default) from a batch or stream, in their declared types."""
    require_columns(raw_df, table_name, columns)
    return raw_df.select(
        *(typed_column(raw_df, table_name, name) for name in columns or raw_df.columns)
    )
