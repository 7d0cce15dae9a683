"""Locate a job's input tables and load them as typed DataFrames."""

import datetime
import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.errors import InvalidArgumentError, MissingInputError
from staylens.operators.ranking import top_rows
from staylens.operators.sampling import sample_rows
from staylens.plans.staging import stage
from staylens.sources import filesystem, geojson, schemas
from staylens.sources.delimited import Delivery

HAS_POSITION = "latitude IS NOT NULL AND longitude IS NOT NULL"

_TEXT_SUFFIXES = (".tsv", ".csv", ".txt", ".tsv.gz", ".csv.gz")
_GEOJSON_SUFFIXES = (".geojson", ".json", ".geojsonl")
_TABLE_ALIASES = {"neighborhood_test": "labels", "boundaries": "neighbourhoods"}
_UNSAMPLED_TABLES = ("boundaries", "file_lines")


class Inputs:
    """Reader for a folder of input tables stored as Parquet, tab-separated text or GeoJSON.

    Listings are read from ``listings.parquet``, falling back to all files named like
    ``listings.tsv`` or ``listings_*.csv``. Other tables follow the same convention. ``paths``
    overrides the file or folder for individual tables. Lines with the wrong number of fields are
    skipped, or raise an error if ``strict`` is set. A ``sample`` below 1 reads that fraction of
    each table's rows for a trial run; ``boundaries`` and ``file_lines`` are never sampled.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        paths: Mapping[str, str] | None = None,
        strict: bool = False,
        sample: float = 1.0,
    ):
        self.spark = spark
        self.folder = folder
        self._paths = dict(paths or {})
        self._strict = strict
        self._sample = sample
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, source: "Source") -> "Inputs":
        return source if isinstance(source, Inputs) else cls(spark, os.fspath(source))

    def raw(self, table_name: str) -> DataFrame:
        """Return a table without parsing or casting its values."""
        if table_name not in schemas.TABLE_SCHEMAS:
            raise InvalidArgumentError(
                f"{table_name} is none of: {', '.join(schemas.TABLE_SCHEMAS)}"
            )
        if table_name not in self._opened:
            df = self._open(table_name)
            skip_sampling = self._sample == 1 or table_name in _UNSAMPLED_TABLES
            self._opened[table_name] = (
                df if skip_sampling else sample_rows(df, self._sample)
            )
        return self._opened[table_name]

    def parse_once(self, table_name: str) -> None:
        """Stage a text table in columnar format so that later jobs do not parse it again."""
        if self.locate(table_name)[0].endswith(_TEXT_SUFFIXES):
            self._opened[table_name] = stage(self.raw(table_name), table_name)

    def typed(self, table_name: str, *columns: str) -> DataFrame:
        """Return the given columns (all by default) of every row, in their declared types."""
        return schemas.typed(self.raw(table_name), table_name, *columns)

    def listings(self, *columns: str) -> DataFrame:
        """Return ``id`` and the given listing columns, deduplicated to the first row per id."""
        return first_row_per_id(self.typed("listings", "row_pos", "id", *columns))

    def located_listings(self, *columns: str) -> DataFrame:
        """Like ``listings``, but add ``latitude`` and ``longitude`` and drop rows missing either."""
        return self.listings("latitude", "longitude", *columns).filter(HAS_POSITION)

    def calendar(self, day: datetime.date | None = None) -> DataFrame:
        """Return calendar ``listing_id``, ``date`` and ``available``, optionally for one day."""
        columns = schemas.TABLE_SCHEMAS["calendar"]
        raw_df = self.raw("calendar")
        schemas.require_columns(raw_df, "calendar", columns)
        if day:
            # Filter before parsing the date so the predicate is pushed down to the scan.
            raw_df = raw_df.filter(f"date = '{day.isoformat()}'")
        return schemas.typed(raw_df, "calendar", *columns)

    def booked_calendar(self) -> DataFrame:
        """Return ``listing_id`` and ``available`` for booked rows, using predicate pushdown."""
        columns = ("listing_id", "available")
        raw_df = self.raw("calendar")
        schemas.require_columns(raw_df, "calendar", columns)
        is_string = dict(raw_df.dtypes)["available"] == "string"
        booked_df = raw_df.filter(
            "available = 'f'" if is_string else "NOT boolean(available)"
        )
        return schemas.typed(booked_df, "calendar", "listing_id").withColumn(
            "available", F.lit(False)
        )

    def boundaries(self) -> DataFrame:
        """Return ``feature_pos``, ``neighbourhood`` and ``geometry_json`` for each feature."""
        return self.typed("boundaries", "feature_pos", "neighbourhood", "geometry_json")

    def delivery(self, prefix: str = "") -> Delivery:
        """The delivered files whose names start with the prefix.

        They come from the ``file_lines`` table if there is one, else from the folder itself.
        """
        if self.locate("file_lines"):
            lines = self.typed("file_lines", "line_id", "file_name", "line_text")
            return Delivery.from_lines(
                lines.filter(F.col("file_name").startswith(prefix))
            )
        files = [
            path for path in self._listed(f"{prefix}*") if path.endswith(_TEXT_SUFFIXES)
        ]
        if not files:
            raise MissingInputError(
                f"no file_lines table or {prefix}*.tsv in {self.folder}"
            )
        return Delivery.from_files(self.spark, files)

    def locate(self, table_name: str) -> list[str]:
        """Return a table's file or folder paths, or an empty list if it is missing."""
        suffixes = _GEOJSON_SUFFIXES if table_name == "boundaries" else _TEXT_SUFFIXES
        if explicit_path := self._paths.get(table_name):
            child_paths = filesystem.glob_paths(
                self.spark, f"{explicit_path}/*{{{','.join(suffixes)}}}"
            )
            return child_paths or filesystem.glob_paths(self.spark, explicit_path)
        if parquet_paths := self._listed(f"{table_name}.parquet"):
            return parquet_paths
        stem = (
            f"{{{table_name},{_TABLE_ALIASES[table_name]}}}"
            if table_name in _TABLE_ALIASES
            else table_name
        )
        other_tables = tuple(
            name for name in schemas.TABLE_SCHEMAS if name != table_name
        )
        return [
            path
            for path in self._listed(f"{stem}[._]*")
            if path.endswith(suffixes)
            and not os.path.basename(path).startswith(other_tables)
        ]

    def parquet_folder(self, table_name: str) -> str | None:
        """Return the table's path if it is a single, unsampled Parquet folder, otherwise None."""
        paths = self.locate(table_name)
        if len(paths) != 1 or self._sample != 1 or paths[0].endswith(_TEXT_SUFFIXES):
            return None
        return paths[0] if filesystem.is_folder(self.spark, paths[0]) else None

    def _open(self, table_name: str) -> DataFrame:
        paths = self.locate(table_name)
        if not paths:
            location = self._paths.get(table_name) or self.folder or "the given paths"
            raise MissingInputError(f"no {table_name} table or file in {location}")
        if paths[0].endswith(_GEOJSON_SUFFIXES):
            return geojson.read_features(self.spark, paths)
        if paths[0].endswith(_TEXT_SUFFIXES):
            delivery = Delivery.from_files(self.spark, paths)
            if self._strict:
                delivery.require_well_formed()
            columns = delivery.column_names()
            needs_row_pos = table_name == "listings" and "row_pos" not in columns
            return delivery.records(
                columns, position="row_pos" if needs_row_pos else None
            )
        return self.spark.read.parquet(*map(filesystem.literal, paths))

    def _listed(self, pattern: str) -> list[str]:
        if not self.folder:
            return []
        return filesystem.glob_paths(
            self.spark, f"{filesystem.literal(self.folder)}/{pattern}"
        )


Source = str | os.PathLike | Inputs


def first_row_per_id(listings: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate by ``id``, keeping the row with the lowest ``row_pos``."""
    valid_df = listings.filter("id IS NOT NULL")
    return top_rows(valid_df, ["id"], "row_pos", 1).drop("row_pos", "rank")
