"""Write results as Parquet or delimited text. Existing output is never overwritten."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from staylens.errors import OutputExistsError
from staylens.sources import filesystem

COMMA = ","
TAB = "\t"

# Follow RFC 4180. By default Spark trims values and escapes quotes with a backslash.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def require_new_path(spark: SparkSession, path: str | None) -> None:
    """Raise if an output path is given and already exists."""
    if path and filesystem.exists(spark, path):
        raise OutputExistsError(f"the output folder {path} already exists")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    spark = df.sparkSession
    require_new_path(spark, path)
    df.write.parquet(str(path))
    return spark.read.schema(df.schema).parquet(str(path))


def write_text(df: DataFrame, path: str, separator: str = COMMA) -> None:
    """Write delimited text with a header, one file per task."""
    require_new_path(df.sparkSession, path)
    # Quote single-column output, or a null would become an empty line, which readers skip.
    df.write.csv(
        str(path), sep=separator, quoteAll=len(df.columns) == 1, **_CSV_OPTIONS
    )


def read_text(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    separator: str = COMMA,
) -> DataFrame:
    """Read the output of ``write_text``, replacing null strings with empty strings."""
    df = spark.read.csv(
        str(path), schema=schema, sep=separator, multiLine=True, **_CSV_OPTIONS
    )
    return df.fillna("")


def publish_file(
    df: DataFrame,
    output: str | None,
    order_by: Sequence[str | Column] = (),
    sort_only: Sequence[str] = (),
    separator: str = COMMA,
) -> DataFrame:
    """Return a report, also writing it as a single sorted text file if ``output`` is set.

    Only the final rows are shuffled into one partition. ``sort_only`` lists columns that are used
    for sorting but dropped from the report.
    """
    if output:
        single_partition_df = df.repartition(1)
        sorted_df = (
            single_partition_df.sortWithinPartitions(*order_by)
            if order_by
            else single_partition_df
        )
        write_text(sorted_df.drop(*sort_only), output, separator)
    return cast_decimals_to_double(df.drop(*sort_only) if sort_only else df)


def publish_table(df: DataFrame, output: str | None) -> DataFrame:
    """Return a job's result, also writing it as a Parquet table if ``output`` is set."""
    return cast_decimals_to_double(write_table(df, output) if output else df)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Jobs compute and store exact decimals but return doubles."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    if not decimal_columns:
        return df
    return df.withColumns({name: F.expr(f"double({name})") for name in decimal_columns})
