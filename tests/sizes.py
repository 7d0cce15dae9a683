"""Try the plans for large tables on small ones."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import SparkSession

from staylens.operators import joins


@contextmanager
def treated_as_large(spark: SparkSession) -> Iterator[None]:
    """Inside the block nothing is broadcast, and any busy key is salted."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with mock.patch.multiple(joins, _MIN_ROWS_PER_PIECE=5, _SAMPLE_FRACTION=1.0):
            yield
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
