import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.sizes import treated_as_large
from tests.tables import edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("staylens tests")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Return the path to a sample dataset of about 1,000 listings and their related tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    """Write small synthetic tables of edge-case values and return their folder."""
    return write_tables(tmp_path_factory.mktemp("odd"), **edge_case_tables())


@pytest.fixture
def as_if_large(spark):
    with treated_as_large(spark):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test with both the small-table and large-table query plans."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(params=["sample_folder", "odd_folder"])
def any_folder(request) -> str:
    """Run a test on both the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)
