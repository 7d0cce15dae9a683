"""Check that each job with a SQL definition matches the result of running that SQL in DuckDB."""

from concurrent.futures import Future, ThreadPoolExecutor
from unittest import mock

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from staylens.catalog import JOBS
from staylens.definitions import load_sql_definition
from tests.comparing import assert_matches_definition
from tests.sizes import treated_as_large

JOBS_WITH_SQL_DEFINITION = [
    name for name, job in JOBS.items() if load_sql_definition(job)
]


def check_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert forbidden_operator not in plan


def check(spark, name: str, folder: str) -> None:
    result_df = JOBS[name](spark, folder)
    check_plan(result_df)
    assert_matches_definition(result_df, JOBS[name], folder)


def check_selected_jobs(request, spark, folder: str) -> dict[str, Future]:
    """Check the selected tests' jobs concurrently, since a single job leaves most cores idle."""
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    job_names = [test.callspec.params["name"] for test in reversed(tests)]
    original_write = DataFrameWriter.parquet

    def check_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        check_plan(writer._df)
        original_write(writer, path)

    staging_write_patch = mock.patch.object(
        DataFrameWriter, "parquet", check_plan_and_write
    )
    with staging_write_patch, ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check, spark, name, folder) for name in job_names}


@pytest.fixture(scope="module")
def sample_checks(request, spark, sample_folder):
    return check_selected_jobs(request, spark, sample_folder)


@pytest.fixture(scope="module")
def odd_checks(request, spark, odd_folder):
    with treated_as_large(spark):
        return check_selected_jobs(request, spark, odd_folder)


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
def test_matches_sql_on_sample_data(sample_checks, name):
    sample_checks[name].result()


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
def test_matches_sql_on_edge_cases_with_large_table_plans(odd_checks, name):
    odd_checks[name].result()
