"""Collect shuffle metrics from a job's executed plans."""

from collections.abc import Callable, Iterator
from typing import NamedTuple
from unittest import mock

from pyspark.sql import DataFrame, DataFrameWriter


class Shuffle(NamedTuple):
    rows: int
    size: int
    tasks: int


def collect_shuffles(job: Callable[[], DataFrame]) -> list[Shuffle]:
    """Return shuffle metrics for the job's result and Parquet writes. Sizes are uncompressed."""
    shuffles = []
    original_write = DataFrameWriter.parquet

    def record_shuffles(df: DataFrame) -> None:
        execution = df._jdf.queryExecution()
        execution.toRdd().count()
        shuffles.extend(_shuffles_in(execution.executedPlan()))

    def instrumented_write(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        record_shuffles(writer._df)

    with mock.patch.object(DataFrameWriter, "parquet", instrumented_write):
        record_shuffles(job())
    return shuffles


def _shuffles_in(plan) -> Iterator[Shuffle]:
    node_name = plan.nodeName()
    if node_name == "Exchange":
        metrics = ("shuffleRecordsWritten", "dataSize", "numPartitions")
        yield Shuffle(*(plan.metrics().apply(metric).value() for metric in metrics))
    elif node_name == "AdaptiveSparkPlan":
        yield from _shuffles_in(plan.executedPlan())
    elif node_name.endswith("QueryStage"):
        yield from _shuffles_in(plan.plan())
    children = plan.children()
    for index in range(children.size()):
        yield from _shuffles_in(children.apply(index))
