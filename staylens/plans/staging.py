"""Stage intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from staylens.errors import InvalidArgumentError
from staylens.plans.sizing import is_small
from staylens.sources.filesystem import TemporaryFolder

_run_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scope_folder", default=None
)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this run's scratch folder, which is deleted on application exit."""
    folder = _scope_folder.get() or _run_folder(spark)
    return f"{folder.path}/{label}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize the DataFrame and read it back, with truncated lineage and a known size."""
    return _write_and_reload(df, scratch_path(df.sparkSession, label))


def stage_if_large(df: DataFrame, label: str) -> DataFrame:
    """Stage a large DataFrame for reuse. A small one is cheaper to recompute."""
    return df if is_small(df) else stage(df, label)


class LoopState:
    """Stages the state of an iterative job. Staging an iteration deletes the previous one."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder: TemporaryFolder | None = None

    def stage(self, df: DataFrame) -> DataFrame:
        parent = _scope_folder.get() or _run_folder(self._spark)
        previous_folder, self._folder = self._folder, TemporaryFolder(
            self._spark, parent.path
        )
        staged = _write_and_reload(df, f"{self._folder.path}/state")
        if previous_folder:
            previous_folder.remove()
        return staged


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged inside the block on exit, so that it does not accumulate in long runs."""
    folder = TemporaryFolder(spark, _run_folder(spark).path)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _run_folder(spark: SparkSession) -> TemporaryFolder:
    shared_path = _shared_folder(spark)
    run_key = (spark.sparkContext.applicationId, shared_path)
    if run_key not in _run_folders:
        _run_folders[run_key] = TemporaryFolder(spark, shared_path)
    return _run_folders[run_key]


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.startswith("local"):
        return f"file:{tempfile.gettempdir()}"
    raise InvalidArgumentError(
        "set spark.checkpoint.dir to a folder that all executors can read and write"
    )
