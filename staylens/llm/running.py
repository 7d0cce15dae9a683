"""How the corpus operators hand rows to Python and keep results between their steps."""

import pickle
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staylens.plans.staging import scratch_path, scratch_scope
from staylens.sources.sinks import write_table

ROW_KEY_TYPE = "struct<id: bigint, content: bigint>"

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def map_batches(
    table: DataFrame,
    task: Callable[..., Iterator[dict]],
    schema: str | StructType,
    **options
) -> DataFrame:
    """Run ``task(batches, **options)`` on each partition; it yields columns by name.

    Columns that it leaves out are null. Spark's default batches hold up to 64 MB, which a task
    multiplies many times over, so unless the session has chosen a size it is set to 4 MB.
    """
    conf = table.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, "4m")
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in task(batches, **options):
            rows = len(next(iter(columns.values())))
            if rows:
                absent = {
                    field.name: pa.nulls(rows, field.type) for field in arrow_schema
                }
                yield pa.record_batch(absent | columns, schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    run.__name__ = task.__name__
    return table.mapInArrow(run, schema)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size together with its code. A worker unpacks it only once."""

    class WithCode:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(WithCode())


def materialize(table: DataFrame, label: str) -> DataFrame:
    """Write a step's result to the shared folder, and free the shuffle files that led to it."""
    return _write_with_shuffle_cleanup(table, scratch_path(table.sparkSession, label))


def settled(steps: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Settle the result of a function of a table, and remove what it stored along the way."""

    @wraps(steps)
    def run(table: DataFrame, *arguments, **options) -> DataFrame:
        path = scratch_path(table.sparkSession, steps.__name__.strip("_"))
        with scratch_scope(table.sparkSession):
            return _write_with_shuffle_cleanup(
                steps(table, *arguments, **options), path
            )

    return run


def sort_partitions_deterministically(rows: DataFrame) -> DataFrame:
    """Sort each partition of ids and texts, so that a task that runs again forms equal blocks."""
    return rows.sortWithinPartitions(rows.columns[0], F.xxhash64("text"))


def join_document_results(
    rows: DataFrame, findings: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join what was found out about documents back to them.

    Findings grow with the corpus, so they are never broadcast and the plan is the same at every
    size. Adaptive execution splits a hot key, as both sides come straight from a shuffle.
    """
    return rows.join(findings.hint("merge"), key, how)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text``, a null text read as empty, so no other name can clash."""
    return documents.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text"
    )


def row_key() -> Column:
    """What tells documents apart even if ids repeat or are null. Repeated rows share it."""
    # A key of exactly its stored type needs no cast, and so no further shuffle, in a join.
    return F.expr("struct(doc_id, xxhash64(coalesce(text, '')))").cast(ROW_KEY_TYPE)


def with_document_struct(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` beside the whole row as ``document``, out of the way of new names."""
    return documents.selectExpr(
        "bigint(doc_id) AS doc_id",
        "coalesce(text, '') AS text",
        "struct(*) AS document",
    )


def _write_with_shuffle_cleanup(table: DataFrame, path: str) -> DataFrame:
    conf = table.sparkSession.conf
    before = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return write_table(table, path)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, before)
