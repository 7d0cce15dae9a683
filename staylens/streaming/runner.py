"""Run a file stream with exactly-once semantics for each micro-batch."""

import math
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from staylens.errors import InvalidArgumentError
from staylens.plans.sizing import is_small
from staylens.plans.staging import scratch_path, scratch_scope
from staylens.sources import filesystem
from staylens.sources.inputs import Inputs, Source
from staylens.sources.versioned_table import VersionedTable

MAX_FILES_PER_BATCH = 1000

_REPLAY_BATCHES = 3
_START_LOCK = threading.Lock()

# State is never evicted, so use RocksDB to keep it off the executor heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamRun:
    """Manage the inbox, checkpoint and output tables of a streaming job.

    Micro-batch n writes version n + 1 of the job's tables; version 0 is the initial state.
    After a restart, Spark retries the unfinished batch with the same rows. Versions that were
    already written are skipped, which makes the retry idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str | None,
        inbox: str | None,
        files_per_batch: int | None,
        follow: bool,
    ):
        self.inputs = Inputs.of(spark, source)
        self._spark = spark
        self._folder = output or scratch_path(spark, "stream")
        self._inbox = inbox
        self._files_per_batch = files_per_batch
        self._follow = follow
        self._tables: list[VersionedTable] = []
        self._settings = {
            name: spark.conf.get(name, None) or value
            for name, value in _ROCKSDB_STATE_CONF.items()
        }

    def table(self, name: str, *key_columns: str) -> VersionedTable:
        self._tables.append(
            VersionedTable(self._spark, f"{self._folder}/{name}", key_columns)
        )
        return self._tables[-1]

    def rows(self, table_name: str) -> DataFrame:
        """Return the raw rows of an input table as a Parquet file stream.

        Without an inbox, the table's own folder is monitored. The schema is inferred from files
        already in the inbox, falling back to the stored table's schema.
        """
        if self._inbox:
            inbox = str(self._inbox)
            files_per_trigger = MAX_FILES_PER_BATCH
            inbox_files = filesystem.glob_paths(self._spark, f"{inbox}/*.parquet")
            static_df = (
                self._spark.read.parquet(inbox)
                if inbox_files
                else self.inputs.raw(table_name)
            )
        else:
            static_df = self.inputs.raw(table_name)
            inbox = filesystem.literal(self._stored_files(table_name))
            file_count = len(
                self._spark.read.schema(static_df.schema).parquet(inbox).inputFiles()
            )
            files_per_trigger = min(
                math.ceil(max(file_count, 1) / _REPLAY_BATCHES), MAX_FILES_PER_BATCH
            )
            if is_small(static_df):
                # State store partitions are never coalesced, and each costs one commit per batch.
                cores = self._spark.sparkContext.defaultParallelism
                self._settings["spark.sql.shuffle.partitions"] = str(cores)
        return (
            self._spark.readStream.schema(static_df.schema)
            .option("maxFilesPerTrigger", self._files_per_batch or files_per_trigger)
            .parquet(inbox)
        )

    def file_paths(self, pattern: str) -> DataFrame:
        """Stream the ``path`` of each matching file in the inbox (default: the source folder)."""
        return self._spark.readStream.load(
            str(self._inbox or self.inputs.folder),
            format="binaryFile",
            schema="path string, modificationTime timestamp, length bigint, content binary",
            pathGlobFilter=pattern,
            maxFilesPerTrigger=self._files_per_batch or MAX_FILES_PER_BATCH,
        ).select("path")

    def process(
        self, stream_df: DataFrame, apply_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``apply_batch`` with each micro-batch and the table version it should write.

        If no data has ever arrived, call it with an empty DataFrame to initialise the tables.
        """

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self._spark):
                apply_batch(batch_df, batch_id + 1)

        writer = stream_df.writeStream.foreachBatch(on_batch)
        if not self._follow:
            writer = writer.trigger(availableNow=True)
        with _START_LOCK, _temporary_conf(self._spark, self._settings):
            query = writer.start(checkpointLocation=f"{self._folder}/checkpoint")
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if any(table.next_version() == 0 for table in self._tables):
            on_batch(self._spark.createDataFrame([], stream_df.schema), -1)

    def _stored_files(self, table_name: str) -> str:
        """Return the folder to stream a stored table from.

        A table that is not a Parquet folder is snapshotted once, in stored order, into enough
        files for several batches. The snapshot cannot track the source, so a change is an error.
        """
        parquet_folder = self.inputs.parquet_folder(table_name)
        has_snapshot = bool(
            filesystem.glob_paths(self._spark, f"{self._folder}/replay/*")
        )
        if parquet_folder and not has_snapshot:
            return parquet_folder
        fingerprint = filesystem.fingerprint(
            self._spark, self.inputs.locate(table_name)
        )
        snapshot_path = f"{self._folder}/replay/{fingerprint}"
        if self._follow or (
            has_snapshot and not filesystem.exists(self._spark, snapshot_path)
        ):
            raise InvalidArgumentError(
                f"{table_name} was not a folder of Parquet files when the stream began, so changes to"
                " it cannot be followed; start in a new output folder, or deliver to an inbox"
            )
        if not has_snapshot:
            raw_df = self.inputs.raw(table_name)
            rows_per_file = max(1, math.ceil(raw_df.count() / _REPLAY_BATCHES))
            temp_path = f"{self._folder}/replay-{uuid.uuid4().hex[:12]}"
            raw_df.write.option("maxRecordsPerFile", rows_per_file).parquet(temp_path)
            filesystem.move(self._spark, temp_path, snapshot_path)
        return snapshot_path


@contextmanager
def _temporary_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark settings. A streaming query copies them when it starts."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
