"""Shuffle large numbers of fixed-width records, such as fingerprints, in compressed packets.

Storing a fingerprint as its own row costs several times its size and a microsecond per operator.
A packet holds all records from one input block for one bucket.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.arrays import rebatch_by_size, group_indices, pack, unpack
from staylens.llm.running import map_batches
from staylens.plans.sizing import parallelism

PACKET_SCHEMA = "bucket bigint, content binary"


@dataclass(frozen=True)
class Exchange:
    """Hash-partitions records with column types ``dtypes`` into ``buckets`` that fit in memory.

    Each block is split into at most ``fan_out`` packets, to keep packets from shrinking to single
    records. Higher bucket counts use multiple shuffle passes, like a radix sort.
    """

    buckets: int
    dtypes: tuple
    fan_out: int = 4096

    def parcels(self, hashes: np.ndarray, *columns: np.ndarray) -> dict:
        """Pack records into packets, bucketed by ``hashes``. Runs on executors."""
        bucket_ids = (hashes % np.uint64(self.buckets)).astype(np.uint32)
        return self._packed(self._spans()[0], bucket_ids, *columns)

    def deliver(self, packets: DataFrame) -> DataFrame:
        """Repartition and sort packets by bucket, as ``opened`` requires."""
        tasks = min(self.buckets, parallelism(packets.sparkSession))
        for span in self._spans()[1:]:
            salt = F.spark_partition_id() % math.ceil(tasks / self.fan_out)
            shuffled = packets.repartition(tasks, "bucket", salt).sortWithinPartitions(
                "bucket"
            )
            packets = map_batches(shuffled, self._split, PACKET_SCHEMA, span=span)
        partition_id = F.expr(f"int(bucket % {tasks})")
        return packets.repartitionById(tasks, partition_id).sortWithinPartitions(
            "bucket"
        )

    def opened(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
        """Unpack packets and yield the columns of each complete bucket. Runs on executors."""
        return (columns for _, *columns in self._unpacked(batches))

    def _spans(self) -> list[int]:
        """Return the number of buckets per packet for each shuffle pass."""
        spans = [1]
        while spans[0] * self.fan_out < self.buckets:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def _packed(self, span: int, bucket_ids: np.ndarray, *columns: np.ndarray) -> dict:
        packets = {
            group_id: pack(
                bucket_ids[indices], *(column[indices] for column in columns)
            )
            for group_id, indices in group_indices(bucket_ids // span)
        }
        return {"bucket": list(packets), "content": list(packets.values())}

    def _unpacked(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[list[np.ndarray]]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, packets in groupby(rows, key=itemgetter("bucket")):
            parts = (
                unpack(packet["content"], np.uint32, *self.dtypes) for packet in packets
            )
            yield [np.concatenate(column) for column in zip(*parts)]

    def _split(self, batches: Iterator[pa.RecordBatch], span: int) -> Iterator[dict]:
        for block in rebatch_by_size(batches, "content"):
            for columns in self._unpacked([block]):
                yield self._packed(span, *columns)
