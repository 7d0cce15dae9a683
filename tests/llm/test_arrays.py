from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from staylens.llm.arrays import rebatch_by_size, merge_spans, pack, unpack
from staylens.llm.exchange import PACKET_SCHEMA, Exchange
from staylens.llm.running import map_batches


@settings(deadline=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1)), st.lists(st.booleans()))
def test_pack_unpack_round_trip(numbers, flags):
    blob = pack(np.array(numbers, np.int64), np.array(flags, bool))
    assert [array.tolist() for array in unpack(blob, np.int64, bool)] == [
        numbers,
        flags,
    ]


def test_merges_adjacent_and_nested_spans():
    starts, stops = merge_spans(np.array([0, 2, 10, 12]), np.array([10, 3, 11, 13]))
    assert (starts.tolist(), stops.tolist()) == ([0, 12], [11, 13])


def test_rebatching_is_independent_of_input_batch_boundaries():
    full_batch = pa.record_batch({"text": ["x" * (n * 37 % 500) for n in range(200)]})
    slices = [full_batch[start : start + 7] for start in range(0, 200, 7)]
    assert list(rebatch_by_size(slices, "text", 2000)) == list(
        rebatch_by_size([full_batch], "text", 2000)
    )
    assert pa.concat_batches(list(rebatch_by_size(slices, "text", 2000))) == full_batch


def test_multi_stage_shuffle_routes_rows_when_buckets_exceed_fan_out(spark):
    exchange = Exchange(buckets=50, dtypes=(np.uint64,), fan_out=4)

    def encode_packets(batches):
        for batch in batches:
            numbers = batch["id"].to_numpy().astype(np.uint64)
            yield exchange.parcels(numbers, numbers)

    def decode_packets(batches):
        for (numbers,) in exchange.opened(batches):
            yield {"numbers": [sorted(numbers.tolist())]}

    packets_df = exchange.deliver(
        map_batches(spark.range(1000), encode_packets, PACKET_SCHEMA)
    )
    actual = map_batches(packets_df, decode_packets, "numbers array<bigint>").collect()
    expected = Counter(tuple(range(bucket, 1000, 50)) for bucket in range(50))
    assert Counter(tuple(row.numbers) for row in actual) == expected
