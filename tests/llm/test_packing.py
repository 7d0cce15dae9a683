import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from staylens.errors import InvalidArgumentError
from staylens.llm.jobs import packed_sequences
from staylens.llm.packing import pack_best_fit, pack_sequences
from tests.llm.corpora import make_documents, table

COSTS = {16: 20, 32: 36, 64: 68}


def test_assigns_item_to_best_fit_bin():
    # The bins have remaining capacities of 3 and 2 before the last item is placed.
    assert pack_best_fit([7, 4, 4, 2], {10: 1}) == (
        [0, 1, 1, 1],
        [0, 0, 4, 8],
        [10, 10],
    )


def test_new_bin_uses_capacity_with_lowest_cost_per_token():
    assert pack_best_fit([5] * 4, {10: 10, 20: 15})[2] == [20]
    assert pack_best_fit([5] * 4, {10: 10, 20: 25})[2] == [10, 10]


def test_bins_are_downsized_to_their_contents():
    assert pack_best_fit([12, 12, 12], {12: 12, 20: 15})[2] == [12, 12, 12]


def test_packs_each_token_exactly_once_with_low_padding(spark):
    rng = random.Random(0)
    rows = [(n, int(rng.lognormvariate(2.5, 1)) + 1) for n in range(3000)]
    rows += [
        (None, 5),
        (None, 5),
        (7, 64),
        (7, 128),
        (8, 10_001),
        (9, 0),
        (9, -3),
        (9, None),
    ]
    rows += [(11, 9)] * 1500
    lengths_df = table(spark, rows, "doc_id bigint, size bigint").drop("n_tokens")
    lengths_df = lengths_df.withColumnRenamed("size", "n_tokens")
    chunks = pack_sequences(lengths_df, COSTS, pieces_per_shard=700).collect()

    assert Counter(chunk[:3] for chunk in chunks) == Counter(
        (doc_id, offset, min(64, size - offset))
        for doc_id, size in rows
        for offset in range(0, size or 0, 64)
    )
    bins = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.bin_offset):
        bins[chunk.bin_id].append(chunk)
    for bin_chunks in bins.values():
        *offsets, bin_tokens = accumulate(
            (chunk.n_tokens for chunk in bin_chunks), initial=0
        )
        min_capacity = min(capacity for capacity in COSTS if capacity >= bin_tokens)
        assert [chunk.bin_offset for chunk in bin_chunks] == offsets
        assert {(chunk.bin_tokens, chunk.capacity) for chunk in bin_chunks} == {
            (bin_tokens, min_capacity)
        }
    total_capacity = sum(bin_chunks[0].capacity for bin_chunks in bins.values())
    assert sum(chunk.n_tokens for chunk in chunks) > 0.98 * total_capacity
    assert max(Counter(chunk.bin_id >> 32 for chunk in chunks).values()) < 900

    repartitioned_chunks = pack_sequences(
        lengths_df.repartition(7), COSTS, pieces_per_shard=700
    ).collect()
    assert Counter(repartitioned_chunks) == Counter(chunks)


def test_costs_must_be_positive(spark):
    with pytest.raises(InvalidArgumentError):
        pack_sequences(spark.range(0), {8: 0})


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], []),
        ([(1, None), (2, ""), (3, "a small house")], [(3, 4, 0), (1, 1, 4), (2, 1, 5)]),
    ],
)
def test_job_packs_each_text_with_eos_token(spark, tmp_path, rows, expected):
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = packed_sequences(spark, str(tmp_path)).orderBy("bin_offset")
    assert packed_df.select("doc_id", "n_tokens", "bin_offset").collect() == expected
