import random

from staylens.operators import packed_sets
from tests.comparing import assert_same_rows


def test_counts_are_exact_when_vocabulary_exceeds_bitmask_width(spark):
    rng = random.Random(6)
    words = [f'word "{i}" é' for i in range(100)]
    pairs = [
        [rng.sample(words, rng.choice([0, 1, 5, 90])) for _ in "ab"] for _ in range(80)
    ]
    df = spark.createDataFrame(pairs, "a array<string>, b array<string>")
    common_words = packed_sets.most_common_members(df, "a")
    packed = df.withColumns(
        {column: packed_sets.pack_set(column, common_words) for column in "ab"}
    )
    counts = packed.selectExpr(
        packed_sets.intersection_count_sql("a", "b"),
        packed_sets.union_count_sql("a", "b"),
    )
    assert_same_rows(counts, [(len({*a} & {*b}), len({*a, *b})) for a, b in pairs])
