import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from staylens.llm.metric_join import join_regions, link_region
from staylens.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    similar_pairs,
)
from tests.llm.corpora import (
    row_multiset,
    make_documents,
    mutate_text,
    edge_case_rows,
    generate_text,
)


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def components(num_nodes: int, links) -> list[frozenset[int]]:
    groups = [frozenset([node]) for node in range(num_nodes)]
    for a, b, *_ in links:
        if b not in groups[a]:
            for node in (merged := groups[a] | groups[b]):
                groups[node] = merged
    return groups


def brute_force_links(
    sets: list[set], threshold_pct: int
) -> set[tuple[int, int, float]]:
    pairs = combinations(enumerate(sets), 2)
    pair_sizes = ((i, j, len(a & b), len(a | b)) for (i, a), (j, b) in pairs)
    return {
        (i, j, overlap / union)
        for i, j, overlap, union in pair_sizes
        if 100 * overlap >= threshold_pct * union > 0
    }


def brute_force_clusters(
    sets: list[set], threshold_pct: int = 75
) -> list[frozenset[int]]:
    return components(len(sets), brute_force_links(sets, threshold_pct))


def assert_links_correct(
    links, sets: list[set], threshold_pct: int, spanning: bool
) -> None:
    actual = {(min(a, b), max(a, b), similarity) for a, b, similarity in links}
    expected = brute_force_links(sets, threshold_pct)
    assert actual <= expected if spanning else actual == expected
    assert components(len(sets), actual) == components(len(sets), expected)


def clustered_sets(seed: int, num_clusters: int, num_sets: int) -> list[set[int]]:
    """Generate sets from overlapping ranges so that many pairs are near the Jaccard threshold."""
    rng = random.Random(seed)
    starts = (
        1000 * rng.randrange(num_clusters) + rng.randrange(12) for _ in range(num_sets)
    )
    return [
        {*range(start, start + 40), *rng.sample(range(-900, 0), 5)} for start in starts
    ]


@pytest.mark.parametrize("spanning", [True, False])
@pytest.mark.parametrize("seed", range(12))
def test_in_memory_join_matches_brute_force(seed, spanning):
    for num_clusters in (1 + seed % 6, 12):
        sets, threshold_pct = (
            clustered_sets(seed, num_clusters, 120),
            (75, 78, 80, 50)[seed % 4],
        )
        links = link_region(
            [np.array(sorted(elements)) for elements in sets], threshold_pct, spanning
        )
        assert_links_correct(links, sets, threshold_pct, spanning)


@pytest.mark.parametrize("spanning", [True, False])
def test_splitting_or_tiling_oversized_regions_matches_brute_force(spark, spanning):
    sets = clustered_sets(0, 4, 160) + [
        {*range(9000, 9040), -1000 - n} for n in range(80)
    ]
    rows = [(node, sorted(elements)) for node, elements in enumerate(sets)]
    sets_df = spark.createDataFrame(rows, "node bigint, elements array<bigint>")
    members_df = sets_df.selectExpr("0L AS region", "node", "size(elements) AS size")
    links = join_regions(
        sets_df, members_df, 79, spanning, region_elements=600
    ).collect()
    assert_links_correct(links, sets, 79, spanning)


def make_corpus() -> list[tuple]:
    base = generate_text("base", 300)
    passage = generate_text("passage", 120)
    unique_words = [f"w{n}" for n in range(200)]
    texts = [generate_text(n, 60) for n in range(20)]
    texts += [mutate_text(base, n, n % 14) for n in range(45)] + [
        base.upper().replace("É", "é")
    ] * 30
    texts += [f"{generate_text(n, 2 * n)} {passage}" for n in range(100, 110)]
    texts += [f"{generate_text(n, 3 * n)} {passage}" for n in range(20)]
    # A transitive chain with dissimilar ends, pairs at and just below 75% Jaccard, and short texts.
    texts += [" ".join(unique_words[start : start + 74]) for start in range(0, 100, 10)]
    texts += ["a b c d e f g", "a b c d e f g h", "p q r s t u", "p q r s t u v"]
    texts += ["x Y", " X\ty ", "y x", "x y x", "É", "é"]
    return [
        *((500 - n, text) for n, text in enumerate(texts)),
        (None, base),
        *edge_case_rows(),
    ]


def test_groups_match_brute_force(spark, either_size):
    rows = make_corpus()
    sets = [shingles(text) for _, text in rows]
    expected = Counter()
    for (doc_id, _), doc_shingles, group in zip(rows, sets, brute_force_clusters(sets)):
        non_null_ids = [
            rows[member][0] for member in group if rows[member][0] is not None
        ]
        expected[
            doc_id, len(doc_shingles), min(non_null_ids, default=None), len(group)
        ] += 1
    assert (
        row_multiset(
            find_near_duplicate_groups(
                make_documents(spark, rows), text_per_bucket=50_000
            )
        )
        == expected
    )


def test_similar_pairs_links_representatives_and_their_exact_duplicates(spark):
    rows = [
        (5, "a b c d e f g"),
        (3, "a b c d e f g h"),
        (9, "A b c d e f g"),
        (9, "other"),
    ]
    rows += [(1, ""), (None, "a b c d e f g h i"), (5, "a b c d e f g"), (2, None)]
    expected = [(3, 5, 0.75), (5, 9, 1.0), (3, None, 0.8)]
    assert row_multiset(similar_pairs(make_documents(spark, rows))) == Counter(expected)


def test_deduplication_keeps_one_full_row_per_group(spark):
    text = generate_text("text", 200)
    other_text = generate_text("other", 200)
    expected_rows = [(1, text), (1, other_text), (4, None), (5, None), (None, "alone")]
    duplicate_rows = [
        (1, text),
        (2, mutate_text(text, 0, 2)),
        (None, text),
        (3, other_text),
        (4, None),
    ]
    result_df = drop_near_duplicates(
        make_documents(spark, duplicate_rows + expected_rows)
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2
    assert row_multiset(result_df) == row_multiset(make_documents(spark, expected_rows))


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).count() == 0
