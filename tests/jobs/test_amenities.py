import itertools
from collections import Counter

import pytest

from staylens.jobs.amenities.offering import amenity_bundles, approx_amenity_matches
from tests.comparing import assert_same_rows, run_reference_query
from tests.tables import listing, write_tables


def load_amenity_sets(folder: str) -> dict[int, frozenset]:
    rows = run_reference_query(folder, "SELECT id, amenities FROM first_rows")
    return {listing_id: frozenset(amenities) for listing_id, amenities in rows}


def test_bundles_match_brute_force_itemset_counts(spark, odd_folder):
    amenity_sets = list(load_amenity_sets(odd_folder).values())
    counts = Counter(
        bundle
        for amenities in amenity_sets
        for size in range(2, len(amenities) + 1)
        for bundle in itertools.combinations(sorted(amenities), size)
    )
    expected = [
        (",".join(bundle), len(bundle), count, count / len(amenity_sets))
        for bundle, count in counts.items()
        if 10 * count >= len(amenity_sets)
    ]
    assert max(size for _, size, _, _ in expected) > 3
    assert_same_rows(amenity_bundles(spark, odd_folder, min_support=0.1), expected)


def test_min_support_threshold_is_inclusive(spark, tmp_path):
    raw_amenities = ["{A,B}"] * 7 + ["{C,D}"] * 6 + [""] * 87
    listings = [listing(i, amenities=text) for i, text in enumerate(raw_amenities)]
    bundles_df = amenity_bundles(
        spark, write_tables(tmp_path, listings=listings), min_support=0.07
    )
    assert_same_rows(bundles_df, [("a,b", 2, 7, 0.07)])


def test_approx_matches_are_close_to_exact_nearest_neighbours(spark, any_folder):
    sets = {
        key: amenities
        for key, amenities in load_amenity_sets(any_folder).items()
        if amenities
    }

    def jaccard_similarity(a: int, b: int) -> float:
        return len(sets[a] & sets[b]) / len(sets[a] | sets[b])

    scores = {}
    for listing_id, match_id, score in approx_amenity_matches(
        spark, any_folder
    ).collect():
        assert listing_id != match_id and listing_id not in scores
        assert score == pytest.approx(jaccard_similarity(listing_id, match_id))
        scores[listing_id] = score
    best_scores = {
        a: max(jaccard_similarity(a, b) for b in sets if b != a) for a in sets
    }
    within_tolerance = [
        scores[a] >= best_scores[a] - 0.1 for a in sets if best_scores[a] >= 0.6
    ]
    assert sum(within_tolerance) >= 0.95 * len(within_tolerance)


@pytest.mark.parametrize(
    "lists, expected",
    [
        (["{a,b,c}"], []),
        (["{a,b,c}", "{a,b,c,d}", "{x,y}"], [(0, 1, 0.75), (1, 0, 0.75)]),
    ],
)
def test_excludes_self_matches(spark, tmp_path, lists, expected):
    folder = write_tables(
        tmp_path, listings=[listing(n, amenities=a) for n, a in enumerate(lists)]
    )
    matches = approx_amenity_matches(spark, folder).collect()
    assert all(row[0] != row[1] for row in matches)
    assert_same_rows([row for row in matches if row[2] > 0], expected)
