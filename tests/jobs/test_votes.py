import math
from collections import Counter

from staylens.jobs.models.labels import BANDWIDTH_KM, compute_local_votes
from tests.comparing import assert_same_rows
from tests.shuffles import collect_shuffles
from tests.tables import haversine_km

POINT_SCHEMA = "id bigint, latitude double, longitude double"


def test_local_votes_match_brute_force_without_shuffle_amplification(
    spark, as_if_large
):
    points = [(n, 10 + n // 20 * 0.01, 20 + n % 20 * 0.001) for n in range(6000)]
    examples = [
        (n, 10 + n * 0.00731, 20 + n * 37 % 200 * 0.0001, f"L{n % 7}")
        for n in range(400)
    ]
    expected = []
    for point_id, *point_coords in points:
        votes = Counter()
        for _, *example_coords, label in examples:
            if abs(point_coords[0] - example_coords[0]) < 0.02:
                scaled_distance = (
                    haversine_km(point_coords, example_coords) / BANDWIDTH_KM
                )
                if scaled_distance <= 4:
                    votes[label] += int(1e7 * math.exp(-(scaled_distance**2) / 2))
        if votes:
            expected.append((point_id, max(sorted(votes), key=votes.get)))
    points_df = spark.createDataFrame(points, POINT_SCHEMA)
    labelled_df = spark.createDataFrame(examples, f"{POINT_SCHEMA}, label string")
    assert_same_rows(compute_local_votes(points_df, labelled_df), expected)
    shuffles = collect_shuffles(lambda: compute_local_votes(points_df, labelled_df))
    assert max(shuffle.rows for shuffle in shuffles) <= len(points)
