import itertools
import math
import random

from staylens.jobs.neighbourhoods.repair import remove_boundary_overlaps
from staylens.operators import components
from tests.comparing import assert_same_rows
from tests.operators.graphs import reference_components
from tests.shuffles import collect_shuffles
from tests.tables import polygon


def test_overlap_removal_bounds_shuffle_bytes_per_vertex(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    circle = [
        (math.cos(n * math.tau / 50), math.sin(n * math.tau / 50)) for n in range(50)
    ]
    rings = [
        [[x_offset + (x + 1.1) / 3**exponent, y / 3**exponent] for x, y in circle]
        for x_offset in range(5)
        for exponent in range(2, 6)
    ]
    boundaries = session.createDataFrame(
        enumerate(map(polygon, reversed(rings))),
        "feature_pos bigint, geometry_json string",
    )
    shuffles = collect_shuffles(lambda: remove_boundary_overlaps(boundaries))
    assert sum(shuffle.size for shuffle in shuffles) < 4000 * sum(map(len, rings))


def test_components_are_merged_across_partitions(spark):
    chain = random.Random(1).sample(range(-30, 30), 60)
    edges = [
        *itertools.pairwise(chain),
        *((500, leaf) for leaf in range(100, 300)),
        (900, 900),
    ]
    edges_df = spark.createDataFrame(edges, "a bigint, b bigint").repartition(5)
    assert_same_rows(
        components.connected_components_with_local_merge(edges_df),
        reference_components(edges).items(),
    )
