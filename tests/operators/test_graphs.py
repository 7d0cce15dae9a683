import itertools
import random
from collections import defaultdict

import pytest

from staylens.operators import cooccurrence
from staylens.operators.components import connected_components
from staylens.operators.cooccurrence import top_cooccurring
from staylens.operators.joins import pair_join
from staylens.operators.pagerank import pagerank
from staylens.plans.staging import stage
from tests.comparing import assert_same_rows
from tests.operators.graphs import reference_components, power_iteration
from tests.shuffles import collect_shuffles


@pytest.mark.parametrize("remainder_edges", [0, 10**6])
def test_connected_components_handles_chain_star_and_self_loop(spark, remainder_edges):
    chain = random.Random(1).sample(range(-30, 30), 60)
    edges = [
        *itertools.pairwise(chain),
        *((500, leaf) for leaf in range(100, 300)),
        (900, 900),
    ]
    edges_df = spark.createDataFrame(edges + edges[:5], "a bigint, b bigint")
    assert_same_rows(
        connected_components(edges_df, remainder_edges),
        reference_components(edges).items(),
    )


def test_pagerank_handles_dangling_and_unreachable_nodes(spark, either_size):
    rng = random.Random(2)
    links = {node: rng.sample(range(30), rng.randrange(4)) for node in range(40)}
    graph = stage(
        spark.createDataFrame(links.items(), "id bigint, links array<bigint>"), "test"
    )
    assert_same_rows(pagerank(graph, iterations=7), power_iteration(links, 7).items())


def test_pagerank_shuffles_about_one_row_per_node_when_links_are_local(
    spark, as_if_large
):
    links = {n: [(n + step) % 5000 for step in range(1, n % 20)] for n in range(5000)}
    graph = stage(
        spark.createDataFrame(links.items(), "id bigint, links array<bigint>"), "test"
    )
    assert_same_rows(pagerank(graph, iterations=2), power_iteration(links, 2).items())
    shuffles = collect_shuffles(lambda: pagerank(graph, iterations=2))
    assert max(shuffle.rows for shuffle in shuffles) < 1.1 * len(links)


@pytest.mark.parametrize(
    "hub_visits", [1, 20, 1000], ids=["over 64 hubs", "two hubs", "no hubs"]
)
def test_cooccurrence_is_exact_for_any_hub_threshold(spark, hub_visits):
    rng = random.Random(4)
    visits = {(rng.randrange(2, 100), rng.randrange(90)) for _ in range(300)}
    visits |= {(0, item) for item in range(10, 120)} | {
        (1, item) for item in range(0, 130, 3)
    }
    visitors_by_item = defaultdict(set)
    for visitor, item in visits:
        visitors_by_item[item].add(visitor)
    expected = []
    for item, visitors in visitors_by_item.items():
        ranked = sorted(
            (-len(visitors & other_visitors), other)
            for other, other_visitors in visitors_by_item.items()
            if other != item
        )
        expected += [
            (item, other, -neg_count, rank)
            for rank, (neg_count, other) in enumerate(ranked[:3], 1)
            if neg_count
        ]
    visits_df = stage(
        spark.createDataFrame(sorted(visits), "visitor bigint, item bigint"), "test"
    )
    assert_same_rows(top_cooccurring(visits_df, 3, hub_visits), expected)


def test_cooccurrence_avoids_pair_explosion_with_many_hubs(spark, monkeypatch):
    pair_counts = []

    def pair_join_spy(*args):
        pair_counts.append(pair_join(*args).count())
        return pair_join(*args)

    monkeypatch.setattr(cooccurrence, "pair_join", pair_join_spy)
    visits = stage(
        spark.range(200 * 30).selectExpr("id DIV 30 AS visitor", "id AS item"), "test"
    )
    expected = [
        (item, item - item % 30 + (item % 30 == 0), 1, 1) for item in range(200 * 30)
    ]
    assert_same_rows(top_cooccurring(visits, 1, hub_visits=20), expected)
    assert sum(pair_counts) == 200
