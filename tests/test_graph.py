"""Graph stages on long chains."""

import random

from supportlens.operators.graph import connected_components, hops_to_roots


def test_long_chain_with_a_merge_link_is_one_component(spark):
    edges = [(i + 1, i) for i in range(1, 1000)] + [(1000, 3), (5000, 5001)]
    random.Random(1).shuffle(edges)
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    assert got == {**dict.fromkeys(range(1, 1001), 1), 5000: 5000, 5001: 5000}


def test_hops_reach_the_end_of_a_chain_and_skip_cycles(spark):
    edges = [(i + 1, i) for i in range(1, 40)] + [(40, 38), (100, 101), (101, 100)]
    got = {r["node"]: r["depth"] for r in hops_to_roots(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    assert got == {**{i: i - 1 for i in range(1, 40)}, 40: 38, 100: None, 101: None}
