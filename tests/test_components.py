"""Connected components equal a union-find, on long chains too."""

import random

from starmart.operators.components import connected_components


def test_chain_of_three_hundred_nodes_is_one_component(spark):
    order = list(range(300))
    random.Random(4).shuffle(order)
    edges = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    nodes = spark.range(302).withColumnRenamed("id", "node")
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert got == {n: 0 if n < 300 else n for n in range(302)}


def test_no_edges_and_loops(spark):
    edges = spark.createDataFrame([(1, 1)], "a long, b long")
    nodes = spark.createDataFrame([(1,), (2,)], "node long")
    assert sorted(map(tuple, connected_components(nodes, edges).collect())) == [(1, 1), (2, 2)]
