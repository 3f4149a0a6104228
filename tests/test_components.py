"""Connected components and ranks of small graphs against exact results."""

import numpy as np

from scoreline.operators.components import connected_components
from scoreline.session import shared_dir


def test_long_chain_is_one_component(spark):
    shared_dir(spark)
    chain = [(i, i + 1) for i in range(300)] + [(1000, 1001), (1002, 1001), (2000, 2000)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 301)} | {1001: 1000, 1002: 1000}


def test_no_links(spark):
    shared_dir(spark)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_ranks_of_cycles_dead_ends_and_single_nodes(spark):
    from scoreline.operators.graph import weighted_ranks

    # a cycle of three, a pair that feeds a dead end, and a node without edges
    edges = [(1, 2, 1.0), (2, 3, 2.0), (3, 1, 1.0), (3, 4, 3.0), (5, 6, 1.0), (6, 5, 1.0), (6, 7, 1.0)]
    matrix = np.zeros((8, 8))
    for src, dst, w in edges:
        matrix[dst - 1, src - 1] = w
    out = matrix.sum(axis=0)
    matrix[:, out == 0] = 1
    matrix /= matrix.sum(axis=0)
    expected = np.linalg.solve(np.eye(8) - 0.85 * matrix, np.full(8, 0.15 / 8))
    nodes = spark.range(1, 9).withColumnRenamed("id", "node")
    got = {r["node"]: r["score"] for r in weighted_ranks(nodes, spark.createDataFrame(edges, "src long, dst long, w double")).collect()}
    assert np.allclose([got[i] for i in range(1, 9)], expected, rtol=1e-7)


def test_ranks_of_an_empty_graph(spark):
    from scoreline.operators.graph import weighted_ranks

    nodes = spark.range(0).withColumnRenamed("id", "node")
    assert weighted_ranks(nodes, spark.createDataFrame([], "src long, dst long, w double")).collect() == []
