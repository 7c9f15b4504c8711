"""Test iterative graph algorithms and tiled correlation against linear algebra solutions and known topologies."""

import random
from itertools import pairwise

import numpy as np
import pytest

from tapetalk.analytics.network import compute_return_correlation
from tapetalk.operators import distribution
from tapetalk.operators.graph import connected_components, page_rank
from tests.support.compare import assert_same_rows
from tests.support.market import make_df


@pytest.fixture(autouse=True)
def no_graph_is_tiny(monkeypatch):
    monkeypatch.setattr(distribution, "MAX_GATHERED_BYTES", 0)


def make_graph_df(spark, num_nodes, edges):
    rows = (
        [(node, node, 1) for node in range(num_nodes)]
        + edges
        + [(b, a, weight) for a, b, weight in edges]
    )
    return make_df(spark, rows, "node int, other int, weight bigint")


def test_page_rank_matches_exact_solution_for_star_pair_and_isolated_nodes(spark):
    edges = [(0, 1, 1), (0, 2, 50), (0, 3, 2), (4, 5, 7)]
    num_nodes = 8
    weights = np.zeros((num_nodes, num_nodes))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    degrees = (weights > 0).sum(axis=0)
    weights[:, degrees == 0] = 1
    ranks = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * weights / weights.sum(axis=0),
        np.full(num_nodes, 0.15 / num_nodes),
    )
    expected = list(
        zip(range(num_nodes), degrees.tolist(), ranks.tolist(), strict=True)
    )
    assert_same_rows(page_rank(make_graph_df(spark, num_nodes, edges)), expected)


def test_long_chain_in_random_order_is_one_component(spark):
    chain = random.Random(1).sample(range(3, 200), 197)
    edges = [(0, 2, 1), *((a, b, 1) for a, b in pairwise(chain))]
    expected = [(0, 0), (1, 1), (2, 0), *((node, 3) for node in chain)]
    assert_same_rows(connected_components(make_graph_df(spark, 200, edges)), expected)
