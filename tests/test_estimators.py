"""Tests for the approximation jobs, using tables large enough to trigger sampling."""

import os

import pytest

from edgeloom.plans import centrality, structure
from edgeloom.plans.sql_parts import PAYMENTS
from tests import brute_force
from tests.compare import as_dict, connect, rows


@pytest.fixture(scope="module")
def tables_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.mark.job(run=centrality.approx_betweenness)
def test_approx_betweenness(result, tables_dir):
    friendships = (
        connect(tables_dir).execute("SELECT src, dst, 1 FROM friend").fetchall()
    )
    exact = brute_force.betweenness(friendships, 5)
    actual = as_dict(result)
    assert (
        0.01
        < sum(abs(actual[vertex] - score) for vertex, score in exact.items())
        / sum(exact.values())
        < 0.3
    )
    assert all(actual[vertex] == 0 for vertex, score in exact.items() if score == 0)


@pytest.mark.job(run=structure.approx_triangle_count)
def test_approx_triangle_count(result, tables_dir):
    edge_cursor = connect(tables_dir).execute(
        f"SELECT src, dst FROM friend UNION SELECT src, dst FROM ({PAYMENTS})"
    )
    exact = sum(brute_force.triangles(edge_cursor.fetchall()).values()) // 3
    [(_, estimate)] = rows(result)
    assert estimate != exact and estimate == pytest.approx(exact, rel=0.1)
