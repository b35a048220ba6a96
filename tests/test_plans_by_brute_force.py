"""Compare built-in jobs that cannot be expressed in SQL against brute-force implementations on the same tables."""

from collections import Counter

import numpy as np
import pytest

from edgeloom.plans import (
    algorithm_jobs,
    centrality,
    communities,
    places,
    risk,
    statement_exports,
    structure,
    table_imports,
)
from edgeloom.plans.sql_parts import PAYMENTS
from tests import brute_force
from tests.compare import as_dict, close_to, connect, sort_rows, rows


@pytest.fixture(scope="module")
def fetch(tables_dir):
    return lambda sql: connect(tables_dir).execute(sql).fetchall()


@pytest.fixture
def friendships(fetch):
    return fetch("SELECT src, dst, 1 FROM friend")


@pytest.fixture
def close_friendships(fetch):
    return fetch("SELECT src, dst, closeness FROM friend WHERE closeness > 0")


@pytest.fixture
def payments(fetch):
    return fetch(f"SELECT src, dst, 1 FROM ({PAYMENTS})")


@pytest.fixture
def points(fetch):
    records = fetch("SELECT place_id, lat, lng FROM places ORDER BY entry_no")
    return [
        record
        for record in records
        if None not in record and abs(record[1]) <= 90 and abs(record[2]) <= 180
    ]


@pytest.mark.job(run=algorithm_jobs.louvain_job)
def test_louvain_job(result, close_friendships):
    expected = brute_force.louvain_levels(close_friendships, 20, 10, 0.5)[-1]
    assert as_dict(result) == expected


@pytest.mark.job(run=communities.louvain_hierarchy)
def test_louvain_hierarchy(result, friendships):
    levels = enumerate(brute_force.louvain_levels(friendships, 5, 5, 0.5), 1)
    expected = {
        (vertex, level): community
        for level, membership in levels
        for vertex, community in membership.items()
    }
    assert as_dict(result, keys=2) == expected


@pytest.mark.job(run=structure.core_numbers)
def test_core_numbers(result, friendships):
    assert as_dict(result) == brute_force.core_numbers(friendships)


@pytest.mark.job(run=risk.kcore_subgraph)
def test_kcore_subgraph(result, payments, fetch):
    core_vertices = brute_force.k_core(payments, 10)
    expected = [
        row[:4]
        for row in fetch(PAYMENTS)
        if row[1] in core_vertices and row[2] in core_vertices
    ]
    assert rows(result) == sort_rows(expected)


@pytest.mark.job(run=centrality.weighted_betweenness)
def test_weighted_betweenness(result, close_friendships):
    expected = brute_force.betweenness(close_friendships, 5)
    assert as_dict(result) == close_to(expected)


@pytest.mark.job(run=centrality.approx_betweenness)
def test_approx_betweenness(result, friendships):
    exact = brute_force.betweenness(friendships, 5)
    actual = as_dict(result)
    assert actual.keys() == exact.keys()
    assert sum(
        abs(actual[vertex] - score) for vertex, score in exact.items()
    ) <= 0.3 * sum(exact.values())
    assert all(actual[vertex] == 0 for vertex, score in exact.items() if score == 0)


@pytest.mark.job(run=centrality.pagerank_converged)
def test_pagerank_converged(result, payments):
    expected = brute_force.pagerank(payments, 150)
    assert as_dict(result) == pytest.approx(expected, rel=0.01)


@pytest.mark.job(run=structure.approx_triangle_count)
def test_approx_triangle_count(result, friendships, payments):
    [(num_edges, num_triangles)] = rows(result)
    assert (
        num_edges
        == sum(map(len, brute_force.neighbours(friendships + payments).values())) // 2
    )
    assert num_triangles == pytest.approx(
        sum(brute_force.triangles(friendships + payments).values()) / 3, rel=0.1
    )


@pytest.mark.job(run=structure.approx_reach)
def test_approx_reach(result, payments):
    assert as_dict(result) == pytest.approx(brute_force.reach(payments, 3), rel=0.1)


@pytest.mark.job(run=risk.learn_risk_scores)
def test_learn_risk_scores(result, payments, fetch):
    labels = dict(fetch("SELECT vid, flagged FROM person"))
    adjacency = brute_force.neighbours(payments)
    out_degree = Counter(src for src, *_ in payments)
    in_degree = Counter(dst for _, dst, _ in payments)
    raw_features = {
        vid: (in_degree[vid], out_degree[vid], len(adjacency.get(vid, ())))
        for vid in labels
    }
    splits = {
        vid: "train" if vid % 5 else "test"
        for vid, label in labels.items()
        if label is not None
    }
    actual = as_dict(result)
    assert {vid: row[:4] for vid, row in actual.items()} == {
        vid: (*raw_features[vid], splits.get(vid, "unreviewed")) for vid in labels
    }
    assert all(0 < row[4] < 1 for row in actual.values())

    features = np.array([[1, *np.log1p(raw_features[vid])] for vid in splits])
    y_true = np.array([labels[vid] for vid in splits])
    is_test = np.array(list(splits.values())) == "test"
    baseline_scores = 1 / (
        1
        + np.exp(
            -features
            @ brute_force.logistic_weights(features[~is_test], y_true[~is_test])
        )
    )

    def compute_holdout_log_loss(scores):
        return -np.log(np.where(y_true, scores, 1 - scores))[is_test].mean()

    assert compute_holdout_log_loss(
        np.array([actual[vid][4] for vid in splits])
    ) <= 1.02 * compute_holdout_log_loss(baseline_scores)


@pytest.mark.job(run=table_imports.import_geo_edges)
def test_import_geo_edges(result, points):
    expected = {
        (brute_force.s2_cell_id(lat, lng, level), place, level, 0)
        for place, lat, lng in points
        for level in range(10, 19)
    }
    assert rows(result) == sort_rows(expected)


@pytest.mark.job(run=places.geo_cell_neighbours)
def test_geo_cell_neighbours(result, points):
    cells = {
        place: [brute_force.s2_cell_id(lat, lng, level) for level in (10, 14, 18)]
        for place, lat, lng in points
    }
    places_per_cell = Counter(cell for cell_ids in cells.values() for cell in cell_ids)
    expected = {
        place: tuple(places_per_cell[cell] - 1 for cell in cell_ids)
        for place, cell_ids in cells.items()
    }
    assert as_dict(result) == expected


@pytest.mark.job(run=table_imports.import_vertices_generated_ids)
def test_import_vertices_generated_ids(result, fetch):
    links = fetch("SELECT start_key, end_key FROM legacy_links")
    key_counts = Counter(key for link in links for key in link if key is not None)
    actual = as_dict(result)
    assert {key: count for key, (count, _) in actual.items()} == key_counts
    assert len({vid for _, vid in actual.values()} - {None}) == len(key_counts)


@pytest.mark.job(run=statement_exports.stringify_source_values)
def test_stringify_source_values(result, fetch):
    columns = (
        "link_id, visits, strength, verified, opened, touched, tags, origin, raw_note"
    )
    expected = {
        link_id: tuple(
            None if value is None else brute_force.as_text(value) for value in values
        )
        for link_id, *values in fetch(f"SELECT {columns} FROM legacy_links")
    }
    assert as_dict(result) == expected


@pytest.mark.job(run=table_imports.import_edges_flattened)
def test_import_edges_flattened(result, fetch):
    scalar_columns = "start_key, end_key, link_id, link_type, visits, strength, verified, opened, touched"
    links = fetch(
        f"SELECT {scalar_columns}, tags, origin, raw_note FROM legacy_links WHERE start_key || end_key IS NOT NULL"
    )
    expected = [
        (*link[:9], *(None if v is None else brute_force.as_text(v) for v in link[9:]))
        for link in links
    ]
    assert rows(result) == sort_rows(expected)


@pytest.mark.job(run=algorithm_jobs.strong_components_bounded_job)
def test_strong_components_bounded_job(result, payments):
    assert as_dict(result) == brute_force.bounded_strong_components(payments, 2)
