"""Tests for the graph algorithms against known results and brute-force references on an edge-case graph."""

import itertools
import random
from collections import Counter
from importlib import import_module

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, explode, expr, lit

from edgeloom import algorithms
from edgeloom.algorithms import hubs, iteration
from edgeloom.algorithms.paths import format_distances
from edgeloom.errors import ConfigError
from tests import brute_force
from tests.compare import as_dict, close_to, rows
from tests.graphs import (
    EDGE_CASE_GRAPH,
    BRIDGED_CLIQUES,
    COMPLETE_FOUR,
    DIRECTED_SEVEN,
    SEPARATE_CLIQUES,
    THIRTEEN_VERTEX_GRAPH,
    parse_edges,
    with_unit_weights,
)


@pytest.fixture(params=["small", "large"])
def awkward(request, edges):
    if request.param == "large":
        request.getfixturevalue("as_if_large")
    return edges(EDGE_CASE_GRAPH)


def labels_from_groups(*groups):
    return {vertex: min(group) for group in groups for vertex in group}


def test_edge_list_selects_columns_by_name(table):
    source_df = table(
        "cost int, `to.id` bigint, origin bigint", (5, 2, 1), (None, 3, 2), (1, None, 3)
    )
    assert rows(algorithms.edge_list(source_df, "origin", "to.id", "cost")) == [
        (1, 2, 5.0),
        (2, 3, 1.0),
    ]
    with pytest.raises(ConfigError, match="price"):
        algorithms.edge_list(source_df, "origin", "to.id", "price")


def test_degrees_count_self_loops_in_both_directions(edges):
    assert as_dict(algorithms.degrees(edges(COMPLETE_FOUR))) == dict.fromkeys(
        range(1, 5), (8, 4, 4)
    )
    actual = as_dict(algorithms.degrees(edges(THIRTEEN_VERTEX_GRAPH)))
    assert (actual[0], actual[1], actual[2]) == ((3, 3, 0), (3, 0, 3), (5, 1, 4))


def test_pagerank_on_known_graph(edges):
    expected = [0.855808, 1.201553, 1.099336, 1.272406, 1.55566, 0.210049, 0.805188]
    actual = as_dict(algorithms.pagerank(edges(DIRECTED_SEVEN), 5))
    assert actual == pytest.approx(dict(enumerate(expected, 1)), abs=1e-6)


def test_weighted_pagerank(awkward):
    assert as_dict(algorithms.pagerank(awkward, 4, weighted=True)) == close_to(
        brute_force.pagerank(EDGE_CASE_GRAPH, 4)
    )


def test_converged_pagerank_is_within_tolerance(edges):
    actual = as_dict(
        algorithms.converged_pagerank(edges(EDGE_CASE_GRAPH), tolerance=0.01)
    )
    assert actual == pytest.approx(
        brute_force.pagerank(with_unit_weights(EDGE_CASE_GRAPH), 300), rel=0.01
    )


def test_bounded_components_stop_at_iteration_limit(awkward):
    assert as_dict(
        algorithms.bounded_components(awkward, 5)
    ) == brute_force.bounded_components(EDGE_CASE_GRAPH, 5)


def test_connected_components(awkward):
    expected = brute_force.components(EDGE_CASE_GRAPH)
    sizes = Counter(expected.values())
    actual = as_dict(algorithms.connected_components(awkward))
    assert actual == {
        vertex: (component, sizes[component]) for vertex, component in expected.items()
    }


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_on_long_chain(edges):
    chain = [(vertex, vertex + 1, 1.0) for vertex in range(3000)]
    assert set(as_dict(algorithms.connected_components(edges(chain))).values()) == {
        (0, 3001)
    }


def test_connected_components_with_string_ids_and_isolated_vertices(table):
    edges_df = table(
        "src string, dst string", ("b", "B"), ("b ", ""), ("\U00010330", "～")
    )
    actual = as_dict(
        algorithms.connected_components(
            edges_df, table("id string", ("b",), ("lone",))
        ).drop("size")
    )
    assert actual == labels_from_groups(
        ["b", "B"], ["b ", ""], ["\U00010330", "～"], ["lone"]
    )


def test_strong_components(awkward):
    assert as_dict(
        algorithms.strong_components(awkward)
    ) == brute_force.strong_components(EDGE_CASE_GRAPH)


def test_strong_components_with_cycles_exceeding_search_radius(edges, monkeypatch):
    monkeypatch.setattr(iteration, "MIN_TASK_ROWS", 20)
    cycles = [
        (start + step, start + (step + 1) % 24, 1.0)
        for start in (0, 100)
        for step in range(24)
    ]
    graph = [*cycles, (5, 50, 1.0), (50, 105, 1.0), (7, 6, 1.0)]
    assert as_dict(
        algorithms.strong_components(edges(graph))
    ) == brute_force.strong_components(graph)


def test_strong_components_converge_quickly_on_long_cycles_paths_and_ladders(
    spark, monkeypatch
):
    module = import_module("edgeloom.algorithms.strong_components")
    radii = []
    original_contract = module._contract
    monkeypatch.setattr(
        module,
        "_contract",
        lambda *args: radii.append(args[-1]) or original_contract(*args),
    )
    cycle_df = spark.range(100_000).selectExpr("id AS src", "(id + 1) % 100000 AS dst")
    path_df = spark.range(99_999, 200_000).selectExpr("id AS src", "id + 1 AS dst")
    skip_edges_df = spark.range(180_000, 199_000).selectExpr(
        "id AS src", "id + 2 AS dst"
    )
    result_df = algorithms.strong_components(
        cycle_df.union(path_df).union(skip_edges_df)
    )
    assert rows(
        result_df.groupBy(expr("component = if(id < 100000, 0, id)")).count()
    ) == [(True, 200_001)]
    assert len(radii) <= 5 and sum(radii) <= 64


@pytest.mark.parametrize(
    ("limit", "groups"), [(1, []), (2, [[1, 2, 3]]), (5, [[1, 2, 3], [4, 5]])]
)
def test_bounded_strong_components(edges, limit, groups):
    actual = as_dict(algorithms.bounded_strong_components(edges(DIRECTED_SEVEN), limit))
    assert actual == {vertex: vertex for vertex in range(1, 8)} | labels_from_groups(
        *groups
    )


def test_label_propagation(awkward):
    assert as_dict(
        algorithms.label_propagation(awkward, 3)
    ) == brute_force.label_propagation(EDGE_CASE_GRAPH, 3)


def test_label_propagation_breaks_ties_by_smallest_label(edges):
    assert as_dict(
        algorithms.label_propagation(edges(COMPLETE_FOUR), 5)
    ) == dict.fromkeys(range(1, 5), 1)


def test_k_core(awkward):
    assert as_dict(algorithms.k_core(awkward, 3)) == brute_force.k_core(
        EDGE_CASE_GRAPH, 3
    )


@pytest.mark.parametrize(("k", "cuts"), [(2, 1), (2, 2), (3, 9)])
def test_k_core_reports_degree_before_last_peeling_round(edges, k, cuts):
    assert as_dict(
        algorithms.k_core(edges(THIRTEEN_VERTEX_GRAPH), k, cuts)
    ) == brute_force.k_core(THIRTEEN_VERTEX_GRAPH, k, cuts)


def test_core_numbers(awkward):
    assert as_dict(algorithms.core_numbers(awkward)) == brute_force.core_numbers(
        EDGE_CASE_GRAPH
    )


def test_weighted_landmark_distances(awkward):
    landmarks = [EDGE_CASE_GRAPH[-1][1], EDGE_CASE_GRAPH[90][1], 123456]
    actual = as_dict(
        algorithms.landmark_distances(awkward, landmarks, weighted=True), keys=2
    )
    assert actual == brute_force.landmark_distances(EDGE_CASE_GRAPH, landmarks)


def test_landmark_maps_include_every_vertex(edges):
    maps_df = algorithms.landmark_maps(edges(THIRTEEN_VERTEX_GRAPH), [11, 0])
    actual = as_dict(maps_df.select("id", format_distances(maps_df.distances)))
    assert len(actual) == 13
    assert (actual[1], actual[11], actual[12]) == (
        "Map(0 -> 2, 11 -> 3)",
        "Map(11 -> 0)",
        "Map()",
    )


def test_triangles(edges):
    adjacency = brute_force.neighbours(EDGE_CASE_GRAPH)
    triangle_counts = brute_force.triangles(EDGE_CASE_GRAPH)
    actual = as_dict(algorithms.vertex_triangles(edges(EDGE_CASE_GRAPH)))
    assert actual == {
        vertex: (len(adjacency[vertex]), triangle_counts[vertex])
        for vertex in adjacency
    }
    assert rows(algorithms.total_triangles(edges(COMPLETE_FOUR))) == [(4,)]


def test_estimated_triangles_are_accurate_and_deterministic(edges):
    rng = random.Random(3)
    graph = [(rng.randrange(150), rng.randrange(150), 1.0) for _ in range(6000)]
    exact = sum(brute_force.triangles(graph).values()) // 3
    [(pair_count, estimate)] = rows(algorithms.estimated_triangles(edges(graph)))
    assert pair_count == sum(map(len, brute_force.neighbours(graph).values())) // 2
    assert estimate == pytest.approx(exact, rel=0.1)
    assert rows(algorithms.estimated_triangles(edges(graph[::-1]).repartition(3))) == [
        (pair_count, estimate)
    ]


def test_estimated_triangles_are_exact_on_small_graph(edges):
    assert rows(algorithms.estimated_triangles(edges(THIRTEEN_VERTEX_GRAPH))) == [
        (19, 2)
    ]


@pytest.mark.parametrize(
    ("graph", "min_gain", "groups"),
    [
        (THIRTEEN_VERTEX_GRAPH, 0.0, [[0, 2, 3], [1, 4, 8, 9, 10, 12], [5, 6, 7, 11]]),
        (
            THIRTEEN_VERTEX_GRAPH,
            0.5,
            [[0, 3, 7], [1], [2], [4, 8, 9, 10, 12], [5, 6, 11]],
        ),
        (BRIDGED_CLIQUES, 0.5, [[vertex] for vertex in range(1, 9)]),
        (SEPARATE_CLIQUES, 0.0, [[1, 2, 3, 4], [5, 6, 7, 8]]),
    ],
)
def test_louvain_on_known_graphs(edges, graph, min_gain, groups):
    assert as_dict(
        algorithms.louvain(edges(graph), 5, 5, min_gain)
    ) == labels_from_groups(*groups)


def test_louvain_levels(awkward):
    levels = brute_force.louvain_levels(EDGE_CASE_GRAPH, 4, 3, 0.5)
    expected = {
        (vertex, n): community
        for n, level in enumerate(levels, 1)
        for vertex, community in level.items()
    }
    assert (
        as_dict(algorithms.louvain_levels(awkward, 4, 3, weighted=True), keys=2)
        == expected
    )


def test_louvain_stops_when_first_level_has_no_moves(edges):
    # Self-loops keep each vertex in its own community. Without them, each pair would merge.
    graph = [(vertex, vertex, 1.0) for vertex in range(40)] + [
        (vertex, vertex + 1, 1.0) for vertex in range(0, 40, 2)
    ]
    expected = {(vertex, level): vertex for vertex in range(40) for level in (1, 2, 3)}
    assert as_dict(algorithms.louvain_levels(edges(graph), 3), keys=2) == expected


def test_community_measures(edges, table):
    membership_df = table(
        "id bigint, community bigint",
        *labels_from_groups([1, 2, 3, 4], [5, 6, 7, 8]).items(),
    )
    actual = as_dict(
        algorithms.community_measures(edges(BRIDGED_CLIQUES), membership_df)
    )
    assert actual == dict.fromkeys([1, 5], (4, 6, 1, close_to(6 / 13 - 0.25)))


def test_betweenness_on_known_graph(edges):
    expected = [
        4,
        2.333333,
        9,
        1,
        14.5,
        6.666667,
        6.666667,
        7.833333,
        22.333333,
        11,
        11.333333,
        14.333333,
        0,
    ]
    assert as_dict(
        algorithms.betweenness(edges(THIRTEEN_VERTEX_GRAPH), 20)
    ) == pytest.approx(dict(enumerate(expected)), abs=1e-6)
    assert set(
        as_dict(algorithms.betweenness(edges(THIRTEEN_VERTEX_GRAPH), 1)).values()
    ) == {0}


def test_betweenness(awkward):
    assert as_dict(algorithms.betweenness(awkward, 3)) == close_to(
        brute_force.betweenness(with_unit_weights(EDGE_CASE_GRAPH), 3)
    )


@pytest.mark.parametrize("hub_degree", [15, 4], ids=["one hub", "many hubs"])
def test_paths_through_hubs_are_counted_exactly_without_enumeration(
    edges, monkeypatch, hub_degree
):
    monkeypatch.setattr(hubs, "HUB_DEGREE", hub_degree)
    expected = brute_force.betweenness(with_unit_weights(EDGE_CASE_GRAPH), 4)
    assert as_dict(algorithms.betweenness(edges(EDGE_CASE_GRAPH), 4)) == close_to(
        expected
    )
    actual = as_dict(algorithms.neighbourhood_counts(edges(EDGE_CASE_GRAPH), 3), keys=2)
    assert actual == brute_force.neighbourhood_counts(EDGE_CASE_GRAPH, 3)


@pytest.fixture
def table_sizes(monkeypatch):
    """Record the row count of each intermediate table materialized during a run."""
    row_counts = []
    original_materialize = iteration.GraphRun.materialize

    def materialize_and_count(run, df):
        materialized_df = original_materialize(run, df)
        row_counts.append(
            sum(
                pq.read_metadata(path).num_rows for path in materialized_df.inputFiles()
            )
        )
        return materialized_df

    monkeypatch.setattr(iteration.GraphRun, "materialize", materialize_and_count)
    return row_counts


# Each vertex connects to the next four in the ring, so 40 vertices are reachable within five hops.
RING_LATTICE = [
    (vertex, (vertex + step) % 500, 1.0 + vertex * step % 3)
    for vertex in range(500)
    for step in range(1, 5)
]
RING_LATTICE_PAIRS = 500 * 40


def test_betweenness_does_not_materialize_source_vertex_pairs(edges, table_sizes):
    assert as_dict(algorithms.betweenness(edges(RING_LATTICE), 5)) == close_to(
        brute_force.betweenness(with_unit_weights(RING_LATTICE), 5)
    )
    assert sum(table_sizes) < RING_LATTICE_PAIRS


def test_hub_does_not_force_pair_materialization_for_distant_sources(
    edges, table_sizes
):
    graph = with_unit_weights(RING_LATTICE) + [
        (-1, leaf, 1.0) for leaf in [0, *range(1000, 1000 + hubs.HUB_DEGREE)]
    ]
    assert as_dict(algorithms.betweenness(edges(graph), 5)) == close_to(
        brute_force.betweenness(graph, 5)
    )
    assert sum(table_sizes) < RING_LATTICE_PAIRS


@pytest.mark.parametrize("task_links", [60, 0], ids=["some by joins", "all by joins"])
def test_betweenness_join_fallback_for_large_neighbourhoods(edges, task_links):
    actual = as_dict(algorithms.betweenness(edges(EDGE_CASE_GRAPH), 3, task_links))
    assert actual == close_to(
        brute_force.betweenness(with_unit_weights(EDGE_CASE_GRAPH), 3)
    )


def test_betweenness_with_string_ids(table):
    path_df = table(
        "src string, dst string", ("a", "b"), ("b", ""), ("", "d"), ("e", "e")
    )
    assert as_dict(algorithms.betweenness(path_df, 3)) == {
        "a": 0,
        "b": 2,
        "": 2,
        "d": 0,
        "e": 0,
    }


def test_intermediate_rows_scale_linearly_with_star_leaves(spark, table_sizes):
    stars_df = spark.range(50_000).selectExpr(
        "id AS src", "-1 - id % 50 AS dst", "1D + id AS weight"
    )
    expected = dict.fromkeys(range(-50, 0), close_to(1000 * 999 / 2))
    assert (
        as_dict(algorithms.betweenness(stars_df, 5).filter("betweenness > 0"))
        == expected
    )
    assert (
        as_dict(algorithms.betweenness_by_length(stars_df, 5).filter("betweenness > 0"))
        == expected
    )
    counts_df = algorithms.neighbourhood_counts(stars_df, 2).drop("id").distinct()
    assert set(rows(counts_df)) == {(1, 1, 1), (1, 1000, 1000), (2, 1000, 1000)}
    assert max(table_sizes) < 4 * 50_000


def test_intermediate_rows_scale_linearly_with_basket_items(spark, table_sizes):
    # Each basket shares half of its 1,000 items with the next basket.
    basket_items_df = spark.range(40_000).selectExpr(
        "id DIV 1000 AS basket", "(id - id DIV 1000 * 500) % 20000 AS id"
    )
    ranks_df = algorithms.basket_pagerank(basket_items_df, 2).selectExpr(
        "neighbours", "round(pagerank, 9)"
    )
    assert Counter(rows(ranks_df)) == {(1499, 1.0): 20_000}
    assert max(table_sizes) <= 40_000


def test_handles_star_graph_too_large_for_pair_enumeration(spark):
    num_leaves = 100_000
    star_df = spark.range(1, num_leaves + 1).selectExpr("id AS src", "0L AS dst")
    assert rows(algorithms.betweenness(star_df, 5).filter("betweenness > 0")) == [
        (0, num_leaves * (num_leaves - 1) / 2)
    ]
    counts_df = algorithms.neighbourhood_counts(star_df, 2).drop("id").distinct()
    assert set(rows(counts_df)) == {
        (1, 1, 1),
        (1, num_leaves, num_leaves),
        (2, num_leaves, num_leaves),
    }


def test_sampled_betweenness_is_within_tolerance_and_preserves_zeros(edges):
    exact = brute_force.betweenness(with_unit_weights(EDGE_CASE_GRAPH), 4)
    actual = as_dict(algorithms.sampled_betweenness(edges(EDGE_CASE_GRAPH), 4))
    assert (
        0
        < sum(abs(actual[vertex] - score) for vertex, score in exact.items())
        < 0.4 * sum(exact.values())
    )
    assert all(actual[vertex] == 0 for vertex, score in exact.items() if score == 0)


def test_sampled_betweenness_does_not_materialize_source_vertex_pairs(
    edges, table_sizes
):
    exact = brute_force.betweenness(with_unit_weights(RING_LATTICE), 5)
    actual = as_dict(algorithms.sampled_betweenness(edges(RING_LATTICE), 5))
    assert sum(
        abs(actual[vertex] - score) for vertex, score in exact.items()
    ) < 0.1 * sum(exact.values())
    assert sum(table_sizes) < RING_LATTICE_PAIRS


def test_sampled_betweenness_is_exact_when_all_sources_are_sampled(edges):
    actual = as_dict(
        algorithms.sampled_betweenness(edges(EDGE_CASE_GRAPH), 4, error=1e-6)
    )
    assert actual == close_to(
        brute_force.betweenness(with_unit_weights(EDGE_CASE_GRAPH), 4)
    )


def test_sampled_betweenness_join_fallback_for_large_neighbourhoods(edges):
    actual = as_dict(
        algorithms.sampled_betweenness(edges(EDGE_CASE_GRAPH), 4, task_links=60)
    )
    assert actual == close_to(
        as_dict(algorithms.sampled_betweenness(edges(EDGE_CASE_GRAPH), 4))
    )


def test_sample_size_grows_to_meet_error_bound_for_large_neighbourhoods(spark):
    # A circulant graph is vertex-transitive, so a single search gives the exact score of every vertex.
    num_vertices = 3000
    strides = random.Random(1).sample(range(1, 1500), 45)
    one_hop = {sign * stride % num_vertices for stride in strides for sign in (1, -1)}
    two_hop = {(a + b) % num_vertices for a in one_hop for b in one_hop} - one_hop - {0}
    assert len(two_hop) > 2000
    strides_df = spark.range(num_vertices).select(
        col("id").alias("src"), explode(lit(strides)).alias("stride")
    )
    result_df = algorithms.sampled_betweenness(
        strides_df.withColumn("dst", expr(f"(src + stride) % {num_vertices}")), 2
    )
    relative_errors = [
        abs(score / (len(two_hop) / 2) - 1) for score in as_dict(result_df).values()
    ]
    assert 0.1 < sum(relative_errors) / num_vertices < 0.4


@pytest.mark.parametrize("task_links", [500_000, 1], ids=["in tasks", "by joins"])
def test_merging_structurally_equivalent_vertices_preserves_betweenness(
    edges, task_links
):
    middle_edges = [
        (endpoint, middle, 1.0 + endpoint)
        for middle in range(10, 15)
        for endpoint in (0, 1)
    ]
    leaf_edges = [
        (parent, 20 + 10 * parent + leaf, 1.0 + leaf)
        for parent in (0, 2)
        for leaf in range(4)
    ]
    graph = [
        *middle_edges,
        *leaf_edges,
        (0, 15, 2.0),
        (1, 15, 1.0),
        (1, 2, 1.0),
        (0, 2, 4.0),
        (7, 7, 1.0),
        (8, 8, 1.0),
    ]
    actual = as_dict(algorithms.betweenness_by_length(edges(graph), 3, task_links))
    assert actual == close_to(brute_force.betweenness(graph, 3))


def test_betweenness_by_length(awkward):
    assert as_dict(algorithms.betweenness_by_length(awkward, 3)) == close_to(
        brute_force.betweenness(EDGE_CASE_GRAPH, 3)
    )


def test_weighted_betweenness_does_not_materialize_source_vertex_pairs(
    edges, table_sizes
):
    assert as_dict(
        algorithms.betweenness_by_length(edges(RING_LATTICE), 5)
    ) == close_to(brute_force.betweenness(RING_LATTICE, 5))
    assert sum(table_sizes) < RING_LATTICE_PAIRS


def test_weighted_betweenness_join_fallback_for_large_neighbourhoods(edges):
    actual = as_dict(
        algorithms.betweenness_by_length(edges(EDGE_CASE_GRAPH), 3, task_links=60)
    )
    assert actual == close_to(brute_force.betweenness(EDGE_CASE_GRAPH, 3))


def test_neighbourhood_counts(awkward):
    actual = as_dict(algorithms.neighbourhood_counts(awkward, 3), keys=2)
    assert actual == brute_force.neighbourhood_counts(EDGE_CASE_GRAPH, 3)


def test_estimated_reach_is_accurate_and_independent_of_partitioning(edges, request):
    graph = EDGE_CASE_GRAPH + [
        (EDGE_CASE_GRAPH[-1][1], 1000 + leaf, 1.0) for leaf in range(400)
    ]
    adjacency = brute_force.neighbours(graph)
    exact = {
        vertex: len(brute_force.hop_distances(adjacency, vertex, 3))
        for vertex in adjacency
    }
    actual = as_dict(algorithms.estimated_reach(edges(graph), 3))
    assert actual == pytest.approx(exact, rel=0.1)
    request.getfixturevalue("as_if_large")
    assert as_dict(algorithms.estimated_reach(edges(graph[::-1]), 3)) == actual


@pytest.mark.parametrize(
    "block_items", [256, 20, 3], ids=["listed", "two large", "many large"]
)
def test_basket_pagerank(table, block_items):
    rng = random.Random(5)
    baskets = [
        rng.choices(range(90), k=size) for size in [60, 40, *[6] * 20, *[2] * 10]
    ] + [[99, 99]]
    pairs = {
        pair for basket in baskets for pair in itertools.permutations(set(basket), 2)
    }
    basket_items = [
        (basket, item)
        for basket, items in enumerate(baskets)
        for item in [*items, None]
    ]
    actual = as_dict(
        algorithms.basket_pagerank(
            table("basket int, id bigint", *basket_items), 2, block_items=block_items
        )
    )
    ranks = brute_force.pagerank([(*pair, 1) for pair in pairs], 2)
    degrees = Counter(src for src, _ in pairs)
    assert actual == {
        item: (degrees[item], close_to(rank)) for item, rank in ranks.items()
    }


def count_shuffled_rows(plan):
    records_written = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (
        records_written.get().value() if records_written.isDefined() else 0
    )


def test_basket_pagerank_iteration_shuffles_far_fewer_rows_than_item_pairs(
    table, monkeypatch
):
    rng = random.Random(3)
    shuffled_row_counts = []
    original_checkpoint = iteration.checkpoint

    def checkpoint_and_count(df):
        checkpointed_df = original_checkpoint(df)
        shuffled_row_counts.append(
            count_shuffled_rows(df._jdf.queryExecution().executedPlan())
        )
        return checkpointed_df

    monkeypatch.setattr(iteration, "checkpoint", checkpoint_and_count)
    monkeypatch.setattr(iteration, "MAX_TASK_ROWS", 2000)
    baskets = [rng.sample(range(400), 6) for _ in range(3000)]
    pairs = {pair for basket in baskets for pair in itertools.permutations(basket, 2)}
    basket_items = [
        (basket, item) for basket, items in enumerate(baskets) for item in items
    ]
    actual = as_dict(
        algorithms.basket_pagerank(
            table("basket int, id bigint", *basket_items), 3
        ).drop("neighbours")
    )
    assert actual == close_to(brute_force.pagerank([(*pair, 1) for pair in pairs], 3))
    assert 0 < sum(shuffled_row_counts) / 3 < len(pairs) / 6


def test_logistic_scores_stay_strictly_between_0_and_1_for_separable_labels(table):
    vertices_df = table(
        "n bigint, verdict boolean", *[(n, n > 5) for n in range(10)], (10**18, None)
    )
    scores = as_dict(
        algorithms.logistic_scores(vertices_df, ["n"], vertices_df.verdict).drop(
            "verdict"
        )
    )
    assert 0 < scores[0] < scores[5] < 0.5 < scores[6] < scores[10**18] < 1


def test_logistic_scores_fall_back_to_base_rate_for_single_class(table):
    vertices_df = table("n bigint, verdict boolean", (1, True), (2, True), (3, None))
    assert (
        rows(
            algorithms.logistic_scores(vertices_df, ["n"], vertices_df.verdict).select(
                "score"
            )
        )
        == [(0.75,)] * 3
    )


def test_graph_profile_with_self_loops_and_duplicate_edges(edges):
    graph = parse_edges("1-2 1-2 2-1 2-3 3-3 7-7")
    assert rows(algorithms.graph_profile(edges(graph))) == [(4, 6, 2, 2, 1, 4, 2, 3)]


@pytest.mark.parametrize(
    ("algorithm", "arguments"),
    [
        (algorithms.pagerank, [1]),
        (algorithms.converged_pagerank, []),
        (algorithms.connected_components, []),
        (algorithms.strong_components, []),
        (algorithms.core_numbers, []),
        (algorithms.landmark_maps, [[]]),
        (algorithms.vertex_triangles, []),
        (algorithms.louvain, []),
        (algorithms.sampled_betweenness, [3]),
        (algorithms.betweenness_by_length, [3]),
        (algorithms.neighbourhood_counts, [2]),
    ],
)
def test_empty_graph_returns_no_rows(edges, algorithm, arguments):
    assert rows(algorithm(edges([]), *arguments)) == []


@pytest.mark.parametrize(
    "call",
    [
        lambda edges_df: algorithms.pagerank(edges_df, weighted=True),
        lambda edges_df: algorithms.louvain(edges_df, weighted=True),
        lambda edges_df: algorithms.landmark_distances(edges_df, [1], weighted=True),
        lambda edges_df: algorithms.betweenness_by_length(edges_df, 2),
    ],
)
def test_rejects_negative_weights(edges, call):
    with pytest.raises(ConfigError, match="weights"):
        call(edges([(1, 2, -1.0)]))


def test_run_leaves_spark_session_unchanged(spark, edges):
    original_conf = spark.conf.getAll
    result_df = algorithms.bounded_components(edges(THIRTEEN_VERTEX_GRAPH), 2)
    assert result_df.sparkSession is spark
    assert spark.conf.getAll == original_conf
