"""Triangle counting: sets of three distinct, mutually adjacent vertices, ignoring direction and duplicate edges.

Each edge is oriented from its lower-degree endpoint to its higher-degree endpoint. With m edges,
no vertex then has more than sqrt(2m) successors regardless of its degree, so a hub's neighbours
are never collected or paired up. Each triangle has one vertex that precedes the other two.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from edgeloom.algorithms.edges import undirected_pairs, join_vertex_attributes
from edgeloom.errors import ConfigError
from edgeloom.functions.columns import with_columns_evaluated_once
from edgeloom.runtime.lineage import materialize, run_with_metrics


class _OrientedGraph(NamedTuple):
    pairs: DataFrame
    neighbours: DataFrame
    successors: DataFrame
    pair_count: int
    wedge_count: float


def _orient_edges(edges: DataFrame) -> _OrientedGraph:
    not_self_loop = col("src") != col("dst")
    pairs, pair_metrics = run_with_metrics(
        materialize, undirected_pairs(edges), pairs=count_if(not_self_loop)
    )
    endpoints = pairs.withColumn("id", explode(array("src", "dst")))
    degrees = materialize(
        endpoints.groupBy("id").agg(count_if(not_self_loop).alias("neighbours"))
    )
    with_degrees = join_vertex_attributes(pairs.filter(not_self_loop), degrees)
    # Pairs have src < dst, so ties are broken by id.
    successor_lists = with_degrees.groupBy(
        expr("if(src_neighbours <= dst_neighbours, src, dst) AS id")
    ).agg(
        expr(
            "sort_array(collect_list(if(src_neighbours <= dst_neighbours, dst, src))) AS successors"
        )
    )
    successors, wedge_metrics = run_with_metrics(
        materialize, successor_lists, wedges=F.sum(_count_wedges())
    )
    return _OrientedGraph(
        pairs, degrees, successors, pair_metrics["pairs"], wedge_metrics["wedges"] or 0
    )


def _count_wedges() -> Column:
    """Count a vertex's wedges: pairs of successors, each of which may close a triangle."""
    return size("successors") / 2 * (size("successors") - 1)


def _find_common_successors(successors: DataFrame) -> DataFrame:
    """Return `(id, middle, third)` per oriented edge, where `third` lists the successors of both endpoints."""
    candidates = successors.filter(size("successors") > 1).withColumn(
        "middle", explode("successors")
    )
    joined = candidates.join(successors.toDF("middle", "onward"), "middle")
    return with_columns_evaluated_once(
        joined, {"third": array_intersect("successors", "onward")}
    ).filter("size(third) > 0")


def _count_triangles_exact(graph: _OrientedGraph) -> DataFrame:
    return _find_common_successors(graph.successors).agg(
        coalesce(F.sum(size("third")), lit(0)).alias("triangles")
    )


def vertex_triangles(edges: DataFrame) -> DataFrame:
    """Return `(id, neighbours, triangles)`: each vertex's neighbour count (excluding itself) and triangle count."""
    graph = _orient_edges(edges)
    triangle_count = size("third").alias("triangles")
    contributions = concat(
        array(
            struct("id", triangle_count),
            struct(col("middle").alias("id"), triangle_count),
        ),
        transform(
            "third",
            lambda vertex: struct(vertex.alias("id"), lit(1).alias("triangles")),
        ),
    )
    partial_counts = _find_common_successors(graph.successors).select(
        inline(contributions)
    )
    all_vertices = graph.neighbours.withColumn("triangles", lit(0))
    by_vertex = all_vertices.unionByName(
        partial_counts, allowMissingColumns=True
    ).groupBy("id")
    return by_vertex.agg(
        F.max("neighbours").alias("neighbours"), F.sum("triangles").alias("triangles")
    )


def total_triangles(edges: DataFrame) -> DataFrame:
    """Return a single row with the graph's total triangle count in `triangles`."""
    return _count_triangles_exact(_orient_edges(edges))


def estimated_triangles(edges: DataFrame, standard_error: float = 0.02) -> DataFrame:
    """Return a single row `(linked_pairs, triangles)`: the exact pair count and a reproducible triangle estimate.

    Samples wedges (pairs of successors) and checks whether they are closed. Each triangle is one
    closed wedge, so with h hits the relative standard error is at most 1 / sqrt(h) on any graph. The
    sampling rate increases until there are enough hits; a graph with too few triangles is counted exactly.
    """
    if not 0 < standard_error < 1:
        raise ConfigError(
            f"standard_error must lie between 0 and 1, not {standard_error}"
        )
    graph = _orient_edges(edges)
    pair_count = lit(graph.pair_count).cast("bigint").alias("linked_pairs")
    min_hits = standard_error**-2
    rate = 4 * min_hits / max(graph.wedge_count, 1)
    while rate < 1:
        closed_wedges = _sample_wedges(graph, rate).join(graph.pairs, ["src", "dst"])
        hits, metrics = run_with_metrics(materialize, closed_wedges, hits=count("*"))
        if metrics["hits"] >= min_hits:
            return hits.agg(
                pair_count, F.round(count("*") / rate).cast("bigint").alias("triangles")
            )
        rate *= 2 * min_hits / max(metrics["hits"], 10)
    return _count_triangles_exact(graph).select(pair_count, "triangles")


def _sample_wedges(graph: _OrientedGraph, rate: float) -> DataFrame:
    """Sample wedges at the given rate and return their endpoints as `(src, dst)`."""
    out_degree = size("successors")
    rounding_offset = pmod(xxhash64("id"), lit(2**40)) / 2**40
    quotas = graph.successors.withColumn(
        "quota", floor(_count_wedges() * rate + rounding_offset)
    ).filter("quota > 0")
    samples = quotas.withColumn("draw", explode(sequence(lit(1), "quota")))
    first_idx = pmod(xxhash64("id", "draw"), out_degree)
    second_idx = (
        first_idx + 1 + pmod(xxhash64("id", -col("draw")), out_degree - 1)
    ) % out_degree
    endpoints = [get("successors", idx.cast("int")) for idx in (first_idx, second_idx)]
    return samples.select(
        least(*endpoints).alias("src"), greatest(*endpoints).alias("dst")
    )
