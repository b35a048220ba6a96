"""Betweenness centrality with edge weights as lengths, within each source's neighbourhood."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count_if,
    expr,
    lit,
    when,
    xxhash64,
)

from edgeloom.algorithms.edges import join_vertex_attributes
from edgeloom.algorithms.iteration import (
    Adjacency,
    GraphRun,
    build_arcs,
    iterate,
    propagate_minimum,
)
from edgeloom.algorithms.regions import EDGES_PER_TASK, RegionSearch
from edgeloom.algorithms.search import breadth_first_search, union_layers
from edgeloom.errors import ConfigError
from edgeloom.kernels.path_shares import length_dependencies
from edgeloom.operators.unions import union_all
from edgeloom.runtime.settings import at_least


def betweenness_by_length(
    edges: DataFrame, max_hops: int, task_links: int = EDGES_PER_TASK
) -> DataFrame:
    """Return `(id, betweenness)`, using shortest paths by total `weight`.

    Edges are undirected, weights must be positive, and parallel edges use the minimum weight.
    Each source's neighbourhood consists of the edges with an endpoint fewer than `max_hops` hops
    away. A vertex's score is half the sum of its dependencies over all sources and the targets in
    their neighbourhoods.

    Structurally equivalent vertices (twins), such as the leaves of a hub, are collapsed first, so
    their pairs are counted rather than enumerated. Neighbourhood sizes are then measured. Those with
    at most `task_links` edges are solved with arrays in a task where nearby sources share one copy
    of the edges; larger ones are solved with joins. Both methods are exact.
    """
    at_least("max_hops", max_hops, 1)
    weighted_edges = edges.select("src", "dst", col("weight").cast("double"))
    with GraphRun(
        weighted_edges, unfit=expr("count_if(weight <= 0 OR isnan(weight))")
    ) as run:
        if run.measures["unfit"]:
            raise ConfigError("weighted betweenness needs positive weights")
        arcs = run.materialize(
            build_arcs(run.edges, col("weight"), col("weight"), F.min).filter(
                "own OR id != to"
            )
        )
        vertex_classes = _group_equivalent_vertices(run, arcs)
        retained = vertex_classes.filter("copies > 0").select("id", "copies")
        adjacency = Adjacency(
            run,
            arcs.join(retained, "id").join(
                retained.selectExpr("id AS to", "copies AS to_copies"), "to"
            ),
        )
        sources = vertex_classes.filter("id = first").selectExpr(
            "id", "double(twins) AS dependency"
        )
        regions = RegionSearch(run, adjacency, max_hops, task_links)
        local_sums, oversized = regions.sums(
            sources, length_dependencies, "weight", "to_copies"
        )
        local_sums = run.materialize(
            local_sums.groupBy("id").agg(F.sum("dependency").alias("dependency"))
        )

        partials = [adjacency.vertices.selectExpr("id", "0D AS dependency"), local_sums]
        if oversized is not None:
            reached = union_layers(
                breadth_first_search(run, adjacency, oversized, max_hops - 1)
            ).select("source", "id")
            source_edges = _get_edges_per_source(adjacency, reached)
            run.resize(2 * (source_edges.count() + run.measures["edges"]))
            partials.append(
                _compute_dependencies_with_joins(run, source_edges, vertex_classes)
            )
        totals = (
            union_all(partials)
            .groupBy("id")
            .agg(F.sum("dependency").alias("dependency"))
            .join(vertex_classes, "id")
        )
        class_scores = run.joinable(
            totals.groupBy("first").agg(
                expr("sum(dependency / twins) / 2 AS betweenness")
            )
        )
        return run.result(
            vertex_classes.join(class_scores, "first").select("id", "betweenness")
        )


def _group_equivalent_vertices(run: GraphRun, arcs: DataFrame) -> DataFrame:
    """Group vertices with identical edges into equivalence classes, returning `(id, first, twins, copies)`.

    `first` is the smallest id in the class and `twins` is the class size. A leaf's edge weight does
    not affect which paths are shortest, so it is ignored. The first vertex acts as the source for
    the whole class. `copies` is a vertex's multiplicity as an intermediate vertex: 1 for the first,
    `twins - 1` for the last, and 0 for the rest.
    """
    is_edge = ~col("own")

    def hash_edges(*columns: str) -> Column:
        return array(
            *(
                bit_xor(when(is_edge, xxhash64(lit(seed), *columns)))
                for seed in range(2)
            )
        )

    signature = when(count_if(is_edge) == 1, hash_edges("to")).otherwise(
        hash_edges("to", "weight")
    )
    vertices = run.materialize(arcs.groupBy("id").agg(signature.alias("links")))
    classes = vertices.groupBy("links").agg(
        *map(expr, ["min(id) AS first", "max(id) AS last", "count(*) AS twins"])
    )
    copies = "CASE id WHEN first THEN 1 WHEN last THEN twins - 1 ELSE 0 END AS copies"
    return run.materialize(
        vertices.join(run.joinable(classes), "links").selectExpr(
            "id", "first", "twins", copies
        )
    )


def _get_edges_per_source(adjacency: Adjacency, reached: DataFrame) -> DataFrame:
    return adjacency.send(reached, bulky=True).filter("NOT own").drop("own")


def _compute_dependencies_with_joins(
    run: GraphRun, source_edges: DataFrame, vertex_classes: DataFrame
) -> DataFrame:
    """Compute dependencies by searching one combined graph with a node per (source, vertex) pair."""
    endpoints = [
        "struct(source, id AS vertex, copies) AS src",
        "struct(source, to AS vertex, to_copies AS copies) AS dst",
    ]
    node_edges = source_edges.selectExpr(*endpoints, "weight")
    undirected = Adjacency(
        run, build_arcs(node_edges, col("weight"), col("weight"), F.min)
    )
    sources = undirected.vertices.filter("id.source = id.vertex").select("id")
    distances = propagate_minimum(
        undirected, sources.withColumn("value", lit(0.0)), add_weight=True
    )

    arcs = undirected.arcs.filter("NOT own").selectExpr(
        "id AS src", "to AS dst", "weight"
    )
    path_dag = join_vertex_attributes(arcs, distances).filter(
        "src_value + weight = dst_value AND src_value < dst_value"
    )
    path_dag = run.materialize(path_dag.select("src", "dst"))
    forward = Adjacency(run, build_arcs(path_dag, forward=col("src.copies")))
    path_counts = _compute_path_sums(forward, sources.withColumn("total", lit(1.0)))
    path_weights = path_counts.selectExpr("id", "id.copies / total AS total")
    # Seed each node's predecessors rather than the node itself, to exclude the paths that end there.
    seeds = path_dag.join(path_weights.withColumnRenamed("id", "dst"), "dst").groupBy(
        col("src").alias("id")
    )
    backward = Adjacency(run, build_arcs(path_dag, backward=col("dst.copies")))
    suffix_sums = _compute_path_sums(backward, seeds.agg(F.sum("total").alias("total")))
    interior = path_counts.join(
        suffix_sums.withColumnRenamed("total", "onward"), "id"
    ).filter("id.source != id.vertex")
    interior = interior.select("id.*", "total", "onward").join(
        vertex_classes.selectExpr("id AS source", "twins"), "source"
    )
    return run.materialize(
        interior.selectExpr(
            "vertex AS id", "twins * copies * total * onward AS dependency"
        )
    )


def _compute_path_sums(dag: Adjacency, seeds: DataFrame) -> DataFrame:
    """Return `(id, total)`: a node's own seed plus every other seed times the weights along each path from it."""

    def propagate(state: DataFrame) -> DataFrame:
        by_receiver = (
            dag.send(state).filter("own OR moving > 0").groupBy(col("to").alias("id"))
        )
        sums = [
            "sum(if(own, total, moving * weight)) AS total",
            "sum(if(own, 0, moving * weight)) AS moving",
        ]
        return by_receiver.agg(*map(expr, sums))

    return iterate(
        seeds.withColumn("moving", col("total")), propagate, unsettled=col("moving") > 0
    ).drop("moving")
