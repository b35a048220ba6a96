"""Louvain community detection with synchronous, deterministic moves.

Edges are undirected, and parallel edge weights are summed. m is the total weight and a node's
strength k is its weighted degree, with self-loops counted twice. Within a level, every node scores
each neighbouring community as (edge weight to it) - t * k / m, where t is the total strength of
the community's other nodes, and selects the best if its score exceeds `min_gain`. Since all nodes
move at once, each is linked to its target community's representative, and the connected components
become the communities, labelled by minimum id. Each level's communities are the next level's nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    explode,
    expr,
    get,
    least,
    lit,
    sequence,
    size,
    struct,
    when,
)

from edgeloom.algorithms.components import find_component_roots
from edgeloom.algorithms.edges import vertices_of, join_vertex_attributes
from edgeloom.algorithms.iteration import Adjacency, GraphRun, build_arcs
from edgeloom.errors import ConfigError
from edgeloom.runtime.lineage import run_with_metrics
from edgeloom.runtime.settings import at_least


def louvain(
    edges: DataFrame,
    max_levels: int = 20,
    max_iterations: int = 10,
    min_gain: float = 0.5,
    weighted: bool = False,
) -> DataFrame:
    """Return `(id, community)` after `max_levels` levels of up to `max_iterations` each, or on convergence."""
    paths = _compute_community_paths(
        edges, max_levels, max_iterations, min_gain, weighted
    )
    return paths.select("id", element_at("path", -1).alias("community"))


def louvain_levels(
    edges: DataFrame,
    levels: int,
    max_iterations: int = 10,
    min_gain: float = 0.5,
    weighted: bool = False,
) -> DataFrame:
    """Return `(id, level_no, community)` for levels 1 to `levels`. Levels without moves repeat the previous one."""
    paths = _compute_community_paths(edges, levels, max_iterations, min_gain, weighted)
    exploded = paths.withColumn("level_no", explode(sequence(lit(1), lit(levels))))
    return exploded.select(
        "id",
        "level_no",
        get("path", least("level_no", size("path") - 1)).alias("community"),
    )


def _compute_community_paths(
    edges: DataFrame, levels: int, max_iterations: int, min_gain: float, weighted: bool
) -> DataFrame:
    """Return `(id, path)`, where `path` is the vertex id followed by its community at each level that had moves."""
    at_least("max_levels", levels, 1)
    at_least("max_iterations", max_iterations, 1)
    weight = col("weight").cast("double") if weighted else lit(1.0)
    weighted_edges = edges.select("src", "dst", weight.alias("weight"))
    with GraphRun(
        weighted_edges, total=F.sum("weight"), unfit=count_if(col("weight") <= 0)
    ) as run:
        if run.measures["unfit"]:
            raise ConfigError("weighted Louvain needs positive weights")
        arcs = build_arcs(run.edges, col("weight"), col("weight"))
        memberships = []
        for _ in range(levels):
            arcs, metrics = run_with_metrics(run.materialize, arcs, arcs=count("*"))
            run.resize(metrics["arcs"])
            membership = (
                _LouvainLevel(run, arcs, min_gain).settle(max_iterations)
                if metrics["arcs"]
                else None
            )
            run.release()
            if membership is None:
                break
            memberships.append(membership)
            arcs = _contract_graph(arcs, membership)
        run.resize(run.measures["edges"])
        return run.result(_compose_memberships(run, memberships))


class _LouvainLevel:
    """The local moving phase of one level. Nodes are `(id, strength, group)`, where `group` is any member's id."""

    def __init__(self, run: GraphRun, arcs: DataFrame, min_gain: float):
        self._run = run
        strengths = arcs.filter("own").select("to", col("weight").alias("strength"))
        self._adjacency = Adjacency(run, arcs.join(strengths, "to"))
        # Scale scores by m to avoid division, so that ties are exact for integer weights
        # as long as the products stay below 2^53.
        m = run.measures["total"]
        gain = col("pull") * m - expr("(total - if(own, strength, 0)) * strength")
        best = F.min(when(gain > min_gain * m, struct(-gain, "community")))["community"]
        current = expr("max(if(own, community, NULL))")
        strength = F.max("strength").alias("strength")

        # Aggregations for one iteration: per community, per (node, candidate community), and per node.
        self._totals = [
            F.min("id").alias("community"),
            F.sum("strength").alias("total"),
        ]
        self._pulls = [
            expr("sum(if(own, NULL, weight)) AS pull"),
            expr("bool_or(own) AS own"),
            F.max("total").alias("total"),
            strength,
        ]
        self._choice = [
            coalesce(best, current).alias("pick"),
            current.alias("current"),
            strength,
        ]

    def settle(self, max_iterations: int) -> DataFrame | None:
        """Return `(id, community)` on convergence or after `max_iterations`, or None if no node ever moved."""
        singletons = self._adjacency.vertices.select(
            "id", col("weight").alias("strength"), col("id").alias("group")
        )
        nodes = singletons
        for _ in range(max_iterations):
            updated_nodes = self._move(nodes)
            if updated_nodes is None:
                break
            nodes = updated_nodes
        if nodes is singletons:
            return None
        return self._run.materialize(self._placed(nodes).drop("total"))

    def _placed(self, nodes: DataFrame) -> DataFrame:
        """Return `(id, community, total)` with the label and total strength of each node's community."""
        communities = self._run.joinable(nodes.groupBy("group").agg(*self._totals))
        return nodes.join(communities.hint("shuffle_hash"), "group").select(
            "id", "community", "total"
        )

    def _move(self, nodes: DataFrame) -> DataFrame | None:
        messages = self._adjacency.deliver(self._adjacency.send(self._placed(nodes)))
        candidates = messages.groupBy("to", "community").agg(*self._pulls)
        assignments = candidates.groupBy(col("to").alias("id")).agg(*self._choice)
        # Move targets are always community representatives, so only their moves can form chains.
        representative_moved = expr("id = current AND pick != current")
        assignments, metrics = run_with_metrics(
            self._run.materialize,
            assignments,
            moves=expr("count_if(pick != current)"),
            chained=count_if(representative_moved),
        )
        if not metrics["moves"]:
            return None
        if not metrics["chained"]:
            return assignments.select("id", "strength", col("pick").alias("group"))
        merge_edges = assignments.filter(representative_moved).selectExpr(
            "id AS src", "pick AS dst"
        )
        roots = find_component_roots(
            self._run, merge_edges, metrics["chained"]
        ).withColumnRenamed("id", "pick")
        return assignments.join(roots, "pick", "left").select(
            "id", "strength", coalesce("root", "pick").alias("group")
        )


def _contract_graph(arcs: DataFrame, membership: DataFrame) -> DataFrame:
    """Aggregate arcs by community. Self-arcs are summed too, which preserves isolated communities."""
    labelled_arcs = join_vertex_attributes(
        arcs.withColumnsRenamed({"id": "src", "to": "dst"}), membership
    )
    filtered_arcs = labelled_arcs.filter("own OR src_community != dst_community")
    grouped = filtered_arcs.groupBy(
        col("src_community").alias("id"), col("dst_community").alias("to"), "own"
    )
    return grouped.agg(F.sum("weight").alias("weight"))


def _compose_memberships(run: GraphRun, memberships: list[DataFrame]) -> DataFrame:
    """Join the memberships from the top level down, so that only the last join involves all vertices."""
    if not memberships:
        return vertices_of(run.edges).withColumn("path", array("id"))
    paths = memberships[-1].select("id", array("id", "community").alias("path"))
    for membership in reversed(memberships[:-1]):
        joined = membership.join(
            paths.withColumnRenamed("id", "community"), "community"
        )
        paths = joined.select("id", array_prepend("path", col("id")).alias("path"))
    return paths
