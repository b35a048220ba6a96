"""Connected components, ignoring edge direction."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    size,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from edgeloom.algorithms.edges import undirected_pairs
from edgeloom.algorithms.iteration import (
    Adjacency,
    GraphRun,
    build_arcs,
    propagate_minimum,
)
from edgeloom.kernels.stars import contract_to_stars
from edgeloom.runtime.lineage import run_with_metrics
from edgeloom.runtime.settings import at_least

# Approximate number of edges a task holds in memory at a time.
_SLICE_ROWS = 2_000_000


def bounded_components(edges: DataFrame, max_iterations: int) -> DataFrame:
    """Return `(id, component)`, labelling each vertex with the smallest id within `max_iterations` hops.

    A component that extends further keeps multiple labels; `connected_components` has no such limit.
    """
    at_least("max_iterations", max_iterations, 1)
    with GraphRun(edges.select("src", "dst")) as run:
        adjacency = Adjacency(run, build_arcs(run.edges, lit(1), lit(1)))
        labels = propagate_minimum(
            adjacency,
            adjacency.vertices.select("id", col("id").alias("value")),
            max_iterations,
        )
        return run.result(labels.withColumnRenamed("value", "component"))


def connected_components(
    edges: DataFrame, vertices: DataFrame | None = None
) -> DataFrame:
    """Return `(id, component, size)`: each vertex with its component's smallest id and vertex count.

    Ids may be numbers or strings. Pass `vertices` (column `id`) to include isolated vertices.
    The number of passes is logarithmic in the graph's size and does not grow with its diameter.
    """
    pairs = edges.select("src", "dst")
    if vertices is not None:
        pairs = pairs.unionByName(
            vertices.select(col("id").alias("src"), col("id").alias("dst"))
        )
    with GraphRun(undirected_pairs(pairs), 1) as run:
        members = run.result(find_component_roots(run, run.edges))
        sizes = members.groupBy("root").agg(
            F.min("id").alias("component"), count("*").alias("size")
        )
        return members.join(run.result(sizes), "root").drop("root")


def find_component_roots(
    run: GraphRun, edges: DataFrame, edge_count: int | None = None
) -> DataFrame:
    """Return `(id, root)` for each edge endpoint, where `root` is a representative vertex of its component.

    Uses randomised contraction. Each pass assigns a random priority to every vertex and partitions the
    edges by their higher-priority endpoint. Each task merges the vertices its edges connect. A vertex
    assigned to multiple roots adds edges between those roots, and only these edges enter the next
    pass. The edge count never grows, and each pass is expected to remove a constant fraction of vertices.
    Pass `edge_count` to size the first pass when `edges` is not `run.edges`.
    """
    id_type = edges.schema["src"].dataType
    star_schema = StructType([StructField("id", id_type), StructField("root", id_type)])
    contract = partial(contract_to_stars, slice_rows=_SLICE_ROWS)
    roots_by_pass = []
    edge_count = edge_count or run.measures["edges"]
    while True:
        ranked = edges.withColumns(
            {
                f"{endpoint}_priority": xxhash64(lit(len(roots_by_pass)), endpoint)
                for endpoint in ("src", "dst")
            }
        )
        keyed_edges = ranked.withColumn(
            "anchor", greatest("src_priority", "dst_priority")
        )
        roots = run.gather(keyed_edges, edge_count, "anchor", "src", "dst").mapInArrow(
            contract, star_schema
        )
        if run.partitions_for(edge_count) == 1:
            # A single slice cannot assign two roots to a vertex, so there are no conflicts to resolve.
            break
        # A vertex has at most one root per slice, so the collected set stays small even for a hub.
        root_sets = roots.groupBy("id").agg(
            sort_array(collect_set("root")).alias("roots")
        )
        root_sets, metrics = run_with_metrics(
            run.materialize, root_sets, links=F.sum(size("roots") - 1)
        )
        first_root = col("roots")[0]
        roots = root_sets.select("id", first_root.alias("root"))
        edge_count = metrics["links"]
        if not edge_count:
            break
        roots_by_pass.append(roots)
        edges = (
            root_sets.select(first_root.alias("src"), explode("roots").alias("dst"))
            .filter("src != dst")
            .distinct()
        )

    for earlier_roots in reversed(roots_by_pass):
        later_roots = roots.select(
            col("id").alias("root"), col("root").alias("later_root")
        )
        roots = earlier_roots.join(later_roots, "root", "left").select(
            "id", coalesce("later_root", "root").alias("root")
        )
    return roots
