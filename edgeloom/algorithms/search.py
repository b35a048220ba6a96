"""Multi-source breadth-first search on the undirected graph without self-loops or duplicate edges."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from edgeloom.algorithms.iteration import Adjacency, GraphRun, build_arcs
from edgeloom.operators.unions import union_all
from edgeloom.runtime.lineage import run_with_metrics


class Layer(NamedTuple):
    """One BFS layer: the vertices at a given distance from each source.

    `reached` has columns `(source, id, paths, entries)`, where `paths` counts the shortest paths
    from the source to the vertex and `entries` counts its edges to the previous layer. `steps`,
    if retained, lists those edges as `(source, id, before, before_paths)`.
    """

    reached: DataFrame
    steps: DataFrame | None
    rows: int


def build_simple_adjacency(run: GraphRun) -> Adjacency:
    """Build the adjacency for a run over `undirected_pairs`, with each vertex weighted by its degree."""
    arc_weight = (col("src") != col("dst")).cast("int")
    return Adjacency(
        run, build_arcs(run.edges, arc_weight, arc_weight).filter("own OR id != to")
    )


def breadth_first_search(
    run: GraphRun,
    adjacency: Adjacency,
    sources: DataFrame,
    hops: int,
    keep_steps: bool = False,
    arc_filter: Column | bool = True,
    origin: str = "id",
) -> list[Layer]:
    """Return the non-empty BFS layers around `sources`, from distance 0 to `hops`.

    Rows are keyed by source and vertex, so every neighbourhood is distributed across all tasks.
    A step can only revisit the last two layers, so older ones are not read again. The search
    follows only arcs that satisfy `arc_filter`, a predicate on the arc and the `source`. Sources
    with the same value in the `origin` column form a single search that starts from all of them.
    """
    initial = sources.selectExpr(
        f"{origin} AS source", "id", "1D AS paths", "0L AS entries"
    )
    initial, metrics = run_with_metrics(run.materialize, initial, rows=count("*"))
    layers = [Layer(initial, None, metrics["rows"])]
    # Vertices are reached in proportion to their degree, so fan-out is the degree-weighted mean degree.
    # A filtered search excludes the highest-degree vertices, so its fan-out is close to the plain mean.
    fan_out_expr = (
        "sum(pow(count, 2)) / sum(count)" if arc_filter is True else "avg(count)"
    )
    fan_out = (
        adjacency.arcs.groupBy("id").count().selectExpr(fan_out_expr).first()[0] or 1
    )
    arc_count = 2 * run.measures["edges"]
    is_traversable = ~col("own") & arc_filter
    while len(layers) <= hops and layers[-1].rows:
        expected_steps = (
            arc_count
            if len(layers) == 1
            else min(layers[-1].rows * fan_out, layers[0].rows * arc_count)
        )
        run.resize(expected_steps + sum(layer.rows for layer in layers[-2:]))
        messages = adjacency.send(layers[-1].reached, bulky=True).filter(is_traversable)
        visited = union_all(
            layer.reached.select("source", "id") for layer in layers[-2:]
        )
        steps = messages.selectExpr(
            "source", "to AS id", "id AS before", "paths AS before_paths"
        )
        steps = steps.join(visited.hint("shuffle_hash"), ["source", "id"], "left_anti")
        steps = run.materialize(steps) if keep_steps else steps
        reached = steps.groupBy("source", "id").agg(
            F.sum("before_paths").alias("paths"), count("*").alias("entries")
        )
        reached, metrics = run_with_metrics(run.materialize, reached, rows=count("*"))
        if not metrics["rows"]:
            break
        layers.append(Layer(reached, steps if keep_steps else None, metrics["rows"]))
    return layers


def union_layers(layers: Sequence[Layer]) -> DataFrame:
    """Union the reached vertices of all layers, adding their distance as `hop`."""
    return union_all(
        layer.reached.withColumn("hop", lit(hop)) for hop, layer in enumerate(layers)
    )
