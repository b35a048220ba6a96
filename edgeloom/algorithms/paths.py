"""Directed shortest paths from every vertex to a small set of landmarks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count_if,
    lit,
    map_entries,
    map_from_entries,
    sort_array,
    struct,
    transform,
    when,
)

from edgeloom.algorithms.iteration import (
    Adjacency,
    GraphRun,
    build_arcs,
    propagate_minimum,
)
from edgeloom.errors import ConfigError
from edgeloom.functions.text import wrap_text


def landmark_distances(
    edges: DataFrame, landmarks: Sequence[int], weighted: bool = False
) -> DataFrame:
    """Return `(id, landmark, distance)` for each vertex and each landmark reachable from it.

    The distance is the minimum hop count, or the minimum total weight if `weighted`. Landmarks
    that are not in the graph produce no rows.
    """
    with _run(edges, landmarks, weighted) as run:
        return run.result(_search_from_landmarks(run, landmarks)[1])


def landmark_maps(
    edges: DataFrame, landmarks: Sequence[int], weighted: bool = False
) -> DataFrame:
    """Return `(id, distances)` for every vertex, where `distances` is a possibly empty map sorted by landmark."""
    with _run(edges, landmarks, weighted) as run:
        vertices, distances = _search_from_landmarks(run, landmarks)
        entry = when(col("landmark").isNotNull(), struct("landmark", "distance"))
        distance_map = map_from_entries(sort_array(collect_list(entry))).alias(
            "distances"
        )
        return run.result(
            distances.unionByName(vertices, allowMissingColumns=True)
            .groupBy("id")
            .agg(distance_map)
        )


def format_distances(distances: Column) -> Column:
    """Format a distance map as a string, such as `Map(7 -> 0, 12 -> 3)`."""
    entries = transform(
        map_entries(distances),
        lambda entry: concat_ws(" -> ", entry["key"], entry["value"]),
    )
    return wrap_text("Map(", array_join(entries, ", "), ")")


def _run(edges: DataFrame, landmarks: Sequence[int], weighted: bool) -> GraphRun:
    weighted_edges = edges.select(
        "src", "dst", (col("weight") if weighted else lit(1)).alias("weight")
    )
    return GraphRun(
        weighted_edges, max(len(landmarks), 1), negative=count_if(col("weight") < 0)
    )


def _search_from_landmarks(
    run: GraphRun, landmarks: Sequence[int]
) -> tuple[DataFrame, DataFrame]:
    """Search the reversed graph from all landmarks at once, and return the vertices and distances."""
    if run.measures["negative"]:
        raise ConfigError("shortest paths need weights of zero or more")
    adjacency = Adjacency(
        run, build_arcs(run.edges, backward=col("weight"), combine=F.min)
    )
    vertices = adjacency.vertices.select("id")
    zero = lit(0).cast(run.edges.schema["weight"].dataType)
    seeds = vertices.filter(col("id").isin(list(landmarks))).withColumns(
        {"landmark": col("id"), "value": zero}
    )
    distances = propagate_minimum(adjacency, seeds, add_weight=True, per=("landmark",))
    return vertices, distances.withColumnRenamed("value", "distance")
