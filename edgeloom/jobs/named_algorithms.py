"""Registry of the algorithms a job can select by name, with their parameters and output columns.

Louvain and betweenness use edge weights if the source provides them. The other algorithms ignore them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from edgeloom import algorithms
from edgeloom.algorithms.pagerank import RESET_PROBABILITY
from edgeloom.algorithms.paths import format_distances
from edgeloom.errors import ConfigError
from edgeloom.runtime.settings import at_least

RESULT_ID = "_id"


def _pagerank(
    edges: DataFrame,
    max_iterations: int = 10,
    reset_probability: float = RESET_PROBABILITY,
) -> DataFrame:
    return algorithms.pagerank(edges, max_iterations, reset_probability).toDF(
        RESULT_ID, "pagerank"
    )


def _louvain(
    edges: DataFrame,
    max_levels: int = 20,
    max_iterations: int = 10,
    min_gain: float = 0.5,
) -> DataFrame:
    communities = algorithms.louvain(
        edges, max_levels, max_iterations, min_gain, weighted="weight" in edges.columns
    )
    return communities.toDF(RESULT_ID, "louvain")


def _components(edges: DataFrame, max_iterations: int | None = None) -> DataFrame:
    if max_iterations is None:
        return algorithms.connected_components(edges).drop("size").toDF(RESULT_ID, "cc")
    return algorithms.bounded_components(edges, max_iterations).toDF(RESULT_ID, "cc")


def _strong_components(
    edges: DataFrame, max_iterations: int | None = None
) -> DataFrame:
    if max_iterations is None:
        return algorithms.strong_components(edges).toDF(RESULT_ID, "scc")
    return algorithms.bounded_strong_components(edges, max_iterations).toDF(
        RESULT_ID, "scc"
    )


def _label_propagation(edges: DataFrame, max_iterations: int = 20) -> DataFrame:
    return algorithms.label_propagation(edges, max_iterations).toDF(RESULT_ID, "lpa")


def _shortest_paths(edges: DataFrame, landmarks: str | Sequence[int]) -> DataFrame:
    """Compute shortest paths for `landmarks`, a list or comma-separated string of vertex ids."""
    raw_ids = (
        landmarks
        if isinstance(landmarks, (list, tuple))
        else filter(str.strip, str(landmarks).split(","))
    )
    try:
        landmark_ids = [int(landmark) for landmark in raw_ids]
    except ValueError:
        raise ConfigError(
            f"landmarks must be integer vertex ids, not {landmarks!r}"
        ) from None
    distance_maps = algorithms.landmark_maps(edges, landmark_ids)
    return distance_maps.select("id", format_distances(distance_maps.distances)).toDF(
        RESULT_ID, "shortestpath"
    )


def _degrees(edges: DataFrame) -> DataFrame:
    return algorithms.degrees(edges).withColumnRenamed("id", RESULT_ID)


def _k_core(
    edges: DataFrame, degree: int, max_iterations: int | None = None
) -> DataFrame:
    """Compute the k-core. The first iteration counts degrees, leaving `max_iterations - 1` pruning rounds."""
    pruning_rounds = (
        None
        if max_iterations is None
        else at_least("max_iterations", max_iterations, 2) - 1
    )
    return algorithms.k_core(edges, degree, pruning_rounds).toDF(RESULT_ID, "kcore")


def _betweenness(edges: DataFrame, max_hops: int = 5) -> DataFrame:
    algorithm = (
        algorithms.betweenness_by_length
        if "weight" in edges.columns
        else algorithms.betweenness
    )
    return algorithm(edges, max_hops).toDF(RESULT_ID, "betweenness")


def _vertex_triangles(edges: DataFrame) -> DataFrame:
    return (
        algorithms.vertex_triangles(edges)
        .drop("neighbours")
        .toDF(RESULT_ID, "trianglecount")
    )


def _total_triangles(edges: DataFrame) -> DataFrame:
    return algorithms.total_triangles(edges).toDF("count")


# Maps the algorithm names used in job configs to their implementations.
ALGORITHMS = {
    "pagerank": _pagerank,
    "louvain": _louvain,
    "connectedcomponent": _components,
    "labelpropagation": _label_propagation,
    "shortestpaths": _shortest_paths,
    "degreestatic": _degrees,
    "kcore": _k_core,
    "stronglyconnectedcomponent": _strong_components,
    "betweenness": _betweenness,
    "trianglecount": _vertex_triangles,
    "graphtrianglecount": _total_triangles,
}
WHOLE_GRAPH_ALGORITHMS = {"graphtrianglecount"}
