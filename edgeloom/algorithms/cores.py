"""k-core decomposition. Degrees ignore direction; parallel edges count separately and self-loops count twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, least, lit, when

from edgeloom.algorithms.iteration import Adjacency, GraphRun, build_arcs, iterate
from edgeloom.runtime.settings import at_least


def k_core(edges: DataFrame, k: int, max_cuts: int | None = None) -> DataFrame:
    """Iteratively remove vertices with degree below `k` and return `(id, degree)` for those remaining.

    Without `max_cuts`, the result is the k-core. With it, `degree` is the value before the last peeling round.
    Only removed vertices send messages, so each edge is shuffled at most twice across all rounds.
    """
    at_least("k", k, 0)
    max_iterations = None if max_cuts is None else at_least("max_cuts", max_cuts, 1) - 1
    with GraphRun(edges.select("src", "dst")) as run:
        adjacency = Adjacency(run, build_arcs(run.edges, lit(1), lit(1)))
        is_self_message = col("own")
        degree = col("degree")
        receiver = col("to").alias("id")
        meets_min_degree = degree >= k
        should_send = is_self_message == meets_min_degree
        is_active = degree.isNotNull()
        remaining_degree = (
            F.max(when(is_self_message, degree))
            - F.sum(when(is_self_message, 0).otherwise(col("weight")))
        ).alias("degree")

        def peel_vertices(state: DataFrame) -> DataFrame:
            return (
                adjacency.send(state)
                .filter(should_send)
                .groupBy(receiver)
                .agg(remaining_degree)
                .filter(is_active)
            )

        initial_state = adjacency.vertices.withColumnRenamed("weight", "degree")
        return run.result(
            iterate(
                initial_state, peel_vertices, max_iterations, ~meets_min_degree
            ).filter(meets_min_degree)
        )


def core_numbers(edges: DataFrame) -> DataFrame:
    """Return `(id, core_number)`: the largest k for which each vertex belongs to the k-core.

    All values of k are computed at once. Each vertex starts with its degree as an upper bound and
    repeatedly lowers it to the largest h such that h of its edges lead to bounds of at least h (the
    h-index). This converges to the core number (Montresor, De Pellegrini and Miorandi, 2013).
    """
    with GraphRun(edges.select("src", "dst")) as run:
        adjacency = Adjacency(run, build_arcs(run.edges, lit(1), lit(1)))
        is_self_message = col("own")
        bound = col("core_number")
        receiver = col("to").alias("id")
        count_aggs = [
            F.sum(when(is_self_message, 0).otherwise(col("weight"))).alias("edges"),
            bool_or(is_self_message).alias("own"),
        ]
        # Each window partition has one row per distinct bound, which is at most about 2 sqrt(m) rows for m edges.
        cumulative_edges = F.sum("edges").over(
            Window.partitionBy("to").orderBy(bound.desc())
        )
        new_bound = F.max(least(bound, "support"))
        update_aggs = [
            new_bound.alias("core_number"),
            (new_bound < F.max(when(is_self_message, bound))).alias("changed"),
        ]

        def update_bounds(state: DataFrame) -> DataFrame:
            edge_counts = (
                adjacency.deliver(adjacency.send(state))
                .groupBy("to", bound)
                .agg(*count_aggs)
            )
            return (
                edge_counts.withColumn("support", cumulative_edges)
                .groupBy(receiver)
                .agg(*update_aggs)
            )

        initial_state = adjacency.vertices.withColumnRenamed("weight", "core_number")
        return run.result(
            iterate(initial_state, update_bounds, unsettled=col("changed")).drop(
                "changed"
            )
        )
