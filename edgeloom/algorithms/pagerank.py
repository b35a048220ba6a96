"""PageRank, run for a fixed number of iterations or until convergence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, when

from edgeloom.algorithms.iteration import Adjacency, GraphRun, build_arcs, iterate
from edgeloom.errors import ConfigError
from edgeloom.runtime.settings import at_least

RESET_PROBABILITY = 0.15


def pagerank(
    edges: DataFrame,
    iterations: int = 10,
    reset_probability: float = RESET_PROBABILITY,
    weighted: bool = False,
) -> DataFrame:
    """Return `(id, pagerank)` after exactly `iterations` steps from an initial rank of 1, normalized to a mean of 1.

    A vertex distributes its rank equally over its outgoing edges, or in proportion to their
    positive weights if `weighted`. The rank of dangling vertices (no outgoing edges) is not redistributed.
    """
    at_least("iterations", iterations, 1)
    if not 0 <= reset_probability <= 1:
        raise ConfigError(
            f"reset_probability must lie from 0 to 1, not {reset_probability}"
        )
    return _run_pagerank(edges, weighted, reset_probability, limit=iterations)


def converged_pagerank(
    edges: DataFrame,
    tolerance: float = 0.01,
    reset_probability: float = RESET_PROBABILITY,
    weighted: bool = False,
) -> DataFrame:
    """Return `(id, pagerank)` with each rank's relative error guaranteed to be at most `tolerance`.

    The exact rank is the sum of the reset mass over all walks, and the residual error is the same
    sum over the last iteration's deltas. Once no rank changes by more than a fraction e of the reset
    probability, the relative error is therefore at most e, or 2e / (1 - e) after normalization.
    """
    if tolerance <= 0 or not 0 < reset_probability <= 1:
        raise ConfigError(
            "tolerance must be positive, and reset_probability above 0 and at most 1"
        )
    max_delta = reset_probability * tolerance / (2 + tolerance)
    not_converged = F.abs(col("rank") - col("previous")) > max_delta
    return _run_pagerank(edges, weighted, reset_probability, unsettled=not_converged)


def _run_pagerank(
    edges: DataFrame,
    weighted: bool,
    reset_probability: float,
    limit: int | None = None,
    unsettled: Column | None = None,
) -> DataFrame:
    weight = col("weight").cast("double") if weighted else lit(1.0)
    with GraphRun(
        edges.select("src", "dst", weight.alias("weight")), 1, lightest=F.min("weight")
    ) as run:
        if run.measures["edges"] and run.measures["lightest"] <= 0:
            raise ConfigError("weighted PageRank needs positive weights")
        adjacency = Adjacency(run, build_arcs(run.edges, forward=col("weight")))
        ranks = power_iteration(adjacency, reset_probability, limit, unsettled)
        return run.result(ranks.select("id", scaled_rank(ranks)))


def power_iteration(
    adjacency: Adjacency,
    reset_probability: float,
    limit: int | None = None,
    unsettled: Column | None = None,
) -> DataFrame:
    """Return unnormalized ranks as `(id, rank, previous, outgoing)`, where `outgoing` is the weighted out-degree."""
    is_self_arc = col("own")
    rank = col("rank")
    receiver = col("to").alias("id")
    incoming_rank = F.sum(
        when(is_self_arc, 0.0).otherwise(rank * col("weight") / col("outgoing"))
    )
    agg_exprs = [
        (reset_probability + (1 - reset_probability) * incoming_rank).alias("rank"),
        F.max(when(is_self_arc, rank)).alias("previous"),
        F.max(when(is_self_arc, col("weight"))).alias("outgoing"),
    ]

    def step(ranks: DataFrame) -> DataFrame:
        return adjacency.send(ranks).groupBy(receiver).agg(*agg_exprs)

    initial_ranks = adjacency.vertices.select(
        "id", lit(1.0).alias("rank"), col("weight").alias("outgoing")
    )
    return iterate(initial_ranks, step, limit, unsettled)


def scaled_rank(ranks: DataFrame) -> Column:
    """Return a `pagerank` column that normalizes `rank` to sum to the number of vertices."""
    mean_rank = ranks.agg(avg("rank")).first()[0]
    return (col("rank") / (mean_rank or 1.0)).alias("pagerank")
