"""Community detection using synchronous label propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from edgeloom.algorithms.iteration import Adjacency, GraphRun, build_arcs, iterate
from edgeloom.runtime.settings import at_least


def label_propagation(edges: DataFrame, iterations: int) -> DataFrame:
    """Return `(id, community)` after exactly `iterations` synchronous label updates.

    Each vertex starts with its id as its label. Every edge gives each endpoint one vote for the
    other's label, so parallel edges count separately and a self-loop counts twice. The most frequent
    label wins, with ties broken by smallest label. Labels may oscillate, so there is no early stopping.
    """
    at_least("iterations", iterations, 1)
    with GraphRun(edges.select("src", "dst")) as run:
        adjacency = Adjacency(run, build_arcs(run.edges, lit(1), lit(1)))
        is_neighbour_arc = ~col("own")
        receiver = col("to").alias("id")
        votes = F.sum("weight").alias("votes")
        top_label = F.min(struct(-col("votes"), "community"))["community"].alias(
            "community"
        )

        def step(labels: DataFrame) -> DataFrame:
            messages = adjacency.deliver(
                adjacency.send(labels).filter(is_neighbour_arc)
            )
            return (
                messages.groupBy("to", "community")
                .agg(votes)
                .groupBy(receiver)
                .agg(top_label)
            )

        initial_labels = adjacency.vertices.select("id", col("id").alias("community"))
        return run.result(iterate(initial_labels, step, iterations))
