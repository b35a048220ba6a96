"""Modularity and related community quality metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, expr

from edgeloom.algorithms.edges import join_vertex_attributes
from edgeloom.runtime.lineage import materialize, run_with_metrics


def community_measures(edges: DataFrame, membership: DataFrame) -> DataFrame:
    """Return `(community, members, inner_edges, cut_edges, modularity)` for an `(id, community)` table.

    Every edge counts once and weights are ignored. The `modularity` column sums to the graph's modularity.
    """
    endpoints = join_vertex_attributes(edges.select("src", "dst"), membership).select(
        explode(array("src_community", "dst_community")).alias("community"),
        (col("src_community") == col("dst_community")).alias("inside"),
    )
    counts = (
        endpoints.unionByName(membership, allowMissingColumns=True)
        .groupBy("community")
        .agg(
            count("id").alias("members"),
            expr("count_if(inside) DIV 2").alias("inner_edges"),
            count_if(~col("inside")).alias("cut_edges"),
        )
    )
    degree_sum = 2 * col("inner_edges") + col("cut_edges")
    counts, metrics = run_with_metrics(materialize, counts, ends=F.sum(degree_sum))
    total_degree = metrics["ends"] or 1
    return counts.withColumn(
        "modularity",
        2 * col("inner_edges") / total_degree - (degree_sum / total_degree) ** 2,
    )
