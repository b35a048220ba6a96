"""Vertex degrees."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, desc, posexplode


def degrees(edges: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return `(id, degree, in_degree, out_degree)`. Parallel edges count separately and self-loops count twice.

    `extra_aggs` adds aggregates over each vertex's incident edges. This is a single aggregation with
    map-side combining, so it also works on streams, and a hub shuffles only one row per task.
    """
    endpoints = edges.select(
        "*", posexplode(array("src", "dst")).alias("incoming", "id")
    )
    return endpoints.groupBy("id").agg(
        F.count("*").alias("degree"),
        count_if(col("incoming") == 1).alias("in_degree"),
        count_if(col("incoming") == 0).alias("out_degree"),
        *extra_aggs,
    )


def get_top_in_degree_ids(edges: DataFrame, count: int) -> list:
    """Return the ids of the `count` vertices with the highest in-degree, breaking ties by smallest id."""
    ranked = edges.groupBy("dst").count().orderBy(desc("count"), "dst")
    return [row["dst"] for row in ranked.limit(count).collect()]
