"""Summary statistics for a graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, expr, greatest, least

from edgeloom.algorithms.components import connected_components
from edgeloom.operators.unions import union_all
from edgeloom.runtime.lineage import materialize


def graph_profile(edges: DataFrame) -> DataFrame:
    """Return a single row of summary statistics, all 0 for a graph without edges.

    The columns are `vertices`, `edges`, `loops`, `linked_pairs` (adjacent pairs of distinct vertices),
    `mutual_pairs` (reciprocal pairs), `max_degree`, `components` and `largest_component` (its vertex count).
    """
    pairs = edges.groupBy(
        least("src", "dst").alias("low"), greatest("src", "dst").alias("high")
    )
    pairs = materialize(
        pairs.agg(count("*").alias("parallel"), expr("min(src) != max(src) AS mutual"))
    )
    endpoints = pairs.select(explode(array("low", "high")).alias("id"), "parallel")
    degrees = (
        endpoints.groupBy("id").agg(F.sum("parallel").alias("degree")).select("degree")
    )
    components = connected_components(
        pairs.selectExpr("low AS src", "high AS dst")
    ).filter("id = component")
    combined = union_all([pairs, degrees, components.select("size")], fill_missing=True)
    return combined.selectExpr(
        "coalesce(sum(size), 0) AS vertices",
        "coalesce(sum(parallel), 0) AS edges",
        "coalesce(sum(if(low = high, parallel, 0)), 0) AS loops",
        "count_if(low != high) AS linked_pairs",
        "count_if(mutual) AS mutual_pairs",
        "coalesce(max(degree), 0) AS max_degree",
        "count(size) AS components",
        "coalesce(max(size), 0) AS largest_component",
    )
