"""Helpers for edge lists, the input format of every algorithm."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, explode, greatest, least, lit

from edgeloom.functions.columns import field
from edgeloom.runtime.session import enable_skew_join_optimization
from edgeloom.runtime.settings import require_columns

DEFAULT_WEIGHT = 1.0


def edge_list(
    table: DataFrame, src: str = "src", dst: str = "dst", weight: str | None = None
) -> DataFrame:
    """Build an edge list by selecting the named columns as `src`, `dst` and `weight`.

    Rows with a null endpoint are dropped. A null or unspecified weight defaults to 1.
    """
    require_columns("the edge table", table, [src, dst, *([weight] if weight else [])])
    weight_cols = [field(weight).cast("double")] if weight else []
    weight_expr = coalesce(*weight_cols, lit(DEFAULT_WEIGHT))
    edges = table.select(
        field(src).alias("src"), field(dst).alias("dst"), weight_expr.alias("weight")
    )
    return edges.filter("src IS NOT NULL AND dst IS NOT NULL")


def vertices_of(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as `id`."""
    return edges.select(explode(array("src", "dst")).alias("id")).distinct()


def undirected_pairs(edges: DataFrame) -> DataFrame:
    """Deduplicate edges into undirected pairs with `src <= dst`. Self-loops are kept so that no vertex is lost."""
    return edges.select(
        least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    ).distinct()


def join_vertex_attributes(
    edges: DataFrame, vertices: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each column `x` of `vertices`, except the join key `id`, onto the edges as `src_x` and `dst_x`.

    Pass a table or a checkpoint rather than an unmaterialized aggregation by `id`: adaptive query
    execution splits a hub's skewed partition only when both sides are shuffled for the join.
    """
    enable_skew_join_optimization(edges.sparkSession)
    attribute_cols = [name for name in vertices.columns if name != "id"]
    for endpoint in ("src", "dst"):
        renamed = vertices.withColumnsRenamed(
            {"id": endpoint} | {name: f"{endpoint}_{name}" for name in attribute_cols}
        )
        edges = edges.join(renamed, endpoint, how)
    return edges
