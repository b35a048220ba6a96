"""Exact and approximate k-hop neighbourhood sizes, ignoring edge direction, self-loops and duplicate edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    sequence,
    struct,
)

from edgeloom.algorithms.edges import undirected_pairs
from edgeloom.algorithms.hubs import (
    has_hubs,
    build_hub_label_classes,
    compute_class_routes,
    search_around_hubs,
)
from edgeloom.algorithms.iteration import Adjacency, GraphRun, iterate
from edgeloom.algorithms.search import (
    Layer,
    breadth_first_search,
    build_simple_adjacency,
    union_layers,
)
from edgeloom.runtime.settings import at_least

# Approximate size of one sketch in ordinary rows, used for partition sizing.
_SKETCH_ROWS = 50


def neighbourhood_counts(edges: DataFrame, hops: int) -> DataFrame:
    """Return exact counts as `(id, hops, vertices, edges)` for each vertex and each radius from 1 to `hops`.

    `vertices` counts the other vertices within the radius, and `edges` the edges with an endpoint strictly
    inside it. Elements reached through hubs are counted in aggregate rather than enumerated.
    """
    at_least("hops", hops, 1)
    with GraphRun(undirected_pairs(edges)) as run:
        adjacency = build_simple_adjacency(run)
        if has_hubs(adjacency):
            return run.result(_count_neighbourhoods_with_hubs(run, adjacency, hops))
        layers = breadth_first_search(run, adjacency, adjacency.vertices, hops)
        return run.result(
            _count_neighbourhoods(
                union_layers(layers).join(run.joinable(adjacency.vertices), "id"), hops
            )
        )


def _count_neighbourhoods(reached: DataFrame, hops: int) -> DataFrame:
    """Count vertices and edges per radius. Interior degrees count each edge twice, unless it enters the last layer."""
    radius_counts = [
        struct(
            lit(radius).alias("hops"),
            expr(f"count_if(hop BETWEEN 1 AND {radius}) AS vertices"),
            expr(
                f"sum(CASE WHEN hop < {radius} THEN weight WHEN hop = {radius} THEN entries END) DIV 2 AS edges"
            ),
        )
        for radius in range(1, hops + 1)
    ]
    counts = reached.groupBy(col("source").alias("id")).agg(
        array(*radius_counts).alias("radii")
    )
    return counts.select("id", inline("radii"))


def _count_neighbourhoods_with_hubs(
    run: GraphRun, adjacency: Adjacency, hops: int
) -> DataFrame:
    """Count elements reachable via hubs per hub label class, then add those only the non-hub searches reach."""
    hub_layers, non_hub_layers = search_around_hubs(run, adjacency, hops)
    num_rows = run.measures["edges"] + sum(
        layer.rows for layer in hub_layers + non_hub_layers
    )
    run.resize(num_rows)
    label_classes = build_hub_label_classes(
        run,
        _get_reached_elements(adjacency, hub_layers, hops).withColumn("paths", lit(1)),
        "src",
        "dst",
    )
    distances = run.materialize(
        compute_class_routes(run, label_classes, hops)
        .select("kind", "other", "length")
        .distinct()
    )

    sum_exprs = [F.sum(name).alias(name) for name in ("vertices", "edges")]
    indicator_cols = {
        "vertices": expr("bigint(src = dst)"),
        "edges": expr("bigint(src != dst)"),
    }
    elements = label_classes.selectExpr("src", "dst", "kind AS other")
    sources = label_classes.filter("src = dst").selectExpr("src AS source", "kind")
    class_counts = distances.join(
        run.joinable(
            elements.withColumns(indicator_cols).groupBy("other").agg(*sum_exprs)
        ),
        "other",
    )
    class_counts = class_counts.withColumn(
        "hops", explode(sequence("length", lit(hops)))
    )
    via_hub_counts = sources.join(
        run.materialize(class_counts.groupBy("kind", "hops").agg(*sum_exprs)), "kind"
    )

    run.resize(num_rows)
    reached = (
        _get_reached_elements(adjacency, non_hub_layers, hops)
        .join(sources, "source", "left")
        .join(elements, ["src", "dst"], "left")
    )
    reached = reached.join(distances, ["kind", "other"], "left").withColumn(
        "hops", explode(sequence("hop", lit(hops)))
    )
    non_hub_counts = reached.filter("length IS NULL OR hops < length").withColumns(
        indicator_cols
    )
    all_counts = via_hub_counts.unionByName(
        non_hub_counts, allowMissingColumns=True
    ).filter("hops > 0")
    totals = all_counts.groupBy(col("source").alias("id"), "hops").agg(*sum_exprs)
    return totals.withColumn("vertices", col("vertices") - 1)


def _get_reached_elements(
    adjacency: Adjacency, layers: list[Layer], hops: int
) -> DataFrame:
    """Return `(source, src, dst, hop)` for reached vertices (`src = dst`) and edges (nearer endpoint's hop + 1)."""
    edges = adjacency.send(union_layers(layers[:hops]), bulky=True).filter("NOT own")
    edges = edges.groupBy(
        "source", least("id", "to").alias("src"), greatest("id", "to").alias("dst")
    )
    vertices = union_layers(layers).selectExpr(
        "source", "id AS src", "id AS dst", "hop"
    )
    return vertices.unionByName(edges.agg((F.min("hop") + 1).alias("hop")))


def estimated_reach(edges: DataFrame, hops: int, precision: int = 11) -> DataFrame:
    """Return `(id, reach)` with the approximate number of vertices within `hops` edges, including the vertex itself.

    Neighbours merge HyperLogLog sketches of 2^precision registers, so the cost is linear in the
    edge count regardless of neighbourhood size (Boldi, Rosa and Vigna, 2011). The relative standard
    error is 1.04 / sqrt(2^precision), and small counts are nearly exact.
    """
    at_least("hops", hops, 1)
    with GraphRun(undirected_pairs(edges), _SKETCH_ROWS) as run:
        return run.result(
            estimate_reach_with_sketches(build_simple_adjacency(run), hops, precision)
        )


def estimate_reach_with_sketches(
    adjacency: Adjacency, hops: int, precision: int
) -> DataFrame:
    """Compute `estimated_reach` within an existing run."""

    def merge_sketches(sketches: DataFrame) -> DataFrame:
        grouped = adjacency.send(sketches, bulky=True).groupBy(col("to").alias("id"))
        return grouped.agg(hll_union_agg("sketch").alias("sketch"))

    one_hop_sketches = adjacency.arcs.groupBy("id").agg(
        hll_sketch_agg("to", precision).alias("sketch")
    )
    # Union each sketch with itself so the estimate uses only its registers, not their insertion
    # order. This makes the result independent of the partitioning.
    reach = hll_sketch_estimate(hll_union("sketch", "sketch"))
    return iterate(one_hop_sketches, merge_sketches, hops - 1).select(
        "id", reach.alias("reach")
    )
