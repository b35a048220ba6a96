"""PageRank on the item co-occurrence graph, where items are neighbours if they share a basket.

A basket of n items implies n(n-1)/2 edges, so large baskets are never expanded. Items in exactly
the same large baskets form an equivalence class (`kind`). Two items share a large basket if and only
if their classes do, so summing over those neighbours needs only one total per class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    md5,
    sort_array,
    to_json,
    unhex,
    when,
    xxhash64,
)

from edgeloom.algorithms.edges import join_vertex_attributes
from edgeloom.algorithms.iteration import GraphRun, iterate
from edgeloom.algorithms.pagerank import RESET_PROBABILITY, scaled_rank
from edgeloom.algorithms.pairing import build_pairs_within_groups
from edgeloom.algorithms.tiles import TiledAdjacency
from edgeloom.runtime.lineage import run_with_metrics
from edgeloom.runtime.settings import at_least


def basket_pagerank(
    basket_items: DataFrame,
    iterations: int = 10,
    reset_probability: float = RESET_PROBABILITY,
    block_items: int = 256,
) -> DataFrame:
    """Compute `(id, neighbours, pagerank)` from `(basket, id)` rows, excluding items with no neighbours.

    Each pair of neighbours counts as one edge in each direction, regardless of how many baskets they
    share. Every basket with more than `block_items` items is treated as large, however many there are.
    """
    at_least("iterations", iterations, 1)
    at_least("block_items", block_items, 2)
    item_count = approx_count_distinct(xxhash64("id"))
    with GraphRun(
        basket_items.select("basket", "id").dropna().distinct(), 1, items=item_count
    ) as run:
        is_large = col("count") > block_items
        arc_count = F.sum(when(~is_large, expr("count * (count - 1)")))
        sizes = run.edges.groupBy("basket").count()
        sizes, metrics = run_with_metrics(
            run.materialize, sizes, large=count_if(is_large), arcs=arc_count
        )
        row_count = (metrics["arcs"] or 0) + run.measures["edges"]
        if metrics["large"]:
            ranks = _compute_ranks_from_classes(
                run, sizes.filter(is_large), row_count, iterations, reset_probability
            )
        else:
            run.resize(row_count)
            ranks = _compute_ranks_from_pairs(
                _build_symmetric_tiles(
                    run, _build_item_pairs(run, run.edges), row_count
                ),
                iterations,
                reset_probability,
            )
        return run.result(
            ranks.select(
                "id",
                col("outgoing").cast("bigint").alias("neighbours"),
                scaled_rank(ranks),
            )
        )


def _build_item_pairs(run: GraphRun, small_baskets: DataFrame) -> DataFrame:
    """Return distinct neighbour pairs with `src < dst`, sorted for better compression and lookup locality."""
    # Map-side aggregation would combine few rows, so shuffle the raw rows into partitions sized for the pairs.
    baskets = small_baskets.repartition(run.partitions, "basket").groupBy("basket")
    baskets = baskets.agg(collect_list("id").alias("items"))
    pairs = baskets.withColumn("src", explode("items")).select(
        "src", explode("items").alias("dst")
    )
    pairs = pairs.filter("src < dst").repartitionByRange(run.partitions, "src", "dst")
    return pairs.distinct().sortWithinPartitions("src")


def _build_symmetric_tiles(
    run: GraphRun, pairs: DataFrame, row_count: int
) -> TiledAdjacency:
    arcs = pairs.selectExpr(
        "inline(array(struct(src AS id, dst AS to), struct(dst AS id, src AS to)))"
    )
    return TiledAdjacency(run, arcs, row_count, run.measures["items"])


def _compute_ranks_from_pairs(
    tiles: TiledAdjacency, iterations: int, reset_probability: float
) -> DataFrame:
    """Compute `(id, rank, outgoing)`. The graph is symmetric, so out-degree equals the incoming message count."""
    out_degree = count("*").alias("outgoing")

    def update_ranks(ranks: DataFrame) -> DataFrame:
        messages = tiles.send(
            ranks.selectExpr("id", "rank / outgoing AS value")
        ).groupBy(col("to").alias("id"))
        return messages.agg(
            (reset_probability + (1 - reset_probability) * F.sum("value")).alias(
                "rank"
            ),
            out_degree,
        )

    return iterate(
        tiles.arcs.groupBy("id").agg(lit(1.0).alias("rank"), out_degree),
        update_ranks,
        iterations,
    )


def _build_item_classes(
    run: GraphRun, large_baskets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each item's class as `(id, kind)`, and the class pairs `(src_kind, dst_kind)` that share a basket."""
    basket_signature = to_json(sort_array(collect_list("basket")))
    classes = run.materialize(
        large_baskets.groupBy("id").agg(unhex(md5(basket_signature)).alias("kind"))
    )
    members = (
        large_baskets.join(classes, "id")
        .selectExpr("basket AS group", "kind AS member")
        .distinct()
    )
    overlaps = build_pairs_within_groups(run, run.materialize(members)).selectExpr(
        "one AS src_kind", "other AS dst_kind"
    )
    return classes, run.materialize(overlaps.distinct())


def _compute_ranks_from_classes(
    run: GraphRun,
    large_baskets: DataFrame,
    row_count: int,
    iterations: int,
    reset_probability: float,
) -> DataFrame:
    """Compute `(id, rank, outgoing)` over the implicit large-basket pairs and the remaining small-basket pairs."""
    classes, overlaps = _build_item_classes(
        run, run.edges.join(large_baskets, "basket", "left_semi")
    )
    run.resize(row_count + overlaps.count())
    pairs = join_vertex_attributes(
        _build_item_pairs(run, run.edges.join(large_baskets, "basket", "left_anti")),
        classes,
        "left",
    )
    tiles = _build_symmetric_tiles(
        run, pairs.join(overlaps, overlaps.columns, "left_anti"), row_count
    )

    def sum_neighbour_values(values: DataFrame) -> DataFrame:
        explicit_messages = tiles.send(values).selectExpr("to AS id", "value")
        values_with_class = values.join(classes, "id")
        src_totals = run.joinable(
            values_with_class.groupBy(col("kind").alias("src_kind")).agg(
                F.sum("value").alias("total")
            )
        )
        by_dst_class = overlaps.join(src_totals, "src_kind").groupBy(
            col("dst_kind").alias("kind")
        )
        dst_totals = run.joinable(by_dst_class.agg(F.sum("total").alias("total")))
        implicit_messages = values_with_class.join(dst_totals, "kind").selectExpr(
            "id", "total - value AS value"
        )
        return (
            explicit_messages.unionByName(implicit_messages)
            .groupBy("id")
            .agg(F.sum("value").alias("received"))
        )

    items = tiles.arcs.select("id").unionByName(classes.select("id")).distinct()
    degrees = run.materialize(
        sum_neighbour_values(items.withColumn("value", lit(1.0))).toDF("id", "outgoing")
    )
    ranks = degrees.withColumn("rank", lit(1.0))
    for _ in range(iterations):
        contributions = sum_neighbour_values(
            ranks.selectExpr("id", "rank / outgoing AS value")
        ).join(degrees, "id")
        ranks = run.materialize(
            contributions.withColumn(
                "rank", reset_probability + (1 - reset_probability) * col("received")
            )
        )
    return ranks
