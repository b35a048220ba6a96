"""Count paths through hubs in aggregate, without enumerating pairs of their neighbours.

Hubs are ordered by id, and each runs a breadth-first search (BFS) that skips earlier hubs. Any path
through hubs is the concatenation of two paths found by the search from its lowest-id hub. The hubs'
contribution to a vertex pair therefore depends only on the pair's hub labels: the distance and
path count from each reachable hub (based on Akiba, Iwata and Yoshida, 2013). Vertices with equal
labels form an equivalence class (`kind`), and only classes that share a hub are paired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, rank, sort_array, struct

from edgeloom.algorithms.iteration import Adjacency, GraphRun
from edgeloom.algorithms.pairing import build_pairs_within_groups
from edgeloom.algorithms.search import Layer, breadth_first_search, union_layers

# A vertex with more neighbours than this is a hub, regardless of graph size.
HUB_DEGREE = 256


def has_hubs(adjacency: Adjacency) -> bool:
    """Return whether an adjacency from `build_simple_adjacency` contains a hub."""
    return (adjacency.vertices.agg(F.max("weight")).first()[0] or 0) > HUB_DEGREE


def search_around_hubs(
    run: GraphRun,
    adjacency: Adjacency,
    hops: int,
    keep_steps: bool = False,
    near_only: bool = False,
) -> tuple[list[Layer], list[Layer]]:
    """Return the BFS layers from hubs and from non-hub vertices. Searches from non-hubs never visit a hub.

    With `near_only`, skip source vertices that have no hub within `hops`.
    """
    is_hub = col("weight") > HUB_DEGREE
    hubs = run.materialize(adjacency.vertices.filter(is_hub))
    non_hubs = adjacency.vertices.filter(~is_hub)
    flagged_adjacency = Adjacency(
        run,
        adjacency.arcs.join(
            hubs.selectExpr("id AS to", "true AS to_hub"), "to", "left"
        ),
    )
    is_non_hub_target = col("to_hub").isNull()
    hub_layers = breadth_first_search(
        run,
        flagged_adjacency,
        hubs,
        hops,
        keep_steps,
        is_non_hub_target | (col("to") > col("source")),
    )
    if near_only:
        non_hubs = non_hubs.join(union_layers(hub_layers), "id", "left_semi")
    return hub_layers, breadth_first_search(
        run, flagged_adjacency, non_hubs, hops, keep_steps, is_non_hub_target
    )


def build_hub_label_classes(run: GraphRun, labels: DataFrame, *key: str) -> DataFrame:
    """Build `(*key, kind, label, scale)` from `(*key, source, hop, paths)` rows whose sources are hubs.

    Path counts in a label are normalised by their maximum, `scale`, since path fractions depend only on ratios.
    """
    entries = sort_array(collect_list(struct("source", "hop", "paths"))).alias(
        "entries"
    )
    aggregated = labels.groupBy(*key).agg(entries, F.max("paths").alias("scale"))
    label_sql = "transform(entries, e -> struct(e.source AS hub, e.hop AS hop, e.paths / scale AS ratio)) AS label"
    return run.materialize(
        aggregated.selectExpr(
            *key, label_sql, "unhex(md5(to_json(label))) AS kind", "scale"
        )
    )


def compute_class_routes(run: GraphRun, classes: DataFrame, hops: int) -> DataFrame:
    """Return `(kind, other, hub, length, routes, all_routes)` for shortest paths via hubs, up to `hops` long.

    `routes` counts paths via this hub and `all_routes` via any hub, both divided by the two endpoints' scales.
    """
    entries = classes.select("kind", inline("label")).distinct()
    members = run.materialize(
        entries.selectExpr("hub AS group", "struct(kind, hop, ratio) AS member")
    )
    candidate_routes = build_pairs_within_groups(run, members).selectExpr(
        "one.kind AS kind",
        "other.kind AS other",
        "group AS hub",
        "one.hop + other.hop AS length",
        "one.ratio * other.ratio AS routes",
    )
    length_window = Window.partitionBy("kind", "other").orderBy("length")
    ranked = candidate_routes.filter(col("length") <= hops).withColumns(
        {
            "place": rank().over(length_window),
            "all_routes": F.sum("routes").over(length_window),
        }
    )
    return run.materialize(ranked.filter("place = 1").drop("place"))
