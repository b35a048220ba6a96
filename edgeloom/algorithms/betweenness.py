"""Betweenness centrality over hop-limited shortest paths, using Brandes' algorithm.

The graph is treated as undirected, with no self-loops or parallel edges. Each unordered vertex pair
contributes to an intermediate vertex the fraction of its shortest paths that pass through it.
Nearby sources share one copy of their local subgraph within a task. Sources whose neighbourhood
is too large for a task fall back to a join-based breadth-first search (BFS), one layer at a time.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sqrt,
    try_divide,
    xxhash64,
)

from edgeloom.algorithms.edges import undirected_pairs
from edgeloom.algorithms.hubs import (
    has_hubs,
    build_hub_label_classes,
    compute_class_routes,
    search_around_hubs,
)
from edgeloom.algorithms.iteration import Adjacency, GraphRun
from edgeloom.algorithms.neighbourhoods import estimate_reach_with_sketches
from edgeloom.algorithms.regions import EDGES_PER_TASK, RegionSearch
from edgeloom.algorithms.search import (
    Layer,
    breadth_first_search,
    build_simple_adjacency,
    union_layers,
)
from edgeloom.errors import ConfigError
from edgeloom.kernels.hop_shares import hop_dependencies
from edgeloom.operators.unions import union_all
from edgeloom.runtime.lineage import run_with_metrics
from edgeloom.runtime.settings import at_least

# Sampling only needs a rough estimate of neighbourhood size.
_SKETCH_PRECISION = 5
# Target number of sampled sources per neighbourhood in the first round.
_INITIAL_SAMPLING_EFFORT = 64
# The split-half error is itself an estimate, so it must not exceed this fraction of the allowed error.
_SAFETY_FACTOR = 0.6


def betweenness(
    edges: DataFrame, max_hops: int, task_links: int = EDGES_PER_TASK
) -> DataFrame:
    """Compute exact, unnormalised `(id, betweenness)` over pairs at most `max_hops` edges apart.

    Paths through hubs are counted in aggregate, regardless of the number of hubs. Cost scales with the
    total neighbourhood size in the graph without hubs; use `sampled_betweenness` if that is too high.
    Neighbourhoods with more than `task_links` edges fall back to joins, which are also exact.
    """
    at_least("max_hops", max_hops, 1)
    with GraphRun(undirected_pairs(edges)) as run:
        adjacency = build_simple_adjacency(run)
        regions = RegionSearch(run, adjacency, max_hops, task_links)
        # Weight by 0.5 because each pair is counted from both endpoints.
        sources, contributions = (
            adjacency.vertices.selectExpr("id", "0.5D AS credit"),
            [],
        )
        if has_hubs(adjacency):
            hub_layers, non_hub_layers = search_around_hubs(
                run, adjacency, max_hops, keep_steps=True, near_only=True
            )
            sources = run.materialize(
                sources.join(union_layers(hub_layers), "id", "left_anti")
            )
            hub_dependencies = _compute_dependencies_with_hubs(
                run, hub_layers, non_hub_layers, max_hops
            )
            contributions.append(
                run.materialize(
                    hub_dependencies.groupBy("id").agg(F.sum("credit").alias("credit"))
                )
            )
        contributions.append(
            _sum_source_dependencies(run, adjacency, regions, sources, max_hops)
        )
        return run.result(_totals(adjacency, union_all(contributions)))


def sampled_betweenness(
    edges: DataFrame,
    max_hops: int,
    error: float = 0.4,
    task_links: int = EDGES_PER_TASK,
) -> DataFrame:
    """Estimate `betweenness` reproducibly, with a summed absolute error of at most about `error` times the total.

    Each source is sampled with probability inversely proportional to its neighbourhood size. The sample
    is randomly split in half and grows until the halves agree within tolerance, up to all sources.
    A path can be counted from either endpoint, so contributions are scaled linearly by position on the
    path to avoid overestimating a source's neighbours (Geisberger, Sanders and Schultes, 2008).
    """
    at_least("max_hops", max_hops, 1)
    if not 0 < error <= 1:
        raise ConfigError(f"error must lie above 0 and be at most 1, not {error}")
    with GraphRun(undirected_pairs(edges)) as run:
        adjacency = build_simple_adjacency(run)
        # Skip sources that reach only one other vertex, since their paths have no intermediate vertices.
        sizes = run.materialize(
            estimate_reach_with_sketches(adjacency, max_hops, _SKETCH_PRECISION).filter(
                "reach > 2"
            )
        )
        inclusion_threshold = pmod(xxhash64("id"), lit(2**40)) / 2**40 * col("reach")
        regions = RegionSearch(run, adjacency, max_hops, task_links)
        exact_contributions, previous_effort, effort = [], 0, _INITIAL_SAMPLING_EFFORT
        while True:
            sources = _compute_sample_weights(
                sizes.filter(
                    (col("reach") > previous_effort) & (inclusion_threshold < effort)
                ),
                effort,
            )
            contributions = _sum_source_dependencies(
                run, adjacency, regions, sources, max_hops, by_progress=True
            )
            estimates, estimated_error = _aggregate_estimates(
                run, union_all([contributions, *exact_contributions])
            )
            if estimated_error <= _SAFETY_FACTOR * error:
                return run.result(_totals(adjacency, estimates))
            # Sources sampled with probability 1 keep the same weight in a larger sample, so reuse their results.
            exact_contributions = [
                estimates.selectExpr(
                    "id", "certain AS credit", "0D AS difference", "certain"
                )
            ]
            # The error shrinks as 1 / sqrt(effort), and faster once most sources are sampled.
            previous_effort, effort = effort, effort * max(
                2, (estimated_error / (_SAFETY_FACTOR * error)) ** 2
            )


def _compute_sample_weights(sample: DataFrame, effort: float) -> DataFrame:
    """Compute each source's weight in the estimate, the split-half difference and the exact part of the estimate."""
    probability = least(effort / col("reach"), lit(1.0))
    split_sign = 1 - 2 * pmod(xxhash64(lit(1), "id"), lit(2))
    # A source sampled with probability 1 adds no sampling error.
    difference_weight = split_sign * sqrt(1 - probability) / probability
    exact_weight = (col("reach") <= effort).cast("double")
    return sample.select(
        "id",
        (1 / probability).alias("credit"),
        difference_weight.alias("difference"),
        exact_weight.alias("certain"),
    )


def _aggregate_estimates(
    run: GraphRun, contributions: DataFrame
) -> tuple[DataFrame, float]:
    """Return the per-vertex sums, and the summed absolute split-half difference as a fraction of the total."""
    sums = [F.sum(name).alias(name) for name in contributions.drop("id").columns]
    relative_error = try_divide(F.sum(F.abs("difference")), F.sum("credit"))
    estimates, metrics = run_with_metrics(
        run.materialize, contributions.groupBy("id").agg(*sums), noise=relative_error
    )
    return estimates, metrics["noise"] or 0.0


def _totals(adjacency: Adjacency, contributions: DataFrame) -> DataFrame:
    zero_filled = contributions.select("id", "credit").unionByName(
        adjacency.vertices.selectExpr("id", "0D AS credit")
    )
    return zero_filled.groupBy("id").agg(F.sum("credit").alias("betweenness"))


def _sum_source_dependencies(
    run: GraphRun,
    adjacency: Adjacency,
    regions: RegionSearch,
    sources: DataFrame,
    max_hops: int,
    by_progress: bool = False,
) -> DataFrame:
    """Return partial sums `(id, *weight_cols)` of the dependencies from `sources`, scaled by each source weight.

    With `by_progress`, each contribution is also scaled by the vertex's relative position on the path.
    """
    task_sums, oversized_sources = regions.sums(
        sources, partial(hop_dependencies, by_progress=by_progress)
    )
    if oversized_sources is None:
        return task_sums
    weight_cols = oversized_sources.drop("id").columns
    task_sums = run.materialize(
        task_sums.groupBy("id").agg(*(F.sum(name).alias(name) for name in weight_cols))
    )
    hop_scale = col("hop") if by_progress else lit(1)
    layers = breadth_first_search(
        run, adjacency, oversized_sources, max_hops, keep_steps=True
    )
    dependencies = _accumulate_dependencies(
        run,
        layers,
        union_layers(layers).withColumn("worth", try_divide(lit(1), hop_scale)),
    )
    dependencies = dependencies.select(
        "source", "id", (col("credit") * hop_scale).alias("share")
    )
    scaled_cols = [(col("share") * col(name)).alias(name) for name in weight_cols]
    return task_sums.unionByName(
        dependencies.join(
            oversized_sources.withColumnRenamed("id", "source"), "source"
        ).select("id", *scaled_cols)
    )


def _accumulate_dependencies(
    run: GraphRun, layers: list[Layer], targets: DataFrame
) -> DataFrame:
    """Propagate each target's weight (`worth`) back to intermediate vertices, returning `(source, id, hop, credit)`.

    Working back from the deepest BFS layer, `onward` sums the per-path weight over all shortest paths
    that continue from a vertex. Multiplying by the number of paths to the vertex gives its `credit`.
    """
    dependencies = [
        layers[0]
        .reached.limit(0)
        .selectExpr("source", "id", "0 AS hop", "0D AS credit")
    ]
    downstream_weights = []
    for hop in range(len(layers) - 1, 1, -1):
        run.resize(3 * layers[hop].rows)
        target_weights = targets.filter(col("hop") == hop).selectExpr(
            "source", "id", "worth / paths AS onward"
        )
        propagated = layers[hop].steps.join(
            union_all([target_weights, *downstream_weights]).hint("shuffle_hash"),
            ["source", "id"],
        )
        predecessors = propagated.groupBy("source", col("before").alias("id"))
        predecessors = run.materialize(
            predecessors.agg(
                F.sum("onward").alias("onward"), F.max("before_paths").alias("paths")
            )
        )
        dependencies.append(
            predecessors.selectExpr(
                "source", "id", f"{hop - 1} AS hop", "paths * onward AS credit"
            )
        )
        downstream_weights = [predecessors.drop("paths")]
    run.resize(sum(layer.rows for layer in layers))
    return union_all(dependencies)


def _compute_dependencies_with_hubs(
    run: GraphRun, hub_layers: list[Layer], non_hub_layers: list[Layer], max_hops: int
) -> DataFrame:
    """Compute `(id, credit)` from searches that are pruned at hubs.

    A pair found by a non-hub search is weighted by the fraction of its shortest paths that avoid all
    hubs. In a hub's search, a vertex is weighted by the fraction of paths through that hub, summed over
    its pairs: the value implied by the hub labels alone, minus a correction for hub-free paths.
    """
    row_count = sum(layer.rows for layer in hub_layers + non_hub_layers)
    labels = union_layers(hub_layers)
    run.resize(row_count)
    classes = build_hub_label_classes(run, labels, "id")
    routes = compute_class_routes(run, classes, max_hops).withColumn(
        "share", expr("routes / all_routes")
    )
    class_sizes = run.joinable(classes.groupBy(col("kind").alias("other")).count())
    class_weights = (
        routes.join(class_sizes, "other")
        .groupBy("kind", "hub")
        .agg(expr("sum(count * share) AS worth"))
    )
    label_weights = classes.join(run.materialize(class_weights), "kind").select(
        "hub", "id", "worth"
    )

    run.resize(row_count)
    shortest_routes = run.joinable(
        routes.select("kind", "other", "length", "all_routes").distinct()
    )
    pairs = run.materialize(
        _add_hub_free_fraction(union_layers(non_hub_layers), classes, shortest_routes)
    )
    hub_free_totals = pairs.groupBy("source", "kind", "other").agg(
        F.sum("direct").alias("direct")
    )
    corrections = hub_free_totals.join(routes, ["kind", "other"]).selectExpr(
        "hub", "source AS id", "-direct * share AS worth"
    )
    target_weights = (
        label_weights.union(corrections)
        .groupBy(col("hub").alias("source"), "id")
        .agg(F.sum("worth").alias("worth"))
    )
    hub_targets = labels.join(target_weights, ["source", "id"], "left")
    hub_targets = run.materialize(
        hub_targets.withColumn("worth", greatest("worth", lit(0.0)))
    )

    # A hub is an intermediate vertex for every pair routed through it, except where it is an endpoint.
    hub_scores = hub_targets.selectExpr(
        "source AS id", "if(hop = 0, 1 - worth, worth) / 2 AS credit"
    )
    searches = [
        (hub_layers, hub_targets),
        (non_hub_layers, pairs.withColumn("worth", col("direct") / 2)),
    ]
    return union_all(
        [
            hub_scores,
            *(
                _accumulate_dependencies(run, *search).select("id", "credit")
                for search in searches
            ),
        ]
    )


def _add_hub_free_fraction(
    pairs: DataFrame, classes: DataFrame, shortest_routes: DataFrame
) -> DataFrame:
    """Add each pair's endpoint classes (`kind`, `other`) and its fraction of hub-free shortest paths (`direct`)."""
    source_classes = classes.selectExpr("id AS source", "kind", "scale")
    target_classes = classes.selectExpr("id", "kind AS other", "scale AS other_scale")
    labelled_pairs = (
        pairs.join(source_classes, "source", "left")
        .join(target_classes, "id", "left")
        .join(shortest_routes, ["kind", "other"], "left")
    )
    tie_fraction_sql = "paths / (paths + all_routes * scale * other_scale)"
    hub_free_fraction_sql = f"CASE WHEN hop > length THEN 0 WHEN hop = length THEN {tie_fraction_sql} ELSE 1 END AS direct"
    return labelled_pairs.selectExpr(
        *pairs.columns, "kind", "other", hub_free_fraction_sql
    )
