"""Strongly connected components: groups in which every vertex is reachable from every other."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    desc,
    explode,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType

from edgeloom.algorithms.edges import vertices_of, join_vertex_attributes
from edgeloom.algorithms.iteration import (
    Adjacency,
    GraphRun,
    build_arcs,
    iterate,
    propagate_minimum,
)
from edgeloom.errors import ConfigError
from edgeloom.kernels.bypass import bypass_thin_vertices, restore_groups
from edgeloom.kernels.cycles import strong_roots
from edgeloom.operators.unions import union_all
from edgeloom.runtime.lineage import checkpoint, run_with_metrics
from edgeloom.runtime.settings import at_least

# Bit flags in an arc's weight: whether it follows an edge forward, backward, or both.
_ALONG, _AGAINST, _BOTH = 1, 2, 3
_TRIMS_PER_PASS = 3
# Priorities propagate this many hops. The radius doubles when a pass leaves more than this fraction of the edges.
_INITIAL_RADIUS = 8
_SLOW_PROGRESS_RATIO = 0.5
_MIN_PRIORITY = -(2**63)
# Approximate number of edges a task holds in memory at a time.
_SLICE_ROWS = 200_000


def strong_components(edges: DataFrame) -> DataFrame:
    """Return `(id, component)`, labelling each vertex with the smallest id in its strongly connected component.

    The graph is contracted in passes, so no message has to traverse all of it. Each pass trims
    vertices that cannot lie on a cycle and assigns unique priorities to the rest. Every vertex then
    finds the minimum priority within a radius, upstream and downstream. If the two are equal, it is
    merged with the vertex that has that priority. Vertices with the same upstream value form a
    region, in which a task merges all cycles and then bypasses low-degree vertices, so long paths
    and rings also shrink by a constant factor. Once the values converge, edges whose endpoints have
    different values lie on no cycle and are dropped, which splits even a graph that does not contract.
    """
    if edges.schema["src"].dataType != LongType():
        raise ConfigError(
            "strong components need bigint ids, whose hashes never collide"
        )
    with GraphRun(edges.select("src", "dst").distinct()) as run:
        remaining, count, radius, passes = (
            run.edges.filter("src != dst"),
            run.measures["edges"],
            _INITIAL_RADIUS,
            [],
        )
        while count:
            merged, contracted = _contract(run, remaining, count, len(passes), radius)
            remaining, bypassed, remaining_count = _bypass_low_degree_vertices(
                run, contracted
            )
            passes.append((merged, bypassed))
            radius, count = (
                2 * radius if remaining_count > _SLOW_PROGRESS_RATIO * count else radius
            ), remaining_count
            run.release()
            run.resize(2 * count)

        run.resize(2 * run.measures["edges"])
        groups = run.edges.limit(0).selectExpr("src AS id", "dst AS root", "0 AS pass")
        for pass_idx, (merged, bypassed) in reversed(list(enumerate(passes))):
            if bypassed is not None:
                groups = run.materialize(groups)
                groups = groups.union(
                    _restore_bypassed_vertices(
                        _with_group(bypassed, "neighbour", groups, pass_idx)
                    )
                )
            groups = _with_group(merged, "name", groups, pass_idx).select(
                "id", "root", "pass"
            )
        return _assign_component_ids(run, groups)


def _contract(
    run: GraphRun, edges: DataFrame, count: int, pass_idx: int, radius: int
) -> tuple[DataFrame, DataFrame]:
    """Run one contraction, returning `(id, name)` for untrimmed vertices and the contracted edges with `region`."""
    labels = _propagate_min_priorities(
        _build_bidirectional_adjacency(run, edges), seed=pass_idx, radius=radius
    )
    relabelled = join_vertex_attributes(edges, labels).filter("src_name != dst_name")
    if labels.filter("changed").isEmpty():
        relabelled = relabelled.filter(
            "src_upstream = dst_upstream AND src_downstream = dst_downstream"
        )
    region_exprs = ["src_upstream AS region", "src_upstream = dst_upstream AS inside"]
    relabelled = run.materialize(
        relabelled.selectExpr(
            "src_name AS src", "dst_name AS dst", *region_exprs
        ).distinct()
    )

    # Splitting a region across tasks or slices is safe; it only merges fewer vertices.
    regions = run.gather(relabelled.filter("inside"), count, "region", "src", "dst")
    roots = run.materialize(
        _merge_cycles(regions).groupBy("id").agg(F.min("root").alias("root"))
    )
    merged = labels.join(roots.withColumnRenamed("id", "name"), "name", "left")
    endpoints = ["coalesce(src_root, src) AS src", "coalesce(dst_root, dst) AS dst"]
    cross_edges = (
        join_vertex_attributes(relabelled, roots, "left")
        .selectExpr(*endpoints, "region")
        .filter("src != dst")
    )
    contracted = cross_edges.groupBy("src", "dst").agg(F.min("region").alias("region"))
    return merged.selectExpr("id", "coalesce(root, name) AS name"), contracted


def _bypass_low_degree_vertices(
    run: GraphRun, edges: DataFrame
) -> tuple[DataFrame, DataFrame | None, int]:
    """Return the remaining edges, each bypassed vertex's neighbours at removal, and the remaining edge count."""
    edges, metrics = run_with_metrics(run.materialize, edges, edges=F.count("*"))
    if not metrics["edges"]:
        return edges, None, 0
    degrees = run.joinable(
        edges.select(explode(array("src", "dst")).alias("id")).groupBy("id").count()
    )
    regions = run.gather(
        join_vertex_attributes(edges, degrees), metrics["edges"], "region", "src", "dst"
    )
    reduced = regions.select("src", "dst", "src_count", "dst_count").mapInArrow(
        partial(bypass_thin_vertices, slice_rows=_SLICE_ROWS),
        "src long, dst long, bypassed long, slice long, step long",
    )
    reduced, metrics = run_with_metrics(
        run.materialize, reduced, left=F.expr("count_if(bypassed IS NULL)")
    )
    neighbour_exprs = [
        "dst = bypassed AS precedes",
        "if(precedes, src, dst) AS neighbour",
    ]
    bypassed = reduced.filter("bypassed IS NOT NULL").selectExpr(
        "slice", "step", "bypassed", *neighbour_exprs
    )
    return (
        reduced.filter("bypassed IS NULL").select("src", "dst"),
        bypassed,
        metrics["left"],
    )


def _with_group(
    df: DataFrame, column: str, groups: DataFrame, pass_idx: int
) -> DataFrame:
    """Add the group key `(root, pass)` for the vertex in `column`. Unmatched vertices form their own group."""
    joined = df.join(groups.withColumnRenamed("id", column), column, "left")
    return joined.withColumns(
        {"root": coalesce("root", column), "pass": coalesce("pass", lit(pass_idx))}
    )


def _restore_bypassed_vertices(neighbours: DataFrame) -> DataFrame:
    reversed_steps = neighbours.repartition("slice").sortWithinPartitions(
        "slice", desc("step")
    )
    kernel_input = reversed_steps.select(
        "slice", "bypassed", "neighbour", "precedes", "root", "pass"
    )
    return kernel_input.mapInArrow(
        partial(restore_groups, slice_rows=_SLICE_ROWS), "id long, root long, pass int"
    )


def _merge_cycles(edges: DataFrame) -> DataFrame:
    return edges.mapInArrow(
        partial(strong_roots, slice_rows=_SLICE_ROWS), "id bigint, root bigint"
    )


def _propagate_min_priorities(
    adjacency: Adjacency, seed: int, radius: int
) -> DataFrame:
    """Return `(id, upstream, downstream, changed, name)` for the vertices that remain after trimming.

    `name` is the vertex's own priority, or that of the vertex it is merged with. The highest-degree
    vertex gets the minimum priority, so that a giant component collapses immediately. Hashing and
    XOR are both bijective on 64-bit integers, so priorities are unique.
    """
    active = _get_cycle_candidates(adjacency)
    for _ in range(_TRIMS_PER_PASS):
        active = _trim(adjacency, active).filter("cyclic")
    id_hash = xxhash64(lit(seed), "id")
    active, metrics = run_with_metrics(
        checkpoint, active, busiest=max_by(id_hash, struct("neighbours", "id"))
    )
    priority = id_hash.bitwiseXOR((metrics["busiest"] or 0) ^ _MIN_PRIORITY)

    upstream = f"min(if(weight & {_ALONG} != 0, upstream, NULL))"
    downstream = f"min(if(weight & {_AGAINST} != 0, downstream, NULL))"
    # This is null for a trimmed vertex, which may receive messages but has no state of its own.
    changed = f"{upstream} < min(if(own, upstream, NULL)) OR {downstream} < min(if(own, downstream, NULL))"
    state_exprs = {"upstream": upstream, "downstream": downstream, "changed": changed}
    aggregations = [F.expr(expr).alias(name) for name, expr in state_exprs.items()]
    should_send = F.expr("own OR changed")
    receiver = col("to").alias("id")
    has_state = col("changed").isNotNull()

    def step(state: DataFrame) -> DataFrame:
        return (
            adjacency.send(state)
            .filter(should_send)
            .groupBy(receiver)
            .agg(*aggregations)
            .filter(has_state)
        )

    initial = active.select(
        "id",
        priority.alias("upstream"),
        priority.alias("downstream"),
        lit(True).alias("changed"),
    )
    label = when(F.expr("upstream = downstream"), col("upstream")).otherwise(priority)
    return iterate(initial, step, radius, col("changed")).withColumn("name", label)


def bounded_strong_components(edges: DataFrame, max_iterations: int) -> DataFrame:
    """Return `(id, component)` after at most `max_iterations` passes of min-id colouring.

    Each pass fully trims the graph, colours each vertex with the smallest id that reaches it, and
    assigns a component to the vertices that can also reach their colour's root. The last allowed
    pass only trims. Vertices still unassigned by then keep their own id.
    """
    at_least("max_iterations", max_iterations, 1)
    with GraphRun(edges.select("src", "dst").distinct()) as run:
        remaining, components = run.edges, [run.edges.limit(0).toDF("id", "value")]
        for _ in range(max_iterations - 1):
            core = _trim_until_stable(_build_bidirectional_adjacency(run, remaining))
            remaining, metrics = run_with_metrics(
                run.materialize,
                join_vertex_attributes(remaining, core),
                edges=F.count("*"),
            )
            if not metrics["edges"]:
                break
            run.resize(2 * metrics["edges"])
            forward = Adjacency(run, build_arcs(remaining, forward=lit(1)))
            colours = propagate_minimum(forward, core.withColumn("value", col("id")))
            same_colour = join_vertex_attributes(remaining, colours).filter(
                "src_value = dst_value"
            )
            backward = Adjacency(run, build_arcs(same_colour, backward=lit(1)))
            roots = colours.filter("id = value")
            components.append(
                run.materialize(
                    propagate_minimum(backward, roots).unionByName(roots).distinct()
                )
            )
            remaining = run.materialize(
                join_vertex_attributes(remaining, components[-1], "left_anti")
            )
            run.release()
        return _assign_component_ids(run, union_all(components))


def _build_bidirectional_adjacency(run: GraphRun, edges: DataFrame) -> Adjacency:
    return Adjacency(run, build_arcs(edges, lit(_ALONG), lit(_AGAINST), bit_or))


def _get_cycle_candidates(adjacency: Adjacency) -> DataFrame:
    return adjacency.vertices.filter(col("weight") == _BOTH).select("id")


def _trim(adjacency: Adjacency, active: DataFrame) -> DataFrame:
    """Flag vertices as `cyclic` if they have both a predecessor and a successor in `active`."""
    by_receiver = adjacency.send(active).groupBy(col("to").alias("id"))
    return by_receiver.agg(
        F.expr(f"bit_or(if(own, 0, weight)) = {_BOTH} AS cyclic"),
        F.expr("count(*) AS neighbours"),
        F.expr("bool_or(own) AS alive"),
    ).filter("alive")


def _trim_until_stable(adjacency: Adjacency) -> DataFrame:
    initial = _get_cycle_candidates(adjacency).withColumn("cyclic", lit(True))
    trimmed = iterate(
        initial,
        lambda state: _trim(adjacency, state.filter("cyclic")),
        unsettled=~col("cyclic"),
    )
    return trimmed.select("id")


def _assign_component_ids(run: GraphRun, groups: DataFrame) -> DataFrame:
    """Label each group, keyed by all columns except `id`, with its smallest id. Ungrouped vertices keep their own."""
    run.resize(2 * run.measures["edges"])
    members = run.materialize(groups)
    group_keys = [name for name in groups.columns if name != "id"]
    component_ids = run.joinable(
        members.groupBy(*group_keys).agg(F.min("id").alias("component"))
    )
    labelled = vertices_of(run.edges).join(
        members.join(component_ids, group_keys), "id", "left"
    )
    return run.result(
        labelled.select("id", coalesce("component", "id").alias("component"))
    )
