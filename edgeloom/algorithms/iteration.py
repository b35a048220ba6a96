"""Shared utilities for iterative algorithms: partition sizing, cached adjacency and checkpointing.

An iteration joins the vertex state to the edges and aggregates by receiving vertex. The edges
are partitioned once and never shuffled again, and the aggregation leaves the new state
co-partitioned with them, so an iteration normally costs one shuffle of pre-aggregated messages.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from edgeloom.runtime.lineage import (
    ScratchFolder,
    checkpoint,
    materialize,
    run_with_metrics,
)
from edgeloom.runtime.session import clone_session, enable_skew_join_optimization

# Target range of rows per task: enough to justify the scheduling overhead, without overloading it.
MIN_TASK_ROWS = 15_000
MAX_TASK_ROWS = 5_000_000
# Up to this row count even the hottest key fits in one task, so adaptive query execution (AQE) has
# no skew to split, and re-planning after every stage would double the cost of an iteration.
ADAPTIVE_ROWS = MAX_TASK_ROWS
# A vertex is a hub if its arcs would fill more than this many average partitions.
HUB_PARTITIONS = 1.0
# Iterations between checkpoints. The interval starts small to detect fast convergence early.
INITIAL_CHECKPOINT_INTERVAL = 4
MAX_CHECKPOINT_INTERVAL = 10

_RUN_SETTINGS = {
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Generate identical code for every iteration, so it is compiled only once.
    "spark.sql.codegen.useIdInClassName": "false",
    # Inferring constraints through a chain of iterations is slow and finds nothing to prune.
    "spark.sql.constraintPropagation.enabled": "false",
    # Spark renders every query plan for its listeners, which is slow for a chain of iterations.
    "spark.sql.ui.explainMode": "simple",
}


class GraphRun:
    """Execution context for one algorithm run: its edges, scratch tables and a session sized to the graph.

    Use it as a context manager, and call `result` on any DataFrame that must outlive it. Extra
    keyword arguments are aggregates over the edges, whose values are stored in `measures`.
    """

    def __init__(self, edges: DataFrame, rows_per_edge: int = 2, **metrics: Column):
        self._caller = edges.sparkSession
        self._scratch = ScratchFolder(self._caller)
        self._cached: list[DataFrame] = []
        self._cores = max(2, self._caller.sparkContext.defaultParallelism)
        self.session = clone_session(self._caller, _RUN_SETTINGS)
        self.edges, self.measures = run_with_metrics(
            self.materialize, edges, edges=count("*"), **metrics
        )
        self.resize(self.measures["edges"] * rows_per_edge)

    def __enter__(self) -> GraphRun:
        return self

    def __exit__(self, *exc_info: Any) -> None:
        self.release()
        self._scratch.discard()

    def partitions_for(self, rows: float) -> int:
        """Return a partition count that uses the available cores while keeping task sizes in the target range."""
        return max(
            1,
            math.ceil(rows / MAX_TASK_ROWS),
            min(self._cores, math.ceil(rows / MIN_TASK_ROWS)),
        )

    def blocks_for(self, rows: float, vertices: float) -> int:
        """Return the grid dimension that gives two tiles per active core and fits two vertex blocks in a task."""
        num_tiles = 2 * min(self._cores, self.partitions_for(rows))
        return max(
            math.ceil(math.sqrt(num_tiles)), math.ceil(2 * vertices / MAX_TASK_ROWS)
        )

    def resize(self, rows: float) -> None:
        """Configure shuffle partitions and AQE for the estimated row count."""
        # Spark does not keep two sides of a join co-partitioned if they have a single partition.
        self.partitions = max(2, self.partitions_for(rows))
        self.adaptive = rows > ADAPTIVE_ROWS
        self.session.conf.set("spark.sql.shuffle.partitions", self.partitions)
        self.session.conf.set("spark.sql.adaptive.enabled", self.adaptive)

    def materialize(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame as a scratch table that is deleted when the run ends."""
        return self._scratch.materialize(df, self.session)

    def joinable(self, aggregated: DataFrame) -> DataFrame:
        """Materialize a per-key aggregate if AQE is enabled, so a skewed join on that key can be split."""
        return self.materialize(aggregated) if self.adaptive else aggregated

    def gather(self, df: DataFrame, rows: float, *columns: str) -> DataFrame:
        """Range-partition and sort about `rows` rows by `columns`, which must form a unique key.

        Rows with the same value in the first column share a partition, unless there are too many for
        one. Sorting keeps the row order deterministic across task retries.
        """
        return df.repartitionByRange(
            self.partitions_for(rows), *columns
        ).sortWithinPartitions(*columns)

    def cache(self, df: DataFrame) -> DataFrame:
        """Persist a DataFrame until `release` is called. Lost blocks are recomputed from the source table."""
        self._cached.append(df.persist())
        return df

    def release(self) -> None:
        """Unpersist all DataFrames cached by this run."""
        while self._cached:
            self._cached.pop().unpersist()

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize `df` in the caller's session so it outlives the run, and enable skew join optimization there."""
        enable_skew_join_optimization(self._caller)
        return materialize(df, self._caller)


def build_arcs(
    edges: DataFrame,
    forward: Column | None = None,
    backward: Column | None = None,
    combine: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Build the directed arcs used for message passing, as `(id, to, own, weight)`.

    `forward` and `backward` give the arc weight in each direction of an edge, or None to omit
    that direction. Parallel arcs are aggregated with `combine`. Every vertex also has one self-arc,
    flagged `own`, which carries its state into the next iteration without a second join; its
    weight is the aggregate of the vertex's outgoing arc weights.
    """

    def build_arc(sender_col: str, receiver_col: str, weight: Column | None) -> Column:
        endpoints = [col(sender_col).alias("id"), col(receiver_col).alias("to")]
        return struct(
            *endpoints,
            lit(sender_col == receiver_col).alias("own"),
            lit(weight).alias("weight"),
        )

    arcs = [build_arc("src", "src", forward), build_arc("dst", "dst", backward)]
    if forward is not None:
        arcs.append(build_arc("src", "dst", forward))
    if backward is not None:
        arcs.append(build_arc("dst", "src", backward))
    return (
        edges.select(inline(array(*arcs)))
        .groupBy("id", "to", "own")
        .agg(combine("weight").alias("weight"))
    )


class Adjacency:
    """Cached arcs partitioned by sender `id`, with hub keys salted to reduce skew.

    A hub is a vertex with more arcs than the average partition, so there are fewer hubs than
    partitions and the hub list is safe to broadcast.
    """

    def __init__(self, run: GraphRun, arcs: DataFrame):
        self._hubs = None
        self._keys = ["id"]
        if run.partitions > 2:
            arcs, metrics = run_with_metrics(run.materialize, arcs, arcs=count("*"))
            self._hubs = self._find_hubs(
                arcs, max(HUB_PARTITIONS * metrics["arcs"] / run.partitions, 1)
            )
        if self._hubs is not None:
            self._keys = ["id", "shard"]
            shard = coalesce(pmod(F.hash("to"), col("shards")), lit(0))
            arcs = (
                arcs.join(self._hubs, "id", "left")
                .withColumn("shard", shard)
                .drop("shards")
            )
        self.arcs = run.cache(arcs.repartition(run.partitions, *self._keys))

    @staticmethod
    def _find_hubs(arcs: DataFrame, hub_threshold: float) -> DataFrame | None:
        arc_counts = arcs.groupBy("id").count().filter(col("count") > hub_threshold)
        # Size shards at a quarter of a partition to limit skew when several hash to the same one.
        shard_counts = arc_counts.select(
            "id", ceil(col("count") * 4 / hub_threshold).cast("int").alias("shards")
        )
        hubs, metrics = run_with_metrics(checkpoint, shard_counts, hubs=count("*"))
        return broadcast(hubs) if metrics["hubs"] else None

    @property
    def vertices(self) -> DataFrame:
        """All vertices as `(id, weight)`, where `weight` comes from the vertex's self-arc."""
        return self.arcs.filter("own").select("id", "weight")

    def send(self, state: DataFrame, bulky: bool = False) -> DataFrame:
        """Join each arc to the state rows of its sender.

        The state is the build side of the shuffled hash join. Set `bulky` to build on the arcs
        instead, when the state has many or wide rows per vertex.
        """
        if self._hubs is not None:
            shard_ids = sequence(lit(0), coalesce("shards", lit(1)) - 1)
            state = (
                state.join(self._hubs, "id", "left")
                .withColumn("shard", explode(shard_ids))
                .drop("shards")
            )
        if bulky:
            return self.arcs.hint("shuffle_hash").join(state, self._keys)
        return self.arcs.join(state.hint("shuffle_hash"), self._keys)

    def deliver(self, messages: DataFrame) -> DataFrame:
        """Prepare the messages of a symmetric graph for a two-stage aggregation by receiver.

        Without hubs, both stages share one shuffle. With hubs, each stage shuffles by its own
        keys after partial aggregation, so that no task receives all of a hub's messages.
        """
        return messages.repartition("to") if self._hubs is None else messages


def iterate(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    limit: int | None = None,
    unsettled: Column | None = None,
) -> DataFrame:
    """Apply `step` until convergence (no row matches `unsettled`), for at most `limit` iterations.

    Several steps run as one Spark job that ends in a reliable checkpoint, and convergence is
    measured during the write. `step` must therefore reference its input only once, and must leave
    a converged state unchanged.
    """
    iteration = 0
    max_iterations = math.inf if limit is None else limit
    while iteration < max_iterations:
        interval = (
            MAX_CHECKPOINT_INTERVAL
            if unsettled is None
            else min(
                MAX_CHECKPOINT_INTERVAL,
                max(INITIAL_CHECKPOINT_INTERVAL, iteration // 2),
            )
        )
        for _ in range(min(interval, max_iterations - iteration)):
            state = step(state)
            iteration += 1
        if unsettled is None:
            state = checkpoint(state)
            continue
        state, metrics = run_with_metrics(
            checkpoint, state, unsettled=count_if(unsettled)
        )
        if not metrics["unsettled"]:
            break
    return state


def propagate_minimum(
    adjacency: Adjacency,
    seeds: DataFrame,
    limit: int | None = None,
    add_weight: bool = False,
    per: tuple[str, ...] = (),
) -> DataFrame:
    """Compute the minimum `value` that reaches each vertex from `seeds` within `limit` hops.

    With `add_weight`, the weight of each traversed arc is added to the value. Values propagate
    independently for each combination of the `per` columns. Only changed values are propagated.
    """
    is_self_arc = col("own")
    value = col("value")
    changed = col("changed")
    min_value = F.min(
        when(is_self_arc, value).otherwise(value + col("weight"))
        if add_weight
        else value
    )
    agg_exprs = [
        min_value.alias("value"),
        (~min_value.eqNullSafe(F.min(when(is_self_arc, value)))).alias("changed"),
    ]
    should_send = is_self_arc | changed
    receiver = col("to").alias("id")

    def step(state: DataFrame) -> DataFrame:
        return (
            adjacency.send(state, bulky=bool(per))
            .filter(should_send)
            .groupBy(receiver, *per)
            .agg(*agg_exprs)
        )

    return iterate(seeds.withColumn("changed", lit(True)), step, limit, changed).drop(
        "changed"
    )
