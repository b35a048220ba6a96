"""Test optimizations for large, skewed data, to the extent that query plans and small inputs can verify them."""

import itertools
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from edgeloom.algorithms.edges import join_vertex_attributes
from edgeloom.algorithms.iteration import ADAPTIVE_ROWS, Adjacency, GraphRun, build_arcs
from edgeloom.kernels.bypass import bypass_thin_vertices, restore_groups
from edgeloom.kernels.cycles import strong_roots
from edgeloom.kernels.slices import iter_slices
from edgeloom.kernels.stars import contract_to_stars
from edgeloom.operators.dedupe import latest_per_key
from edgeloom.runtime.lineage import checkpoint, materialize
from edgeloom.runtime.session import clone_session
from edgeloom.store import scan_edges, write_edges
from tests import brute_force


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def hub_edges(spark, count):
    """Build a skewed edge DataFrame in which a third of the edges start at vertex 0."""
    return spark.range(1, count, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS src", "id + 1 AS dst"
    )


def test_hub_is_split_across_partitions_and_reaches_all_neighbours(spark):
    with GraphRun(hub_edges(spark, 30_001)) as run:
        run.partitions = 32
        adjacency = Adjacency(run, build_arcs(run.edges, forward=lit(1)))
        messages_df = adjacency.send(adjacency.vertices.select("id")).filter("NOT own")
        partition_sizes = [
            count
            for _, count in messages_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 30_000 / 8


def test_gather_splits_hot_key_in_small_graph(spark):
    with GraphRun(spark.range(60_000).selectExpr("0L AS src", "id AS dst")) as run:
        gathered_df = run.gather(run.edges, 60_000, "src", "dst")
        partition_sizes = [
            count
            for _, count in gathered_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert len(partition_sizes) > 1 and max(partition_sizes) < 1.5 * 60_000 / len(
        partition_sizes
    )


@pytest.mark.parametrize("rows", [1, 2 * ADAPTIVE_ROWS], ids=["small", "large"])
def test_iteration_adds_one_shuffle_without_reshuffling_edges(spark, rows):
    with GraphRun(spark.range(100).selectExpr("id AS src", "id + 1 AS dst")) as run:
        run.resize(rows)
        adjacency = Adjacency(run, build_arcs(run.edges, forward=lit(1)))
        state, shuffle_counts = checkpoint(adjacency.vertices.toDF("id", "value")), []
        for _ in range(3):
            state = (
                adjacency.send(state)
                .groupBy(col("to").alias("id"))
                .agg(F.min("value").alias("value"))
            )
            shuffle_counts.append(
                len(
                    set(re.findall(r"Exchange .*plan_id=\d+", get_executed_plan(state)))
                )
            )
    assert [after - before for before, after in itertools.pairwise(shuffle_counts)] == [
        1,
        1,
    ]


@pytest.mark.parametrize("cut", [materialize, checkpoint])
def test_aqe_splits_skewed_partition_in_vertex_join(spark, cut):
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    edges = hub_edges(clone_session(spark, spark_conf), 30_000)
    joined_df = join_vertex_attributes(
        edges, cut(edges.groupBy(col("src").alias("id")).count())
    )
    joined_df.collect()
    assert "skew=true" in get_executed_plan(joined_df)


def test_latest_per_key_partially_aggregates_before_shuffle(spark):
    _, map_side_plan = get_executed_plan(
        latest_per_key(hub_edges(spark, 100), ["src"], ["dst"])
    ).split("Exchange")
    assert "partial_max" in map_side_plan


def test_scan_prunes_columns_and_partitions(spark, store):
    write_edges(
        store,
        hub_edges(spark, 10).selectExpr("*", "1 AS wanted", "2 AS unwanted"),
        "friend",
    )
    store.edge_type("friend").compact()
    scan_plan = get_executed_plan(
        scan_edges(store, "friend", ["wanted"], partitions=[2])
    )
    assert "unwanted" not in scan_plan
    assert re.search(r"PartitionFilters: \[[^]]*part_id#\d+ = 2", scan_plan)


@pytest.mark.parametrize("batch_rows", [1, 3, 100])
def test_iter_slices_does_not_split_groups(batch_rows):
    groups = [1, 1, 1, 1, 1, 2, 3, 3, 4, 4, 4, 5]
    batches = pa.table({"group": groups}).to_batches(batch_rows)
    slices = [
        chunk["group"].to_pylist() for chunk in iter_slices(iter(batches), 2, "group")
    ]
    assert list(itertools.chain(*slices)) == groups
    assert all(left[-1] != right[0] for left, right in itertools.pairwise(slices))
    assert (len(slices) > 1) == (batch_rows < len(groups))


@pytest.mark.parametrize("seed", range(5))
def test_kernels_preserve_connected_components(seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(150 + 100 * seed)]
    src, dst = zip(*edges)
    edge_table = pa.table(
        {"src": src, "dst": dst, "src_priority": src, "dst_priority": dst}
    )

    def compute_components(kernel, slice_rows):
        result = pa.Table.from_batches(
            kernel(iter(edge_table.to_batches(20)), slice_rows)
        )
        return brute_force.components(
            list(zip(result["id"].to_pylist(), result["root"].to_pylist()))
        )

    assert compute_components(contract_to_stars, 40) == brute_force.components(edges)
    scc_ids = brute_force.strong_components(edges)
    assert compute_components(strong_roots, len(edges)) == scc_ids
    assert all(
        scc_ids[vertex] == scc_ids[root]
        for vertex, root in compute_components(strong_roots, 400).items()
    )


@pytest.mark.parametrize("seed", range(40))
def test_bypassed_vertices_are_restored_to_strongly_connected_components(seed):
    rng = random.Random(seed)
    sources = rng.choices(range(60), k=60 + 3 * seed)
    edge_set = {
        (src, (src + rng.choice([-2, -1, 1, 1, 1, 2, 3])) % 60) for src in sources
    }
    edges = sorted(edge_set)
    degree = Counter(itertools.chain(*edge_set))
    edge_table = pa.Table.from_pylist(
        [dict(zip("abcd", (src, dst, degree[src], degree[dst]))) for src, dst in edges]
    )
    output = pa.Table.from_batches(
        bypass_thin_vertices(iter(edge_table.to_batches(5)), 10 + 5 * seed)
    ).to_pylist()
    remaining_edges = [
        (row["src"], row["dst"]) for row in output if row["bypassed"] is None
    ]
    assert len(remaining_edges) < len(edges)

    scc_ids, restore_steps = brute_force.strong_components(remaining_edges), []
    bypassed_rows = [row for row in output if row["bypassed"] is not None]
    for row in sorted(bypassed_rows, key=lambda row: (row["slice"], -row["step"])):
        is_predecessor = row["dst"] == row["bypassed"]
        neighbour = row["src" if is_predecessor else "dst"]
        values = (
            row["bypassed"],
            neighbour,
            is_predecessor,
            scc_ids.get(neighbour, neighbour),
            0,
        )
        restore_steps.append({"slice": row["slice"], **dict(zip("abcde", values))})
    for batch in restore_groups(
        iter(pa.Table.from_pylist(restore_steps).to_batches(7)), 20
    ):
        scc_ids |= zip(batch["id"].to_pylist(), batch["root"].to_pylist())
    actual = brute_force.components(
        [(vertex, scc_ids.get(vertex, vertex)) for vertex in degree]
    )
    assert actual == brute_force.strong_components(edges)
