"""Pair generation within groups, using a blocked self-join to distribute even one large group across the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, collect_list, explode, expr, pmod, xxhash64

from edgeloom.algorithms.iteration import GraphRun
from edgeloom.runtime.lineage import run_with_metrics

_BLOCK_MEMBERS = 256


def build_pairs_within_groups(run: GraphRun, members: DataFrame) -> DataFrame:
    """Expand `(group, member)` rows into all ordered pairs `(group, one, other)` per group, including self-pairs.

    Intended for members that already represent whole vertex classes. Resizes the run for the pair count.
    """
    group_sizes, metrics = run_with_metrics(
        run.materialize,
        members.groupBy("group").count(),
        pairs=expr("sum(pow(count, 2))"),
    )
    run.resize(max(metrics["pairs"] or 0, run.measures["edges"]))
    block_id = pmod(xxhash64("member"), ceil(col("count") / _BLOCK_MEMBERS)).alias(
        "block"
    )
    blocks = (
        members.join(group_sizes, "group")
        .groupBy("group", block_id)
        .agg(collect_list("member").alias("members"))
    )
    block_pairs = blocks.join(blocks.toDF("group", "other_block", "others"), "group")
    block_pairs = block_pairs.repartition(
        run.partitions, "group", "block", "other_block"
    )
    return block_pairs.withColumn("one", explode("members")).select(
        "group", "one", explode("others").alias("other")
    )
