"""Recommendations based on target popularity within each vertex's community."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, row_number, sequence

from edgeloom.operators.numbering import number_rows
from edgeloom.runtime.lineage import ScratchFolder, materialize, temporary_tables
from edgeloom.runtime.settings import at_least


def recommend_by_community(
    membership: DataFrame, edges: DataFrame, picks: int = 3
) -> DataFrame:
    """Return `(id, pick_no, dst, sources, community)` for each member's top targets, excluding existing edges.

    `membership` is `(id, community)`. Targets are ranked by `sources`, the number of community members with
    an edge to them, with ties broken by smallest id. Self-loops and self-recommendations are excluded.

    To avoid joining each member to every target in its community, targets are numbered in rank order.
    Only the `picks` positions after the community's offset or after an excluded target are candidates.
    """
    at_least("picks", picks, 1)
    result_folder = ScratchFolder(edges.sparkSession)
    with temporary_tables(edges.sparkSession):
        member_edges = (
            edges.filter("src != dst").selectExpr("src AS id", "dst").distinct()
        )
        member_edges = materialize(member_edges.join(membership, "id"))
        targets = materialize(
            member_edges.groupBy("community", "dst").agg((-count("*")).alias("rarity"))
        )
        targets, _ = number_rows(targets, ["community", "rarity", "dst"], "number")
        community_offsets = materialize(
            targets.groupBy("community").agg((F.min("number") - 1).alias("number"))
        )

        excluded_edges = member_edges.unionByName(
            membership.withColumn("dst", col("id"))
        )
        excluded_positions = materialize(
            excluded_edges.join(targets, ["community", "dst"]).select(
                "id", "community", "number"
            )
        )
        offsets = excluded_positions.unionByName(
            membership.join(community_offsets, "community")
        )
        candidates = offsets.withColumn(
            "number", explode(sequence(col("number") + 1, col("number") + picks))
        )
        eligible = candidates.join(
            excluded_positions, ["id", "number"], "left_anti"
        ).distinct()
        ranked = eligible.withColumn(
            "pick_no", row_number().over(Window.partitionBy("id").orderBy("number"))
        )
        top_targets = ranked.filter(col("pick_no") <= picks).join(
            targets, ["community", "number"]
        )
        return result_folder.materialize(
            top_targets.selectExpr(
                "id", "pick_no", "dst", "-rarity AS sources", "community"
            )
        )
