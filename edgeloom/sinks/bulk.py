"""Export of sorted files per store partition, for bulk loading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from edgeloom.functions.columns import field
from edgeloom.functions.keys import get_store_partition
from edgeloom.model import PART_ID, RANK, TAG, LabelSchema
from edgeloom.runtime.files import Folder

_EDGE_SORT_KEY = ["vid", "direction", RANK, "other_vid"]


def index_by_both_endpoints(edges_df: DataFrame) -> DataFrame:
    """Emit two rows per edge: one with its source as `vid` (`direction` 1) and one with its destination (-1)."""
    endpoints = [
        struct(
            col(vid_col).alias("vid"),
            lit(direction).alias("direction"),
            col(other_col).alias("other_vid"),
        )
        for vid_col, direction, other_col in (("src", 1, "dst"), ("dst", -1, "src"))
    ]
    return edges_df.select("*", inline(array(*endpoints))).drop("src", "dst")


def export_sorted(
    df: DataFrame, schema: LabelSchema, num_partitions: int, path: str
) -> None:
    """Write rows with unique keys as Parquet, partitioned by `part_id` and sorted by key within each file.

    Range partitioning on the full key spreads a large partition, or a high-degree vertex's edges, evenly
    across tasks, and keeps the key ranges of a partition's files disjoint. A failed write fails the job.
    """
    key, df = (
        (schema.key, df)
        if schema.kind == TAG
        else (_EDGE_SORT_KEY, index_by_both_endpoints(df))
    )
    part_id = get_store_partition(col("vid"), num_partitions, schema.id_type).alias(
        PART_ID
    )
    out_df = df.select(*key, *map(field, schema.properties), part_id)
    out_df.repartitionByRange(PART_ID, *key).sortWithinPartitions(
        PART_ID, *key
    ).write.partitionBy(PART_ID).parquet(path)
    if not Folder(df.sparkSession, path).names():
        # Empty input creates no partition directories, so write an empty file to give readers the schema.
        out_df.limit(0).write.mode("append").parquet(path)
