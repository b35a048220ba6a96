"""Assign consecutive row and batch numbers at scale, without a single-partition sort."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from edgeloom.functions.columns import field
from edgeloom.model import PART_ID
from edgeloom.runtime.lineage import materialize
from edgeloom.runtime.session import create_local_dataframe
from edgeloom.runtime.settings import at_least

BATCH_NO = "batch_no"
ROW_NO = "_row_no"

# monotonically_increasing_id() uses this many low bits for the row index and the rest for the partition id.
_TASK_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, per_partition: bool = False
) -> tuple[DataFrame, int]:
    """Add 0-based row numbers in ascending `order_by` order; return the DataFrame and its row count.

    With `per_partition`, numbering restarts for each store partition (`part_id`). Rows are range
    partitioned, numbered within each range, and offset by the row count of the preceding ranges.
    Only one summary row per range and store partition is collected and broadcast.
    """
    part_col = col(PART_ID) if per_partition else lit(0)
    sort_cols = ([part_col] if per_partition else []) + [
        field(column) for column in order_by
    ]
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    # Materialize so that a recomputed task cannot assign different ids.
    indexed_df = materialize(
        sorted_df.withColumn("_slot", monotonically_increasing_id())
    )
    indexed_df = indexed_df.withColumns(
        {"_part": part_col, "_range": shiftright("_slot", _TASK_BITS)}
    )

    row_counts, offsets = Counter(), []
    range_stats_df = indexed_df.groupBy("_part", "_range").agg(
        F.min("_slot"), count("*")
    )
    for part_id, range_id, min_id, range_size in sorted(range_stats_df.collect()):
        offsets.append((part_id, range_id, row_counts[part_id] - min_id))
        row_counts[part_id] += range_size
    offsets_df = create_local_dataframe(
        df.sparkSession, offsets, "_part int, _range bigint, _shift bigint"
    )
    joined_df = indexed_df.join(broadcast(offsets_df), ["_part", "_range"])
    return (
        joined_df.select(
            *map(field, df.columns), expr("_slot + _shift").alias(output_col)
        ),
        row_counts.total(),
    )


def assign_batches(
    df: DataFrame, order_by: Sequence[str], batch_size: int, per_partition: bool = False
) -> DataFrame:
    """Add `_row_no` and a 0-based `batch_no` that groups consecutive rows into batches of `batch_size`.

    Batch assignment is deterministic, and only the last batch can be smaller.
    """
    at_least("the batch size", batch_size, 1)
    numbered_df, _ = number_rows(df, order_by, ROW_NO, per_partition)
    return numbered_df.withColumn(BATCH_NO, expr(f"{ROW_NO} DIV {batch_size}"))
