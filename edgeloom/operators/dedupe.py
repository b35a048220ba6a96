"""Deduplication and change log compaction by key.

These use aggregations rather than window functions: partial aggregation emits one row per key
from each task, so even a hot key with a third of the input does not skew the shuffle. The results
are unaffected by row order and duplicates, so they also work as stateful streaming aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, lit, max_by, struct, when

from edgeloom.functions.columns import field
from edgeloom.model import DECIDED, MODE, ORDER, RECORD


def _latest_row_aggregates(
    columns: Sequence[str], exclude: Sequence[str], order_by: Sequence[str]
) -> list[Column]:
    """Build the `_last` aggregate, plus a separate one for any `_record`, whose fields may not be orderable."""
    value_cols = [name for name in columns if name not in (*exclude, *order_by, RECORD)]
    record_aggs = [first(RECORD).alias(RECORD)] if RECORD in columns else []
    return [
        F.max(struct(*map(field, [*order_by, *value_cols]))).alias("_last"),
        *record_aggs,
    ]


def _unpack_latest_row(agg_df: DataFrame) -> DataFrame:
    return agg_df.select(
        *("_last.*" if name == "_last" else field(name) for name in agg_df.columns)
    )


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row per key according to `order_by`, using the remaining columns as tiebreakers."""
    if len(df.columns) == len(key_cols):
        return df.distinct()
    return _unpack_latest_row(
        df.groupBy(*map(field, key_cols)).agg(
            *_latest_row_aggregates(df.columns, key_cols, order_by)
        )
    )


def compact_changes(changes_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Compact a log of inserts, updates and deletes into one net change per key.

    All changes supply the same columns, so the values come from the latest one. The latest insert
    or delete determines whether the row exists; if there is neither, the net change is an update.
    """
    insert_delete_order = when(col(MODE) != "update", col(ORDER))
    compacted_df = changes_df.groupBy(*key_cols).agg(
        *_latest_row_aggregates(changes_df.columns, [*key_cols, MODE], [ORDER]),
        coalesce(max_by(MODE, insert_delete_order), lit("update")).alias(MODE),
        F.max(insert_delete_order).alias(DECIDED),
    )
    return _unpack_latest_row(compacted_df)
