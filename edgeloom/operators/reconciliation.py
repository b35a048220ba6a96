"""Reconcile source data with stored data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, struct, when

from edgeloom.functions.columns import field


def reconcile(
    source_df: DataFrame,
    stored_df: DataFrame,
    key_cols: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return `status` and `changed_fields` for each key in either input. Keys must be unique in each.

    The status is source_only, store_only, same or differs. `changed_fields` is set only for differs,
    as an alphabetical, comma-separated list of column names. Comparisons are null-safe.
    """
    values = struct(*map(field, compare_cols))
    joined_df = source_df.select(*key_cols, values.alias("_new")).join(
        stored_df.select(*key_cols, values.alias("_old")), list(key_cols), "full"
    )
    new, old = col("_new"), col("_old")
    changed_fields = concat_ws(
        ",",
        *(
            when(~new[name].eqNullSafe(old[name]), name)
            for name in sorted(compare_cols)
        ),
    )
    status = (
        when(old.isNull(), "source_only")
        .when(new.isNull(), "store_only")
        .when(changed_fields == "", "same")
    )
    return joined_df.select(
        *key_cols,
        coalesce(status, lit("differs")).alias("status"),
        when(status.isNull(), changed_fields).alias("changed_fields"),
    )
