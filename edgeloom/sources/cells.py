"""Pivoting of wide-column table cells into rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, when

from edgeloom.errors import ConfigError
from edgeloom.runtime.settings import require_columns

ROW_KEY = "rowkey"


def pivot_cells(
    cells_df: DataFrame, family: str, qualifiers: Sequence[str]
) -> DataFrame:
    """Pivot a column family into one row per `rowkey`, with the latest value of each qualifier.

    Families and qualifiers match exactly, and missing cells are null. Version selection and
    pivoting run in a single aggregation, so old versions are dropped before the shuffle.
    """
    require_columns(
        "the cell table",
        cells_df,
        ["row_key", "col_family", "qualifier", "version_ms", "cell_value"],
    )
    pivot_values = [name for name in qualifiers if name.lower() != ROW_KEY]
    if not pivot_values:
        raise ConfigError("name at least one qualifier besides the row key")
    qualifier = col("qualifier")
    latest_cols = [
        max_by("cell_value", when(qualifier == q, col("version_ms"))).alias(q)
        for q in pivot_values
    ]
    filtered_df = cells_df.filter(
        (col("col_family") == family) & qualifier.isin(pivot_values)
    )
    return filtered_df.groupBy(col("row_key").alias(ROW_KEY)).agg(*latest_cols)
