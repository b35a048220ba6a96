"""Shared DataFrame helpers for corpus operators: adding columns safely and choosing join strategies by size."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    floor,
    get,
    lit,
    log2,
    sequence,
    sha2,
    shiftright,
    size,
    struct,
    substring,
    transform,
    unhex,
)

from edgeloom.functions.columns import field
from edgeloom.runtime.lineage import materialize, run_with_metrics
from edgeloom.runtime.session import set_default, enable_skew_join_optimization

Outputs = Callable[[Column], Mapping[str, Column]]

# Maximum measured table size for a broadcast join.
BROADCAST_BYTES = 32 << 20
_ROW_BYTES = 64

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MB, unless the user has already configured a size.

    Each task holds several off-heap copies of a batch, and larger batches are no faster.
    """
    set_default(spark, _ARROW_BATCH_BYTES_KEY, "8m")


def text_or_empty(name: str) -> Column:
    """Cast the named column to string, replacing nulls with empty strings."""
    return coalesce(field(name).cast("string"), lit(""))


def digest(text: Column) -> Column:
    """Return a 128-bit hash of the text. The collision risk is negligible even for a trillion texts."""
    return unhex(substring(sha2(text, 256), 1, 32))


def uniform(draw: Column) -> Column:
    """Map a 64-bit hash to a number in [0, 1), preserving order."""
    return (shiftright(draw, 12) + 2**51) / 2**52


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, however often `body` uses it, even within a loop over an array."""
    return transform(array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan over an array of counts in O(log n) passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc, lambda value, i: combine(value, coalesce(get(acc, i - stride), lit(0)))
        )

    return let(
        values,
        lambda arr: aggregate(sequence(lit(0), floor(log2(size(arr)))), arr, scan_step),
    )


def _get_unused_column_name(rows: DataFrame) -> str:
    return "_" * (1 + max(map(len, rows.columns)))


def with_derived_columns(rows: DataFrame, value: Column, outputs: Outputs) -> DataFrame:
    """Add the columns that `outputs` derives from `value`, overwriting existing columns with the same names."""
    temp_column = _get_unused_column_name(rows)
    return (
        rows.withColumn(temp_column, value)
        .withColumns(dict(outputs(col(temp_column))))
        .drop(temp_column)
    )


def with_lookup_columns(
    rows: DataFrame, key: Column, table: DataFrame, outputs: Outputs
) -> DataFrame:
    """Left join `table` on its `key` column and add columns as in `with_derived_columns`.

    `outputs` receives the matched row's non-key columns as a struct, or null if there is no match.
    """
    name = _get_unused_column_name(rows)
    lookup_df = table.select(
        col("key").alias(f"{name}key"), struct(*table.drop("key").columns).alias(name)
    )
    joined_df = rows.join(lookup_df, key == col(f"{name}key"), "left")
    return joined_df.withColumns(dict(outputs(col(name)))).drop(name, f"{name}key")


def materialize_lookup_table(
    df: DataFrame,
    variable_bytes: Column | int = 0,
    write: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Materialize the smaller side of a join, adding a broadcast hint if it fits within `BROADCAST_BYTES`.

    `variable_bytes` is the size of a row's strings and arrays. A larger table is shuffled. Because
    it is read from files, adaptive query execution can split the join's skewed partitions.
    """
    table, metrics = run_with_metrics(
        write, df, size=F.sum(lit(variable_bytes) + _ROW_BYTES)
    )
    if (metrics["size"] or 0) <= BROADCAST_BYTES:
        return broadcast(table)
    enable_skew_join_optimization(table.sparkSession)
    return table
