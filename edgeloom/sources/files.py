"""Readers for Parquet, ORC, CSV, JSON Lines and text files."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    nullif,
    split,
    struct,
)
from pyspark.sql.types import StringType, StructField, StructType

from edgeloom.functions.columns import field, with_columns_evaluated_once
from edgeloom.functions.json_records import decode_json, decode_typed_json
from edgeloom.model import POSITION
from edgeloom.runtime.settings import find_column

# Spark reads any CSV field equal to `nullValue` as null, which by default includes quoted empty
# strings. With a sentinel that does not occur in text, only unquoted empty fields are null.
_NULL_MARKER = "\ufdd0null\ufdd0"


def with_position(df: DataFrame) -> DataFrame:
    """Add a `_position` column that orders records by file path, then by position within the file."""
    row_id = monotonically_increasing_id().alias("place")
    return df.withColumn(
        POSITION, struct("_metadata.file_path", "_metadata.file_block_start", row_id)
    )


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet files."""
    return spark.read.parquet(path)


def read_orc(spark: SparkSession, path: str) -> DataFrame:
    """Read ORC files."""
    return spark.read.orc(path)


def csv_reader(
    spark: SparkSession,
    delimiter: str,
    header: bool,
    quote: str = '"',
    multi_line: bool = False,
) -> DataFrameReader:
    """Return a CSV reader that parses unquoted empty fields as null and quoted ones as empty strings."""
    options = {
        "sep": delimiter,
        "header": header,
        "quote": quote,
        "escape": quote,
        "multiLine": multi_line,
    }
    return spark.read.options(nullValue=_NULL_MARKER, **options)


def read_csv(
    spark: SparkSession,
    path: str,
    delimiter: str = ",",
    header: bool = False,
    fields: Sequence[str] | None = None,
    quote: str = '"',
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with every column as a string.

    With a `header`, `fields` selects columns by name; an unknown name raises `ConfigError`, and
    mismatched headers across files fail the job. Without one, `fields` names the leading
    columns, which default to _c0, _c1 and so on. An empty `quote` disables quoting.
    `multi_line` allows line breaks inside quotes, but each file is then read by a single task.
    """
    if fields and not quote and not header:
        return _split_lines(spark, path, delimiter, fields)
    reader = csv_reader(spark, delimiter, header, quote, multi_line)
    if header:
        df = reader.csv(path, enforceSchema=False)
        selected_cols = [
            field(find_column(path, df.schema, name).name).alias(name)
            for name in fields or []
        ]
        return df.select(*selected_cols) if selected_cols else df
    if fields:
        reader = reader.schema(
            StructType([StructField(name, StringType()) for name in fields])
        )
    return reader.csv(path)


def _split_lines(
    spark: SparkSession, path: str, delimiter: str, fields: Sequence[str]
) -> DataFrame:
    """Read unquoted CSV. Unlike Spark's parser, this preserves blank lines and the raw `_line` for quarantine."""
    parts = split("_line", re.escape(delimiter), len(fields) + 1)
    lines_df = with_columns_evaluated_once(
        spark.read.text(path).withColumnRenamed("value", "_line"), {"_parts": parts}
    )
    field_cols = {
        name: nullif(get("_parts", index), lit("")) for index, name in enumerate(fields)
    }
    return lines_df.withColumns(field_cols).drop("_parts")


def read_json(
    spark: SparkSession,
    path: str,
    fields: Sequence[str] | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Read JSON Lines files.

    With `fields`, lines are strictly parsed into string columns (see `decode_json`), which suits untrusted
    input. Otherwise blank lines are skipped and values are typed by `schema`, which is inferred in an
    extra pass if omitted. In both modes, malformed lines get a `_reason` and are preserved in `_line`.
    """
    lines_df = spark.read.text(path).withColumnRenamed("value", "_line")
    if fields:
        return decode_json(lines_df, "_line", fields)
    json_schema = (
        StructType.fromDDL(schema)
        if schema
        else spark.read.json(path, mode="DROPMALFORMED").schema
    )
    return decode_typed_json(
        lines_df.filter(col("_line").rlike(r"\S")), "_line", json_schema
    )


def read_text(
    spark: SparkSession,
    path: str,
    fields: Mapping[str, str] | None = None,
    parse: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Read the non-empty lines of text files into a `line` column, with optional custom parsing.

    `fields` maps column names to SQL expressions over `line`; `parse` applies an arbitrary transformation.
    """
    lines_df = (
        spark.read.text(path).withColumnRenamed("value", "line").filter("line != ''")
    )
    df = lines_df.withColumns({name: expr(sql) for name, sql in (fields or {}).items()})
    return parse(df) if parse else df
