"""Read records from warehouse tables and SQL queries."""

from __future__ import annotations

import re
from collections.abc import Mapping
from decimal import Decimal
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from edgeloom.errors import ConfigError
from edgeloom.functions.columns import field, quote_name
from edgeloom.functions.conversions import DECIMAL_PATTERN, EXPONENT_PATTERN
from edgeloom.runtime.files import Folder, join_path

_FOLDER_FORMATS = ("parquet", "orc", "csv", "json")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def run_sql(
    spark: SparkSession, sql: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a SQL query against named DataFrames without modifying the session's temporary views."""
    if not tables:
        return spark.sql(sql)
    bindings = {f"table{index}": df for index, df in enumerate(tables.values())}
    ctes = ", ".join(
        f"{quote_name(name)} AS (SELECT * FROM {{{placeholder}}})"
        for name, placeholder in zip(tables, bindings)
    )
    query = sql.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} SELECT * FROM (\n{query}\n)", **bindings)


def find_latest_partition(spark: SparkSession, path: str, column: str) -> str | None:
    """Return the maximum value of a table's first partition column, or None if the table is empty.

    Only directory names are read. Values are compared numerically if they are all numeric, and
    otherwise in natural sort order, which orders dates and times chronologically.
    """
    table_dir = Folder(spark, path)
    partition_dirs = [name.partition("=") for name in table_dir.names()]
    if not table_dir.exists() or (
        partition_dirs and all(name != column for name, _, _ in partition_dirs)
    ):
        raise ConfigError(f"{path} has no partitions by {column}")
    values = [
        unquote(value)
        for name, _, value in partition_dirs
        if name == column and value != _NULL_PARTITION
    ]
    if all(
        re.fullmatch(f"{DECIMAL_PATTERN}(?:{EXPONENT_PATTERN})?", value)
        for value in values
    ):
        return max(values, key=Decimal, default=None)
    return max(values, key=_natural_sort_key)


def _natural_sort_key(text: str) -> list[str | int]:
    return [
        int(part) if index % 2 else part
        for index, part in enumerate(re.split("([0-9]+)", text))
    ]


def read_table(
    spark: SparkSession,
    name: str,
    format: str | None = None,
    path: str | None = None,
    options: Mapping[str, Any] | None = None,
    partition: Mapping[str, Any] | None = None,
    sql: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Read a table from the catalog or, if `format` is set, from any installed data source.

    `partition` maps partition columns to the values to read, and `sql` is a query that refers to
    the table by its `name`. Pass `schema` to read a table that has no files to infer a schema from.
    """
    reader, partition = spark.read.options(**(options or {})), partition or {}
    partition_dirs = [f"{column}={value}" for column, value in partition.items()]
    if format is None:
        df = reader.table(name)
    elif (
        path
        and partition_dirs
        and format.lower() in _FOLDER_FORMATS
        and Folder(spark, path).exists(*partition_dirs)
    ):
        # Load the partition directory directly to avoid listing files in all other partitions.
        df = reader.option("basePath", path).load(
            join_path(path, *partition_dirs), format, schema
        )
    else:
        df = reader.load(path, format, schema)
    for column, value in partition.items():
        df = df.filter(field(column) == value)
    return run_sql(spark, sql, {name.rpartition(".")[2]: df}) if sql else df
