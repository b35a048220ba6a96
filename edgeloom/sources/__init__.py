"""Data sources, each selected and configured by a config section.

`{"type": "csv", "path": ...}` calls the reader for that type with the remaining entries as keyword
arguments. Every source also accepts `where`, a SQL filter predicate, and `distinct_on`,
the columns to deduplicate on. Neither option hides malformed lines.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from edgeloom.model import REASON
from edgeloom.runtime.settings import call_with_settings, parse_choice
from edgeloom.sources import database, files, streams, tables
from edgeloom.sources.cells import pivot_cells

SourceConfig = Mapping[str, Any]


def _read_dataframe(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Return a user-supplied batch or streaming DataFrame unchanged."""
    return rows


def _read_sql(
    spark: SparkSession, sql: str, named: Mapping[str, SourceConfig] | None = None
) -> DataFrame:
    """Run a SQL query against the session catalog and any additional `named` sources."""
    return tables.run_sql(
        spark,
        sql,
        {name: read_source(spark, source) for name, source in (named or {}).items()},
    )


def _read_cells(
    spark: SparkSession, cells: SourceConfig, family: str, qualifiers: Sequence[str]
) -> DataFrame:
    """Read the cells of a wide-column table and pivot them into rows."""
    return pivot_cells(read_source(spark, cells), family, qualifiers)


FILE_READERS = {
    "parquet": files.read_parquet,
    "orc": files.read_orc,
    "csv": files.read_csv,
    "json": files.read_json,
    "text": files.read_text,
}
MESSAGE_READERS = {
    "kafka": streams.read_kafka,
    "pulsar": streams.read_pulsar,
    "message_files": streams.read_message_files,
}
JSON_READERS = ("json", *MESSAGE_READERS)
STREAM_READERS = {**MESSAGE_READERS, "file_stream": streams.read_file_stream}
_READERS = {
    **FILE_READERS,
    **STREAM_READERS,
    "sql": _read_sql,
    "hive": _read_sql,
    "jdbc": database.read_database,
    "mysql": database.read_database,
    "clickhouse": database.read_database,
    "table": tables.read_table,
    "cells": _read_cells,
    "dataframe": _read_dataframe,
}


def source_type(config: SourceConfig) -> str:
    """Validate the source type and return it in lowercase."""
    return parse_choice("source", config, _READERS)[0]


def read_source(
    spark: SparkSession, config: SourceConfig, positions: bool = False
) -> DataFrame:
    """Read the configured source. If `positions` is set, file sources also get a `_position` column."""
    reader_type, settings = parse_choice("source", config, _READERS)
    condition = settings.pop("where", None)
    dedup_cols = settings.pop("distinct_on", None)
    df = call_with_settings(
        f"the {reader_type} source", _READERS[reader_type], settings, spark
    )
    flags_malformed = reader_type == "json"
    if condition:
        df = df.filter(
            expr(condition) | col(REASON).isNotNull() if flags_malformed else condition
        )
    if positions and reader_type in FILE_READERS:
        df = files.with_position(df)
    if dedup_cols and flags_malformed:
        malformed_line = when(col(REASON).isNotNull(), col("_line"))
        return (
            df.withColumn("_fault", malformed_line)
            .dropDuplicates([*dedup_cols, "_fault"])
            .drop("_fault")
        )
    return df.dropDuplicates(list(dedup_cols)) if dedup_cols else df
