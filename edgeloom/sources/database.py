"""JDBC source for relational databases."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from edgeloom.errors import ConfigError
from edgeloom.runtime.settings import at_least
from edgeloom.sources.tables import run_sql

_FETCH_SIZE = 10_000


def read_database(
    spark: SparkSession,
    url: str,
    table: str | None = None,
    query: str | None = None,
    user: str | None = None,
    password: str | None = None,
    split_by: str | None = None,
    connections: int = 8,
    sql: str | None = None,
    options: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Read a database `table`, or the result of a `query`, over JDBC.

    `split_by` is a numeric, date or timestamp partition column whose range is split across `connections`
    parallel reads. The outer partitions are unbounded and one includes nulls, so no row is lost or
    duplicated. `sql` is a Spark SQL query to run on the loaded table. `options` are passed to the JDBC reader.
    """
    if not str(url).startswith("jdbc:"):
        raise ConfigError("the database url must start with jdbc:")
    if bool(table) == bool(query):
        raise ConfigError("a database source needs exactly one of table and query")
    if (user is None) != (password is None):
        raise ConfigError("a database source needs both user and password, or neither")
    if sql and not table:
        raise ConfigError(
            "sql reshapes a table; a query is already answered by the database"
        )
    at_least("connections", connections, 1)

    credentials = {} if user is None else {"user": user, "password": password}
    jdbc_options = {
        "url": url,
        "fetchsize": _FETCH_SIZE,
        "preferTimestampNTZ": True,
        **credentials,
        **(options or {}),
    }
    relation = table or f"({query}) answer"
    if split_by and connections > 1:
        bounds_query = f"(SELECT MIN({split_by}) AS low, MAX({split_by}) AS high FROM {relation}) extremes"
        lower, upper = spark.read.load(
            format="jdbc", dbtable=bounds_query, **jdbc_options
        ).first()
        if lower is not None:
            jdbc_options.update(
                partitionColumn=split_by,
                lowerBound=lower,
                upperBound=upper,
                numPartitions=connections,
            )
    df = spark.read.load(format="jdbc", dbtable=relation, **jdbc_options)
    return run_sql(spark, sql, {table.rpartition(".")[2]: df}) if sql else df
