"""Helpers for columns whose names come from a configuration or a file header."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct


def quote_name(name: str) -> str:
    """Quote an identifier with backticks for use in Spark SQL and graph statements."""
    return "`" + name.replace("`", "``") + "`"


def field(name: str) -> Column:
    """Return the column with this exact name, even if the name contains dots or spaces."""
    return col(quote_name(name))


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns that are evaluated once per row, however many downstream filters reference them.

    Predicate pushdown inlines a plain projection into every filter, but does not inline a generator.
    """
    return df.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )
