"""Unions of any number of DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union one or more DataFrames by column name, optionally filling missing columns with null."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)
