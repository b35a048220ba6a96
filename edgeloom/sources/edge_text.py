"""Parsing of weighted edges from delimited text lines."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, lit, size, split, when

from edgeloom.algorithms.edges import DEFAULT_WEIGHT
from edgeloom.functions.columns import field, with_columns_evaluated_once
from edgeloom.functions.conversions import to_decimal, to_integer
from edgeloom.model import REASON
from edgeloom.runtime.settings import at_least


def parse_edge_lines(
    lines_df: DataFrame,
    column: str = "line",
    separator: str = ",",
    weight_position: int | None = None,
    keep: Column | None = None,
    exponents: bool = False,
) -> DataFrame:
    """Parse each non-empty line, adding `status`, `src`, `dst`, `weight` and `_reason` columns.

    Lines are split without quote handling or trimming. The first two fields are the endpoints, and
    `weight_position` is the zero-based index of the weight; if omitted, the weight is 1. The status is the
    first match among too_few_fields, bad_id, bad_weight (these three also set `_reason`), filtered (the
    parsed edge fails the `keep` predicate) and ok. Edge columns are null unless the status is ok. Weights
    in scientific notation, such as 5.0E-4, are accepted only if `exponents` is set.
    """
    min_fields = (
        2
        if weight_position is None
        else at_least("weight_position", weight_position, 2) + 1
    )
    parts = split(field(column), re.escape(separator), min_fields + 1)
    split_df = with_columns_evaluated_once(
        lines_df.filter(field(column) != ""), {"_parts": parts}
    )
    edge_cols = {
        "src": to_integer(get("_parts", 0)),
        "dst": to_integer(get("_parts", 1)),
        "weight": lit(DEFAULT_WEIGHT),
    }
    if weight_position is not None:
        edge_cols["weight"] = to_decimal(
            get("_parts", weight_position), exponents=exponents
        )
    reason = (
        when(size("_parts") < min_fields, "too_few_fields")
        .when(col("src").isNull() | col("dst").isNull(), "bad_id")
        .when(col("weight").isNull(), "bad_weight")
    )
    status = lit("ok") if keep is None else when(keep, "ok").otherwise("filtered")
    df = with_columns_evaluated_once(split_df, edge_cols).withColumns(
        {REASON: reason, "status": coalesce(reason, status)}
    )
    return df.withColumns(
        {name: when(col("status") == "ok", col(name)) for name in edge_cols}
    ).drop("_parts")
