"""Read stored labels as flat tables, a property graph with numeric ids, or a weighted edge list.

Property types are widened for downstream compatibility: integers to bigint, floats to double,
and dates and times to string. `properties` selects all properties (None), a subset, or none (an
empty list); the other columns are pruned from the scan. `partitions` limits a scan to specific store
partitions, such as those `get_reader_partitions` assigns to one of several independent readers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, struct
from pyspark.sql.types import DateType, FloatType, IntegralType, TimestampNTZType

from edgeloom.algorithms.edges import DEFAULT_WEIGHT, join_vertex_attributes
from edgeloom.errors import ConfigError
from edgeloom.functions.columns import field
from edgeloom.functions.conversions import to_integer
from edgeloom.functions.property_types import is_string, get_storage_type
from edgeloom.functions.text import format_datetime
from edgeloom.model import RANK
from edgeloom.operators.unions import union_all
from edgeloom.store.graph import GraphStore
from edgeloom.store.label import StoredLabel

Names = Sequence[str] | None


def _widen_properties(label: StoredLabel, properties: Names) -> list[Column]:
    columns = []
    for name in label.schema.properties if properties is None else properties:
        if name not in label.schema.properties:
            raise ConfigError(f"{label.schema.name} has no property {name}")
        column = field(name)
        match get_storage_type(label.schema.properties[name]):
            case IntegralType():
                column = column.cast("bigint")
            case FloatType():
                column = column.cast("double")
            case DateType():
                column = column.cast("string")
            case TimestampNTZType():
                column = format_datetime(column)
        columns.append(column.alias(name))
    return columns


def _numeric_id(store: GraphStore, name: str) -> Column:
    if not is_string(store.id_type):
        return col(name)
    return coalesce(
        to_integer(col(name)),
        raise_error(concat(lit("not a numeric vertex id: "), name)),
    )


def scan_vertices(
    store: GraphStore,
    tag: str,
    properties: Names = None,
    partitions: Sequence[int] | None = None,
) -> DataFrame:
    """Read a tag as a string `_vertex_id` and its property columns."""
    label = store.tag(tag)
    return label.read(partitions).select(
        col("vid").cast("string").alias("_vertex_id"),
        *_widen_properties(label, properties),
    )


def scan_edges(
    store: GraphStore,
    edge_type: str,
    properties: Names = None,
    partitions: Sequence[int] | None = None,
) -> DataFrame:
    """Read an edge type as string `_src_id` and `_dst_id`, plus `_rank` and its property columns."""
    label = store.edge_type(edge_type)
    endpoints = [
        col(endpoint).cast("string").alias(f"_{endpoint}_id")
        for endpoint in ("src", "dst")
    ]
    return label.read(partitions).select(
        *endpoints, col(RANK).alias("_rank"), *_widen_properties(label, properties)
    )


def vertex_view(store: GraphStore, tag: str, properties: Names = None) -> DataFrame:
    """Read a tag as a numeric `id` and a `properties` struct."""
    label = store.tag(tag)
    properties_struct = struct(*_widen_properties(label, properties)).alias(
        "properties"
    )
    return label.read().select(_numeric_id(store, "vid").alias("id"), properties_struct)


def edge_view(store: GraphStore, edge_type: str, properties: Names = None) -> DataFrame:
    """Read an edge type as numeric `src` and `dst`, plus `edge_rank` and a `properties` struct."""
    label = store.edge_type(edge_type)
    endpoints = [
        _numeric_id(store, endpoint).alias(endpoint) for endpoint in ("src", "dst")
    ]
    return label.read().select(
        *endpoints,
        RANK,
        struct(*_widen_properties(label, properties)).alias("properties"),
    )


def triplets(
    store: GraphStore,
    tag: str,
    edge_type: str,
    vertex_properties: Names = None,
    edge_properties: Names = None,
) -> DataFrame:
    """Return `edge_view` with `src_properties` and `dst_properties`, which are null for missing vertices."""
    edges = edge_view(store, edge_type, edge_properties)
    return join_vertex_attributes(
        edges, vertex_view(store, tag, vertex_properties), "left"
    )


def weighted_edges(
    store: GraphStore,
    edge_types: Sequence[str],
    weights: Names = None,
    where: str | None = None,
) -> DataFrame:
    """Union edge types into a single `(edge_type, src, dst, edge_rank, weight)` edge list.

    `weights` lists the weight property of each edge type, in order. Null or missing weights default to 1.
    `where` is a SQL predicate applied to the stored rows of every edge type.
    """
    if not edge_types or (weights is not None and len(weights) != len(edge_types)):
        raise ConfigError(
            f"name one or more edge types with one weight each, not {edge_types} with {weights}"
        )
    edge_dfs = []
    for index, name in enumerate(edge_types):
        label = store.edge_type(name)
        weight_columns = [
            column.cast("double")
            for column in _widen_properties(
                label, weights[index : index + 1] if weights else []
            )
        ]
        weight = coalesce(*weight_columns, lit(DEFAULT_WEIGHT)).alias("weight")
        rows = label.read().filter(where) if where else label.read()
        edge_dfs.append(
            rows.select(lit(name).alias("edge_type"), *label.schema.key, weight)
        )
    return union_all(edge_dfs)
