"""A property graph stored as Parquet tables, one per label, read and written as DataFrames."""

from edgeloom.store.graph import GraphStore
from edgeloom.store.reader import (
    edge_view,
    scan_edges,
    scan_vertices,
    triplets,
    vertex_view,
    weighted_edges,
)
from edgeloom.store.writer import delete_vertices, write_edges, write_vertices

__all__ = [
    "GraphStore",
    "delete_vertices",
    "edge_view",
    "scan_edges",
    "scan_vertices",
    "triplets",
    "vertex_view",
    "weighted_edges",
    "write_edges",
    "write_vertices",
]
