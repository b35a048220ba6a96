"""Map-side combiner for connected components: contract a slice of edges to star graphs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from edgeloom.kernels.slices import iter_slices


def _find_min_roots(num_vertices: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest vertex index in each vertex's connected component."""
    roots = np.arange(num_vertices)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots


def _contract_to_stars(edges: pa.Table) -> list[pa.RecordBatch]:
    endpoints = pa.chunked_array(edges["src"].chunks + edges["dst"].chunks)
    vertices = pc.unique(endpoints)
    vertex_idx = pc.index_in(endpoints, vertices).to_numpy()
    priority = np.empty(len(vertices), np.int64)
    priority[vertex_idx] = np.concatenate(
        [edges["src_priority"].to_numpy(), edges["dst_priority"].to_numpy()]
    )
    order = np.argsort(priority)
    endpoint_ranks = np.argsort(order)[vertex_idx]
    roots = _find_min_roots(
        len(vertices), endpoint_ranks[: len(edges)], endpoint_ranks[len(edges) :]
    )
    sorted_vertices = vertices.take(order)
    return pa.table(
        {"id": sorted_vertices, "root": sorted_vertices.take(roots)}
    ).to_batches()


def contract_to_stars(
    batches: Iterator[pa.RecordBatch], slice_rows: int
) -> Iterator[pa.RecordBatch]:
    """Map every vertex to its connected component's root within each slice of about `slice_rows` edges.

    The root is the component's vertex with the lowest priority value. Memory usage is bounded by
    the slice size, regardless of how many edges the task receives.
    """
    for edges in iter_slices(batches, slice_rows):
        yield from _contract_to_stars(edges)
