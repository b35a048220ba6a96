"""Map-side combiner for strongly connected components: find the cycles within a slice of edges."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from edgeloom.kernels.slices import iter_slices


def _depth_first_search(
    num_vertices: int, src: np.ndarray, dst: np.ndarray, starts: list[int]
) -> tuple[list[int], list[int]]:
    """Return the vertices in DFS postorder and the root of each vertex's search tree."""
    order = np.argsort(src)
    targets = dst[order].tolist()
    offsets = np.searchsorted(src[order], np.arange(num_vertices + 1)).tolist()
    next_edge = offsets[:-1]
    roots = [-1] * num_vertices
    postorder = []
    for start in starts:
        if roots[start] >= 0:
            continue
        roots[start], stack = start, [start]
        while stack:
            vertex = stack[-1]
            if next_edge[vertex] == offsets[vertex + 1]:
                postorder.append(stack.pop())
                continue
            target = targets[next_edge[vertex]]
            next_edge[vertex] += 1
            if roots[target] < 0:
                roots[target] = start
                stack.append(target)
    return postorder, roots


def strong_roots(
    batches: Iterator[pa.RecordBatch], slice_rows: int
) -> Iterator[pa.RecordBatch]:
    """Run Kosaraju's algorithm on each slice of about `slice_rows` edges and yield `(id, root)`."""
    for edges in iter_slices(batches, slice_rows):
        endpoints = pa.chunked_array(edges["src"].chunks + edges["dst"].chunks)
        vertices = pc.unique(endpoints)
        src, dst = pc.index_in(endpoints, vertices).to_numpy().reshape(2, -1)
        postorder, _ = _depth_first_search(
            len(vertices), src, dst, list(range(len(vertices)))
        )
        _, roots = _depth_first_search(len(vertices), dst, src, postorder[::-1])
        yield from pa.table({"id": vertices, "root": vertices.take(roots)}).to_batches()
