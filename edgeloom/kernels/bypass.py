"""Bypass vertices within a slice of edges while preserving reachability, and restore them afterwards."""

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa

from edgeloom.kernels.slices import iter_slices

# A vertex with more edges than this is never bypassed.
_MAX_BYPASS_EDGES = 12

_BYPASS_SCHEMA = pa.schema(
    dict.fromkeys(["src", "dst", "bypassed", "slice", "step"], pa.int64())
)
_GROUP_SCHEMA = pa.schema({"id": pa.int64(), "root": pa.int64(), "pass": pa.int32()})


def _table(rows: list[tuple], schema: pa.Schema) -> list[pa.RecordBatch]:
    return pa.table(list(zip(*rows)), schema=schema).to_batches() if rows else []


def _bypass_slice(edges: pa.Table) -> list[tuple]:
    predecessors = defaultdict(set)
    successors = defaultdict(set)
    degrees = {}
    for src, dst, src_degree, dst_degree in zip(*edges.to_pydict().values()):
        successors[src].add(dst)
        predecessors[dst].add(src)
        degrees[src], degrees[dst] = src_degree, dst_degree
    # Only vertices with all their edges in this slice can be removed without affecting other tasks.
    candidates = {
        vertex
        for vertex, degree in degrees.items()
        if len(predecessors[vertex]) + len(successors[vertex]) == degree
    }
    worklist = sorted(candidates)
    slice_id = min(candidates, default=None)
    rows = []
    for step, vertex in enumerate(worklist):
        sources, targets = predecessors[vertex], successors[vertex]
        if vertex not in candidates or len(sources) + len(targets) > _MAX_BYPASS_EDGES:
            continue
        shortcuts = [
            (src, dst)
            for src in sources
            for dst in targets
            if src != dst and dst not in successors[src]
        ]
        if len(shortcuts) > len(sources) + len(targets):
            continue
        # A neighbour that is both a predecessor and a successor must be kept to preserve the cycle.
        candidates -= {vertex, *(sources & targets)}
        for src in predecessors.pop(vertex):
            successors[src].remove(vertex)
            rows.append((src, vertex, vertex, slice_id, step))
        for dst in successors.pop(vertex):
            predecessors[dst].remove(vertex)
            rows.append((vertex, dst, vertex, slice_id, step))
        for src, dst in shortcuts:
            successors[src].add(dst)
            predecessors[dst].add(src)
        worklist += sorted((sources | targets) & candidates)
    return rows + [
        (src, dst, None, None, None)
        for src, targets in successors.items()
        for dst in targets
    ]


def bypass_thin_vertices(
    batches: Iterator[pa.RecordBatch], slice_rows: int
) -> Iterator[pa.RecordBatch]:
    """Replace low-degree vertices with predecessor-to-successor shortcuts if the edge count does not grow.

    Input rows `(src, dst, src_count, dst_count)` carry global degrees. The output has the remaining
    edges, plus the edges each `bypassed` vertex had when it was removed, tagged with `slice` and `step`.
    """
    for edges in iter_slices(batches, slice_rows):
        yield from _table(_bypass_slice(edges), _BYPASS_SCHEMA)


def restore_groups(
    batches: Iterator[pa.RecordBatch], slice_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield `(id, root, pass)` for bypassed vertices with a predecessor and a successor in the same component.

    Input rows `(slice, bypassed, neighbour, precedes, root, pass)` must be sorted by slice, then step descending.
    """
    for table in iter_slices(batches, slice_rows, "slice"):
        restored, current_vertex, seen = {}, None, set()
        for _, vertex, neighbour, is_predecessor, *input_component in zip(
            *table.to_pydict().values()
        ):
            if vertex != current_vertex:
                current_vertex, seen = vertex, set()
            component = restored.get(neighbour) or tuple(input_component)
            seen.add((component, is_predecessor))
            if (component, not is_predecessor) in seen:
                restored[vertex] = component
        yield from _table(
            [(vertex, *component) for vertex, component in restored.items()],
            _GROUP_SCHEMA,
        )
