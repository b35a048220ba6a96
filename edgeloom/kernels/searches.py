"""Batched breadth-first search from the sources of many small regions."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from edgeloom.kernels.slices import iter_slices

# Sources are batched until their regions total about this many edges.
_EDGES_PER_BATCH = 500_000


class SearchBatch(NamedTuple):
    """The disjoint union of several searches, in which each node is a (source, vertex) pair.

    `hop` is each node's distance from its source. `steps` holds the outgoing edges of each BFS
    level as three arrays: their row indices in the table, their src nodes and their dst nodes.
    """

    hop: np.ndarray
    steps: list[tuple[np.ndarray, np.ndarray, np.ndarray]]


class _RegionAdjacency:
    """Adjacency lists for a set of regions, indexed by local vertex: a (region, vertex) pair."""

    def __init__(self, rows: pa.Table):
        endpoints = pa.chunked_array(rows["id"].chunks + rows["to"].chunks)
        self.ids = pc.unique(endpoints)
        self._region = np.unique(rows["region"].to_numpy(), return_inverse=True)[1]
        keys = (
            np.tile(self._region, 2) * len(self.ids)
            + pc.index_in(endpoints, self.ids).to_numpy()
        )
        local_vertices, local_endpoints = np.unique(keys, return_inverse=True)
        self._near, self._far = local_endpoints.reshape(2, -1)
        vertex_regions, self.vertex = np.divmod(local_vertices, len(self.ids))
        self._width = np.bincount(vertex_regions)
        edge_rows = np.flatnonzero(self._near != self._far)
        self._links = edge_rows[np.argsort(self._near[edge_rows], kind="stable")]
        self._degree = np.bincount(self._near[edge_rows], minlength=len(local_vertices))
        self._links_end = np.cumsum(self._degree)

    def source_rows(self) -> list[np.ndarray]:
        """Return the row indices of the sources, split into batches of bounded cost."""
        sources = np.flatnonzero(self._near == self._far)
        batch_ids = (
            np.cumsum(np.bincount(self._region)[self._region[sources]])
            // _EDGES_PER_BATCH
        )
        return np.split(sources, np.flatnonzero(np.diff(batch_ids)) + 1)

    def search(
        self, sources: np.ndarray, hops: int
    ) -> tuple[SearchBatch, np.ndarray, np.ndarray]:
        """Run BFS from the given source rows. Return the searches and each node's source row and vertex index."""
        # Each source has one slot per vertex in its region, which stores the node id once visited.
        slots_end = np.cumsum(self._width[self._region[sources]])
        slot_offsets = slots_end - np.cumsum(self._width)[self._region[sources]]
        node_ids = np.full(slots_end[-1], -1)
        source_idx = np.arange(len(sources))
        frontier = self._near[sources]
        num_nodes = len(sources)
        node_ids[slot_offsets + frontier] = source_idx
        levels = [(source_idx, frontier, np.zeros_like(source_idx))]
        steps = []
        while len(steps) < hops and len(frontier):
            out_degree = self._degree[frontier]
            parent_idx = np.repeat(np.arange(len(frontier)), out_degree)
            edge_rows = self._links[
                np.arange(len(parent_idx))
                + (self._links_end[frontier] - np.cumsum(out_degree))[parent_idx]
            ]
            slots = slot_offsets[source_idx][parent_idx] + self._far[edge_rows]
            discovered = np.flatnonzero(node_ids[slots] < 0)
            discovered = discovered[np.unique(slots[discovered], return_index=True)[1]]
            node_ids[slots[discovered]] = num_nodes + np.arange(len(discovered))
            steps.append(
                (edge_rows, num_nodes - len(frontier) + parent_idx, node_ids[slots])
            )
            source_idx = source_idx[parent_idx[discovered]]
            frontier = self._far[edge_rows[discovered]]
            num_nodes = num_nodes + len(discovered)
            levels.append((source_idx, frontier, np.full(len(discovered), len(steps))))
        source_idx, frontier, hop = map(np.concatenate, zip(*levels))
        return SearchBatch(hop, steps), sources[source_idx], self.vertex[frontier]


def sum_over_sources(
    batches: Iterator[pa.RecordBatch],
    slice_rows: int,
    hops: int,
    measure: Callable[[SearchBatch, pa.Table], np.ndarray],
    factors: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Yield per-vertex partial sums of `measure` across searches, weighted by each of the source's `factors`.

    Input rows `(region, id, to)` must be sorted by region. A row with `id == to` marks a source.
    Rows are processed in slices of about `slice_rows`, without splitting a region.
    """
    for rows in iter_slices(batches, slice_rows, "region"):
        rows = rows.combine_chunks()
        adjacency = _RegionAdjacency(rows)
        factor_values = {name: rows[name].to_numpy() for name in factors}
        totals = {name: np.zeros(len(adjacency.ids)) for name in factors}
        for sources in adjacency.source_rows():
            searches, source_rows, vertex_idx = adjacency.search(sources, hops)
            scores = measure(searches, rows)
            for name in factors:
                totals[name] += np.bincount(
                    vertex_idx,
                    scores * factor_values[name][source_rows],
                    len(adjacency.ids),
                )
        is_nonzero = np.any(list(totals.values()), axis=0)
        yield from pa.table({"id": adjacency.ids, **totals}).filter(
            is_nonzero
        ).to_batches()
