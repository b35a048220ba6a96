"""Vectorized Brandes dependency accumulation over many small unweighted neighbourhoods."""

import numpy as np
import pyarrow as pa

from edgeloom.kernels.searches import SearchBatch


def hop_dependencies(
    searches: SearchBatch, rows: pa.Table, by_progress: bool
) -> np.ndarray:
    """Return each node's dependency: its share of the shortest paths from its source to downstream nodes.

    If `by_progress` is set, each contribution is scaled by the node's relative position along the path.
    """
    hop = searches.hop
    path_counts = (hop == 0).astype(float)
    downstream_sums = np.zeros(len(hop))
    dag_levels = []
    for distance, (_, src, dst) in enumerate(searches.steps):
        is_forward = hop[dst] > distance
        src, dst = src[is_forward], dst[is_forward]
        np.add.at(path_counts, dst, path_counts[src])
        dag_levels.append((1 / (distance + 1) if by_progress else 1, src, dst))
    for weight, src, dst in reversed(dag_levels):
        np.add.at(
            downstream_sums, src, weight / path_counts[dst] + downstream_sums[dst]
        )
    return path_counts * downstream_sums * (hop if by_progress else hop > 0)
