"""Vectorized Brandes dependency accumulation over many small weighted neighbourhoods."""

import numpy as np
import pyarrow as pa

from edgeloom.kernels.searches import SearchBatch


def _accumulate_path_sums(
    initial: np.ndarray, src: np.ndarray, dst: np.ndarray, multiplicity: np.ndarray
) -> np.ndarray:
    """Sum each DAG node's initial value and those of its ancestors, once per path and weighted by multiplicity."""
    total, delta = initial.copy(), initial
    while delta.any():
        delta = np.bincount(dst, (delta * multiplicity)[src], len(initial))
        total += delta
    return total


def length_dependencies(searches: SearchBatch, rows: pa.Table) -> np.ndarray:
    """Return each node's share of the minimum-`weight` paths from its source, summed over its copies."""
    edge_rows, src, dst = map(np.concatenate, zip(*searches.steps))
    weights = rows["weight"].take(edge_rows).to_numpy()
    is_source = searches.hop == 0
    multiplicity = np.ones(len(is_source))
    multiplicity[dst] = rows["to_copies"].take(edge_rows).to_numpy()
    # Interior nodes list all their edges. Boundary nodes only have incoming edges, so add the reverse ones.
    to_boundary = np.bincount(src, minlength=len(is_source))[dst] == 0
    src, dst = np.concatenate([src, dst[to_boundary]]), np.concatenate(
        [dst, src[to_boundary]]
    )
    weights = np.concatenate([weights, weights[to_boundary]])

    distance = np.where(is_source, 0.0, np.inf)
    while (
        is_shorter := (candidate_distance := distance[src] + weights) < distance[dst]
    ).any():
        np.minimum.at(distance, dst[is_shorter], candidate_distance[is_shorter])
    on_shortest_path = (candidate_distance == distance[dst]) & (
        distance[src] < distance[dst]
    )
    src = src[on_shortest_path]
    dst = dst[on_shortest_path]

    path_counts = _accumulate_path_sums(is_source.astype(float), src, dst, multiplicity)
    inverse_counts = np.divide(
        1.0, path_counts, out=np.zeros_like(path_counts), where=path_counts > 0
    )
    downstream_sums = np.bincount(
        src,
        (multiplicity * _accumulate_path_sums(inverse_counts, dst, src, multiplicity))[
            dst
        ],
        len(path_counts),
    )
    return ~is_source * multiplicity * path_counts * downstream_sums
