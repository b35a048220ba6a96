"""Exact top-k search on vertically partitioned vectors (de Vries et al., 2002)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from edgeloom.llm.kernels.arrays import groups

_QUERIES_PER_STEP = 128
_CANDIDATES_PER_STEP = 1024
# Below this fraction of unpruned pairs, gathering them by index is faster than a dense matrix product.
_COMPACTION_THRESHOLD = 0.03
# Bounds are relaxed by this fraction of the maximum possible score, which far exceeds any rounding error.
_PRUNING_TOLERANCE = 1e-9


class VerticalLayout(NamedTuple):
    """Vectors stored as one matrix per dimension block, with the norm of the dimensions remaining after each block."""

    blocks: list[np.ndarray]
    remaining: np.ndarray
    mass: np.ndarray


def to_vertical_layout(
    vectors: np.ndarray, dimension_blocks: list[np.ndarray]
) -> VerticalLayout:
    """Partition vectors into dimension blocks and precompute their remaining norms and total squared norms."""
    blocks = [
        np.ascontiguousarray(vectors[:, dimensions], np.float64)
        for dimensions in dimension_blocks
    ]
    squared_norms = np.array(
        [
            *(np.einsum("ij,ij->i", block, block) for block in blocks),
            np.zeros(len(vectors)),
        ]
    )
    suffix_sums = np.cumsum(squared_norms[::-1], axis=0)[::-1]
    return VerticalLayout(blocks, np.sqrt(suffix_sums[1:]), suffix_sums[0])


def prune_candidate_pairs(
    queries: VerticalLayout,
    candidates: VerticalLayout,
    top_gains: np.ndarray,
    euclidean: bool,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, candidate index and gain of each pair that could enter the query's top k.

    `top_gains` holds each query's best gains so far, in descending order. The gain is the inner product,
    minus half the candidate's squared norm if `euclidean`. By the Cauchy-Schwarz inequality, the
    remaining dimensions contribute at most the product of their norms.
    """
    slack = _PRUNING_TOLERANCE * (
        np.sqrt(queries.mass * candidates.mass.max())
        + euclidean * candidates.mass.max()
    )
    cutoff = top_gains[:, -1] - slack
    k = top_gains.shape[1]
    gains = (
        np.zeros((len(top_gains), len(candidates.mass)))
        - euclidean * candidates.mass / 2
    )
    for block in range(len(queries.blocks)):
        gains += queries.blocks[block] @ candidates.blocks[block].T
        residual_bound = np.outer(queries.remaining[block], candidates.remaining[block])
        if np.isinf(top_gains[:, -1]).any() and gains.shape[1] > k:
            # Use k + 1 because one candidate may be a self-match.
            cutoff = np.maximum(
                cutoff,
                np.partition(gains - residual_bound, -k - 1, axis=1)[:, -k - 1] - slack,
            )
        is_active = gains + residual_bound >= cutoff[:, None]
        if np.count_nonzero(is_active) < _COMPACTION_THRESHOLD * is_active.size:
            break

    query_idx, candidate_idx = np.nonzero(is_active)
    gain = gains[query_idx, candidate_idx]
    for i in range(block + 1, len(queries.blocks)):
        gain += np.einsum(
            "ij,ij->i",
            queries.blocks[i][query_idx],
            candidates.blocks[i][candidate_idx],
        )
        is_active = (
            gain
            + queries.remaining[i][query_idx] * candidates.remaining[i][candidate_idx]
            >= cutoff[query_idx]
        )
        query_idx = query_idx[is_active]
        candidate_idx = candidate_idx[is_active]
        gain = gain[is_active]
    return query_idx, candidate_idx, gain


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to the length of the longest."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), max(1, lengths.max())), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _iter_candidate_batches(rows: np.ndarray, ids: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of candidate row indices with no duplicate ids within a batch."""
    while len(rows):
        _, first_idx = np.unique(ids[rows], return_index=True)
        yield from np.array_split(
            rows[first_idx], -(-len(first_idx) // _CANDIDATES_PER_STEP)
        )
        rows = np.delete(rows, first_idx)


def _search_tile(
    tile: pa.Table, k: int, euclidean: bool, skip_own: bool, width: int
) -> Iterator[pa.RecordBatch]:
    vectors = _to_padded_matrix(tile["vector"].combine_chunks())
    is_query = tile["is_query"].to_numpy()
    if is_query.all() or not is_query.any():
        return
    ids = pc.rank(tile["id"], tiebreaker="dense").to_numpy()
    # Process dimensions with the largest sum of squares first so that the bounds tighten early.
    dimension_order = np.argsort(-np.square(vectors, dtype=np.float64).sum(axis=0))
    layout = np.split(dimension_order, range(width, len(dimension_order), width))
    candidate_batches = [
        (rows, to_vertical_layout(vectors[rows], layout))
        for rows in _iter_candidate_batches(np.flatnonzero(~is_query), ids)
    ]

    for query_rows in np.array_split(
        np.flatnonzero(is_query), -(-is_query.sum() // _QUERIES_PER_STEP)
    ):
        queries = to_vertical_layout(vectors[query_rows], layout)
        top_gains = np.full((len(query_rows), k), -np.inf)
        results = [
            np.empty(0, dtype)
            for dtype in (np.int64, np.int64, np.float64, vectors.dtype)
        ]
        for rows, candidates in candidate_batches:
            query_idx, candidate_idx, gain = prune_candidate_pairs(
                queries, candidates, top_gains, euclidean
            )
            is_eligible = (ids[query_rows[query_idx]] != ids[rows[candidate_idx]]) | (
                not skip_own
            )
            query_idx = query_idx[is_eligible]
            row = rows[candidate_idx[is_eligible]]
            gain = gain[is_eligible]
            # Rescore the remaining pairs in the vectors' original dtype to keep integer scores exact.
            left = vectors[query_rows[query_idx]]
            right = vectors[row]
            score = (
                np.square(left - right).sum(axis=1)
                if euclidean
                else (left * right).sum(axis=1)
            )
            query_idx, row, gain, score = results = list(
                map(np.concatenate, zip(results, (query_idx, row, gain, score)))
            )
            order = np.lexsort((ids[row], score if euclidean else -score, query_idx))
            rank = np.arange(len(order)) - np.searchsorted(
                query_idx[order], query_idx[order]
            )
            query_idx, row, gain, score = results = [
                values[order[rank < k]] for values in results
            ]
            top_gains[query_idx, rank[rank < k]] = gain
        matches = {
            "query_id": tile["id"].take(query_rows[query_idx]),
            "id": tile["id"].take(row),
            "score": score,
        }
        yield from pa.table(matches).to_batches()


def search_tiles(
    batches: Iterator[pa.RecordBatch],
    k: int,
    euclidean: bool,
    skip_own: bool,
    block_dimensions: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top `k` candidates per tile, given `(tile, is_query, id, vector)` rows."""
    for _, tile in groups(batches, "tile"):
        yield from _search_tile(tile, k, euclidean, skip_own, block_dimensions)
