"""Text signature computation and exact similarity verification within a tile."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from edgeloom.llm.kernels.arrays import (
    split_to_binary,
    groups,
    find_run_starts,
    iter_text_chunks,
)
from edgeloom.llm.kernels.shingles import (
    ShingleBags,
    to_set_elements,
    build_shingle_bags,
)

Sketch = Callable[[ShingleBags, int, int], np.ndarray]

_MATRIX_COLUMNS = 2048
_LINKS_PER_BATCH = 65_536


def signatures(
    texts: pa.Array, sketch: Sketch, width: int, slots: int, seed: int
) -> pa.Array:
    """Return each text's signature as a binary value with four bytes per slot. Duplicate texts are hashed once."""
    encoded = texts.dictionary_encode(null_encoding="encode")
    sketches = [
        sketch(build_shingle_bags(chunk, width), slots, seed)
        for chunk in iter_text_chunks(encoded.dictionary)
    ]
    signature_matrix = np.concatenate([np.empty((0, slots), "<u4"), *sketches])
    return split_to_binary(
        signature_matrix[encoded.indices.to_numpy()], np.full(len(texts), slots)
    )


def compute_jaccard_matrix(bags: ShingleBags, weighted: bool) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities, on multisets if `weighted`. Only off-diagonal entries are valid."""
    elements, text_idx = to_set_elements(bags, weighted)
    num_texts = len(bags.sizes)
    sizes = np.bincount(text_idx)
    order = np.argsort(elements)
    doc_freqs = np.diff(find_run_starts(elements[order]), append=len(order))
    row = text_idx[order][np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    column = np.repeat(np.arange(len(doc_freqs)), doc_freqs)

    intersection_sizes = np.zeros((num_texts, num_texts))
    for start, stop in pairwise(
        [*find_run_starts(column // _MATRIX_COLUMNS), len(column)]
    ):
        incidence = np.zeros(
            (num_texts, min(_MATRIX_COLUMNS, len(doc_freqs))), np.float32
        )
        incidence[row[start:stop], column[start:stop] % _MATRIX_COLUMNS] = 1
        intersection_sizes += incidence @ incidence.T
    return intersection_sizes / (sizes[:, None] + sizes - intersection_sizes)


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """For each row of an adjacency matrix, return the lowest row index in its connected component."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def link_tiles(
    batches: Iterator[pa.RecordBatch], width: int, weighted: bool, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield edges connecting the labels of similar texts in each tile, given `(tile, label, text)` rows.

    A tile produces fewer edges than it has rows, regardless of how many pairs are similar.
    """

    def to_record_batch(pairs: set[tuple[int, int]]) -> pa.RecordBatch:
        return pa.record_batch(
            [pa.array(endpoints, pa.int64()) for endpoints in zip(*pairs)],
            ["src", "dst"],
        )

    edges = set()
    for _, tile in groups(batches, "tile"):
        is_similar = (
            compute_jaccard_matrix(
                build_shingle_bags(tile["text"].combine_chunks(), width), weighted
            )
            >= threshold
        )
        labels = tile["label"].to_numpy()
        root_labels = labels[_find_component_roots(is_similar)]
        edges.update(
            (src, dst)
            for src, dst in zip(root_labels.tolist(), labels.tolist())
            if src != dst
        )
        if len(edges) >= _LINKS_PER_BATCH:
            yield to_record_batch(edges)
            edges = set()
    if edges:
        yield to_record_batch(edges)
