"""Compute the fraction of each text's shingles that are exclusive to its label.

Two texts with Jaccard similarity t each share at least a fraction t of their shingles. A text whose
exclusive fraction exceeds 1 - t therefore cannot match another label, however common its other shingles are.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from edgeloom.llm.kernels.arrays import (
    split_to_binary,
    groups,
    find_run_starts,
    iter_text_chunks,
)
from edgeloom.llm.kernels.shingles import to_set_elements, build_shingle_bags

# A claim is an inverted index posting: an element, a text containing it, and its fraction (`share`) of that text.
_CLAIM = np.dtype(
    [("element", "<u8"), ("label", "<i8"), ("node", "<i8"), ("share", "<f8")]
)
_CONTESTED = -1
# Elements with more claims than this in one chunk are treated as shared. This is safe: it can only reduce pruning.
_MAX_CLAIMS = 8
_CHUNK_BYTES = 4 << 20


def _group_claims_by_element(
    claims: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each element's start offset, claim count and whether labels share it. Input must be sorted by element."""
    starts = find_run_starts(claims["element"])
    min_label, max_label = (
        ufunc.reduceat(claims["label"], starts) for ufunc in (np.minimum, np.maximum)
    )
    return (
        starts,
        np.diff(starts, append=len(claims)),
        (min_label != max_label) | (min_label == _CONTESTED),
    )


def stake_claims(
    batches: Iterator[pa.RecordBatch], width: int, weighted: bool, shards: int
) -> Iterator[pa.RecordBatch]:
    """Map `(node, label, text)` rows to packed `(shard, claims)` rows. Shared elements are emitted once per chunk."""
    for batch in batches:
        row_offset = 0
        for chunk in iter_text_chunks(batch["text"], _CHUNK_BYTES):
            elements, text_idx = to_set_elements(
                build_shingle_bags(chunk, width), weighted
            )
            order = np.argsort(elements)
            label, node = (
                batch[name].to_numpy()[row_offset + text_idx[order]]
                for name in ("label", "node")
            )
            claims = np.rec.fromarrays(
                [
                    elements[order],
                    label,
                    node,
                    1 / np.bincount(text_idx)[text_idx[order]],
                ],
                _CLAIM,
            )
            row_offset += len(chunk)

            starts, counts, is_shared = _group_claims_by_element(claims)
            is_shared |= counts > _MAX_CLAIMS
            claims["label"][starts[is_shared]] = _CONTESTED
            emit_mask = np.repeat(~is_shared, counts)
            emit_mask[starts] = True
            claims = claims[emit_mask]
            shard = ((claims["element"] >> 32) * shards >> 32).astype(np.int64)
            shard_starts = find_run_starts(shard)
            sizes = np.diff(shard_starts, append=len(shard)) * _CLAIM.itemsize
            yield pa.record_batch(
                {
                    "shard": shard[shard_starts],
                    "claims": split_to_binary(claims.view(np.uint8), sizes),
                }
            )


def settle_claims(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce `(shard, claims)` rows to each `node`'s per-shard `share` of elements exclusive to its label."""
    for _, shard in groups(batches, "shard"):
        claims = np.frombuffer(b"".join(shard["claims"].to_pylist()), _CLAIM)
        claims = claims[np.argsort(claims["element"])]
        _, counts, is_shared = _group_claims_by_element(claims)
        exclusive_claims = claims[np.repeat(~is_shared, counts)]
        nodes, inverse = np.unique(exclusive_claims["node"], return_inverse=True)
        yield pa.record_batch(
            {
                "node": nodes,
                "share": np.bincount(inverse, exclusive_claims["share"]).astype(float),
            }
        )
