"""MinHash signatures of shingle sets (Broder, 1997)."""

import numpy as np

from edgeloom.llm.kernels.arrays import splitmix64, sizes_to_offsets
from edgeloom.llm.kernels.shingles import ShingleBags


def minhash(bags: ShingleBags, slots: int, seed: int) -> np.ndarray:
    """Return one signature row per text, with its minimum shingle hash under each of `slots` hash functions.

    The functions are `(a * x + b) mod 2^64 div 2^32` on 32-bit keys, a strongly universal family
    (Dietzfelbinger, 1996). The probability that two texts match in a slot approximates their Jaccard similarity.
    """
    hash_seeds = splitmix64(np.array([seed], np.uint64)) + np.arange(
        1, 2 * slots + 1, dtype=np.uint64
    )
    keys = bags.hashes >> 32
    starts = sizes_to_offsets(bags.sizes)
    min_hashes = np.empty((slots, len(starts)), np.uint64)
    permuted = np.empty_like(keys)
    for slot, (multiplier, increment) in enumerate(
        splitmix64(hash_seeds).reshape(slots, 2)
    ):
        np.multiply(keys, multiplier, out=permuted)
        permuted += increment
        min_hashes[slot] = np.minimum.reduceat(permuted, starts)
    return (min_hashes.T >> 32).astype("<u4")
