"""Word shingles as 64-bit hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from edgeloom.llm.kernels.arrays import ranges, splitmix64, sizes_to_offsets

_POSITION_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class ShingleBags(NamedTuple):
    """Flattened shingle multisets: each text's distinct shingle hashes, their counts, and the number per text."""

    hashes: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in order, and the word count of each text."""
    tokenized = pc.utf8_split_whitespace(texts)
    words = tokenized.flatten().dictionary_encode()
    vocabulary = (
        pc.utf8_lower(words.dictionary).cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    vocab_idx = words.indices.to_numpy()
    # Leading or trailing whitespace produces an empty token.
    is_nonempty = (vocabulary != b"")[vocab_idx]
    text_idx = np.repeat(np.arange(len(texts)), tokenized.value_lengths().to_numpy())
    return hashes[vocab_idx[is_nonempty]], np.bincount(
        text_idx[is_nonempty], minlength=len(texts)
    )


def build_shingle_bags(texts: pa.Array, width: int) -> ShingleBags:
    """Count each text's shingles of `width` lowercased words. A shorter or empty text produces a single shingle."""
    word_hashes, word_counts = _hash_words(texts)
    padded_starts = sizes_to_offsets(word_counts + width)
    padded = np.zeros(len(word_hashes) + width * len(texts), np.uint64)
    padded[ranges(padded_starts, word_counts)] = word_hashes
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        window_hashes *= _POSITION_FACTOR
        window_hashes += padded[offset : offset + len(window_hashes)]

    sizes = np.maximum(word_counts - width + 1, 1)
    hashes = splitmix64(window_hashes[ranges(padded_starts, sizes)])
    starts = sizes_to_offsets(sizes)
    for text_hashes in np.split(hashes, starts[1:]):
        text_hashes.sort()
    is_first = np.append(True, hashes[1:] != hashes[:-1])
    is_first[starts] = True
    first_idx = np.flatnonzero(is_first)
    return ShingleBags(
        hashes[first_idx],
        np.diff(first_idx, append=len(hashes)),
        np.add.reduceat(is_first, starts),
    )


def to_set_elements(bags: ShingleBags, weighted: bool) -> tuple[np.ndarray, np.ndarray]:
    """Convert shingle bags to sets, returning the flattened elements and the text index of each.

    If `weighted`, each occurrence of a shingle becomes a distinct element, which preserves multiset overlap.
    """
    text_idx = np.repeat(np.arange(len(bags.sizes)), bags.sizes)
    if weighted:
        return ranges(bags.hashes.view(np.int64), bags.counts).view(
            np.uint64
        ), np.repeat(text_idx, bags.counts)
    return bags.hashes, text_idx
