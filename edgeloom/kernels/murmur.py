"""Vectorized MurmurHash2 (variant 64A) over a column of byte strings."""

import numpy as np
import pyarrow as pa

# MurmurHash64A constants, and the seed that graph servers use to hash string keys.
MULTIPLIER = np.uint64(0xC6A4A7935BD1E995)
SHIFT = np.uint64(47)
SEED = np.uint64(0xC70F6907)


def murmur64(keys: pa.Array) -> pa.Array:
    """Hash each byte string to a signed 64-bit integer, preserving nulls."""
    keys = keys.cast(pa.large_binary())
    _, offset_buffer, byte_buffer = keys.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        keys.offset : keys.offset + len(keys) + 1
    ]
    starts, lengths = offsets[:-1], np.diff(offsets)
    padded = (byte_buffer.to_pybytes() if byte_buffer else b"") + bytes(8)
    word_at = np.ndarray(len(padded) - 7, dtype="<u8", buffer=padded, strides=1)
    full_words, tail_bytes = np.divmod(lengths, 8)

    state = SEED ^ (lengths.astype(np.uint64) * MULTIPLIER)
    rows = np.arange(len(keys))
    for index in range(full_words.max(initial=0)):
        rows = rows[full_words[rows] > index]
        word = word_at[starts[rows] + 8 * index] * MULTIPLIER
        state[rows] = (
            state[rows] ^ ((word ^ (word >> SHIFT)) * MULTIPLIER)
        ) * MULTIPLIER

    tail_mask = (np.uint64(1) << (8 * tail_bytes).astype(np.uint64)) - np.uint64(1)
    tail = word_at[starts + 8 * full_words] & tail_mask
    state = np.where(tail_bytes > 0, (state ^ tail) * MULTIPLIER, state)
    state = (state ^ (state >> SHIFT)) * MULTIPLIER
    state ^= state >> SHIFT
    return pa.array(
        state.view(np.int64), mask=keys.is_null().to_numpy(zero_copy_only=False)
    )
