"""Pack a pool of documents into context windows of several sizes and assign them to training steps."""

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from edgeloom.llm.kernels.arrays import (
    split_to_binary,
    groups,
    ranges,
    sizes_to_offsets,
)
from edgeloom.llm.kernels.token_ids import Encoders, encode

# Sequence and step ids encode the pool id, shifted left by this many bits.
_POOL_BITS = 32
_PIECES_PER_BATCH = 1024


class Piece(NamedTuple):
    """A contiguous span of tokens from one document. Pieces sort by length."""

    length: int
    document: int
    start: int


Window = list[Piece]


def _count_window_tokens(window: Window) -> int:
    return sum(piece.length for piece in window)


def _pack_best_fit(pieces: list[Piece], window_size: int) -> list[Window]:
    """Pack sorted pieces using best-fit decreasing and return the windows, fullest first."""
    windows, gaps = [], []
    for piece in reversed(pieces):
        gap_index = bisect_left(gaps, (piece.length,))
        gap, window_index = (
            gaps.pop(gap_index)
            if gap_index < len(gaps)
            else (window_size, len(windows))
        )
        if window_index == len(windows):
            windows.append([])
        windows[window_index].append(piece)
        insort(gaps, (gap - piece.length, window_index))
    return [windows[window_index] for _, window_index in gaps]


def _pop_filler_piece(pending: list[Piece], gap: int) -> Piece:
    """Pop the longest pending piece that fits the gap. If none fits, split the shortest."""
    num_fitting = bisect_left(pending, (gap + 1,))
    if num_fitting:
        return pending.pop(num_fitting - 1)
    length, doc_index, start = pending[0]
    pending[0] = Piece(length - gap, doc_index, start + gap)
    return Piece(gap, doc_index, start)


def pack_windows(
    lengths: Sequence[int], tiers: Sequence[int]
) -> dict[int, list[Window]]:
    """Pack documents of the given lengths into windows, keyed by tier. At most one window is partially filled."""
    windows = {size: [] for size in tiers}
    pending = []
    max_size = tiers[-1]
    for doc_index, length in enumerate(lengths):
        num_full, remainder = divmod(length, max_size)
        windows[max_size] += [
            [Piece(max_size, doc_index, index * max_size)] for index in range(num_full)
        ]
        if remainder:
            pending.append(Piece(remainder, doc_index, num_full * max_size))
    pending.sort()

    while pending:
        tier_index = bisect_left(tiers, pending[-1].length)
        size, num_shorter = tiers[tier_index], (
            bisect_left(pending, (tiers[tier_index - 1] + 1,)) if tier_index else 0
        )
        open_windows = deque(_pack_best_fit(pending[num_shorter:], size))
        pending = pending[:num_shorter]
        while open_windows:
            window = open_windows.popleft()
            gap = size - _count_window_tokens(window)
            while gap and (pending or open_windows):
                # Once the shorter tiers are exhausted, unpack the emptiest window and use its pieces as filler.
                pending = pending or sorted(open_windows.pop())
                window.append(_pop_filler_piece(pending, gap))
                gap -= window[-1].length
            windows[size].append(window)
    return windows


def assign_windows_to_devices(
    windows: dict[int, list[Window]], num_devices: int
) -> Iterator[tuple[int, int, int, Window]]:
    """Yield `(tier, step, device, window)` for each window.

    A step contains windows of one tier, with a per-device token budget equal to the longest tier.
    Attention cost is quadratic in piece length, so windows of similar cost share a step and are
    assigned to its devices in serpentine order to balance the load.
    """
    step = -1
    for size, tier_windows in windows.items():
        by_cost = sorted(
            tier_windows, key=lambda window: -sum(piece.length**2 for piece in window)
        )
        for index, window in enumerate(by_cost):
            index_in_step = index % (num_devices * (max(windows) // size))
            step += index_in_step == 0
            round_index, slot = divmod(index_in_step, num_devices)
            yield size, step, (
                num_devices - 1 - slot if round_index % 2 else slot
            ), window


def pack_pools(
    batches: Iterator[pa.RecordBatch],
    encoders: Encoders,
    end_id: int,
    tiers: Sequence[int],
    num_devices: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenize and pack `(pool, id, text)` rows, emitting one row per piece with its placement and token ids."""
    for pool, documents in groups(batches, "pool"):
        token_ids, lengths = encode(documents["text"], encoders, end_id)
        doc_offsets = sizes_to_offsets(lengths)
        base_id = pool << _POOL_BITS
        placements = []
        for sequence, (tier, step, device, window) in enumerate(
            assign_windows_to_devices(
                pack_windows(lengths.tolist(), tiers), num_devices
            )
        ):
            offset = 0
            for piece in window:
                placements.append(
                    (*piece, base_id + sequence, offset, tier, base_id + step, device)
                )
                offset += piece.length
        for chunk in np.split(
            np.array(placements),
            range(_PIECES_PER_BATCH, len(placements), _PIECES_PER_BATCH),
        ):
            length, doc_index, start, sequence, offset, tier, step, device = chunk.T
            columns = {
                "id": documents["id"].take(doc_index),
                "start": start,
                "length": length,
                "token_ids": split_to_binary(
                    token_ids.take(ranges(doc_offsets[doc_index] + start, length)),
                    length,
                ),
                "doc_tokens": lengths[doc_index],
                "sequence_id": sequence,
                "offset": offset,
                "tier": tier,
                "step_id": step,
                "device": device,
            }
            yield from pa.table(columns).to_batches()
