"""BagMinHash signatures of shingle multisets (Ertl, 2018).

Weights are discretized into unit levels, which is exact for counts. Each (shingle, level) pair
is a rate-1 Poisson process whose points are assigned to random slots. Each slot stores the minimum
arrival time over all levels present in the text. Two texts match in a slot if and only if the earliest
point comes from a level present in both, so the match probability is their weighted Jaccard similarity.

Levels are expanded lazily. Levels 2^k to 2^(k+1) start as a single process that is split in half
only when it generates a point. A process terminates once its time exceeds every slot's minimum.
"""

import numpy as np

from edgeloom.llm.kernels.arrays import ranges, splitmix64
from edgeloom.llm.kernels.shingles import ShingleBags

# Time is measured in integer ticks so that sums of inter-arrival times do not depend on batching.
_TICKS = 2.0**44
_POINT_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_BRANCH_SALT = np.uint64(0xD1B54A32D192ED03)
# When few processes remain active, each draws several points per iteration.
_POINTS_PER_DRAW = 16_384


def _to_exponential_gaps(bits: np.ndarray) -> np.ndarray:
    """Convert the upper 40 random bits to rate-1 exponential inter-arrival times, in ticks."""
    return (np.log(((bits >> 24).view(np.int64) + 0.5) * 2.0**-40) * -_TICKS).astype(
        np.int64
    )


def _record(
    min_times: np.ndarray, text_idx: np.ndarray, bits: np.ndarray, time: np.ndarray
) -> None:
    """Assign each point to a slot by its lower 24 random bits and update that slot's minimum time in place."""
    slots = min_times.shape[1]
    slot_idx = (bits & 0xFFFFFF).view(np.int64) * slots >> 24
    np.minimum.at(
        min_times.ravel(), (text_idx * slots + slot_idx).ravel(), time.ravel()
    )


def _spawn_child_processes(
    state: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Create `counts` children per process and return their parent indices, 0-based ordinals and random states."""
    parent = np.repeat(np.arange(len(counts)), counts)
    ordinal = ranges(np.zeros_like(counts), counts)
    return (
        parent,
        ordinal,
        splitmix64(state[parent] + (ordinal + 1).view(np.uint64) * _BRANCH_SALT),
    )


def _simulate_levels(
    min_times: np.ndarray, text_idx: np.ndarray, state: np.ndarray, time: np.ndarray
) -> None:
    """Simulate single-level processes until none can lower a slot's minimum time."""
    while len(text_idx):
        num_points = np.clip(_POINTS_PER_DRAW // len(text_idx), 1, min_times.shape[1])
        states = (
            state
            + np.arange(1, num_points + 1, dtype=np.uint64)[:, None] * _POINT_INCREMENT
        )
        bits = splitmix64(states)
        gaps = _to_exponential_gaps(bits)
        times = time + (np.cumsum(gaps, axis=0) if num_points > 1 else gaps)
        _record(min_times, text_idx, bits, times)
        active_idx = np.flatnonzero(times[-1] < min_times.max(axis=1)[text_idx])
        text_idx = text_idx[active_idx]
        state = states[-1][active_idx]
        time = times[-1][active_idx]


def _simulate_level_ranges(
    min_times: np.ndarray, text_idx: np.ndarray, state: np.ndarray, weight: np.ndarray
) -> None:
    """Simulate levels 1 to `weight - 1`. Each process covers 2^height levels starting at `low`."""
    parent, height, state = _spawn_child_processes(
        state, np.frexp(weight - 1)[1].astype(np.int64)
    )
    text_idx = text_idx[parent]
    weight = weight[parent]
    low = 1 << height
    time = np.zeros_like(height)
    while len(text_idx):
        bits = splitmix64(state)
        time = time + (_to_exponential_gaps(bits) >> height)
        state = splitmix64(bits)
        level = low + (state.view(np.int64) & ((1 << height) - 1))
        is_active = time < min_times.max(axis=1)[text_idx]
        is_accepted = is_active & (level < weight)
        _record(min_times, text_idx[is_accepted], bits[is_accepted], time[is_accepted])
        _simulate_levels(
            min_times, text_idx[is_accepted], state[is_accepted], time[is_accepted]
        )
        # Subranges that do not contain the point continue as independent processes from its arrival time.
        parent, height, state = _spawn_child_processes(
            state, np.where(is_active, height, 0)
        )
        low = ((level[parent] >> height) ^ 1) << height
        in_range = low < weight[parent]
        parent = parent[in_range]
        height = height[in_range]
        state = state[in_range]
        low = low[in_range]
        text_idx = text_idx[parent]
        weight = weight[parent]
        time = time[parent]


def bag_minhash(bags: ShingleBags, slots: int, seed: int) -> np.ndarray:
    """Return one signature row per text, with a 32-bit hash of the minimum arrival time in each slot."""
    min_times = np.full((len(bags.sizes), slots), np.iinfo(np.int64).max)
    text_idx = np.repeat(np.arange(len(bags.sizes)), bags.sizes)
    state = bags.hashes ^ splitmix64(np.array([seed], np.uint64))
    _simulate_levels(min_times, text_idx, state, np.zeros_like(text_idx))
    is_repeated = bags.counts > 1
    _simulate_level_ranges(
        min_times, text_idx[is_repeated], state[is_repeated], bags.counts[is_repeated]
    )
    return splitmix64(min_times.view(np.uint64)).astype("<u4")
