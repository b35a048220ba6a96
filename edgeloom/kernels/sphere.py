"""Compute S2 cell ids by projecting the sphere onto a cube and indexing each face along a Hilbert curve."""

import numpy as np
import pyarrow as pa

LEAF_LEVEL = 30

# Per cube face, the axis (0 = x, 1 = y, 2 = z) and the sign of its u and v coordinates.
U_AXIS = np.array([1, 0, 0, 2, 2, 1])
U_SIGN = np.array([1, -1, -1, 1, 1, -1])
V_AXIS = np.array([2, 2, 1, 1, 0, 0])
V_SIGN = np.array([1, 1, -1, 1, -1, -1])

# Hilbert curve lookup tables: the curve position of each quadrant (2i + j) per orientation,
# and the orientation change within the quadrant at each position.
QUADRANT_TO_POSITION = np.array(
    [[0, 1, 3, 2], [0, 3, 1, 2], [2, 3, 1, 0], [2, 1, 3, 0]]
)
POSITION_TO_ORIENTATION = np.array([1, 0, 0, 3])


def _grid_index(coordinate: np.ndarray) -> np.ndarray:
    """Map a face coordinate in [-1, 1] to the leaf grid using S2's quadratic projection."""
    half = 0.5 * np.sqrt(1 + 3 * np.abs(coordinate))
    fraction = np.where(coordinate >= 0, half, 1 - half)
    return np.clip(np.floor(fraction * 2**LEAF_LEVEL), 0, 2**LEAF_LEVEL - 1).astype(
        np.int64
    )


def leaf_cells(latitudes: pa.Array, longitudes: pa.Array) -> pa.Array:
    """Return the signed level-30 cell id of each point (in degrees), or null unless both coordinates are finite."""
    degrees = np.stack(
        [
            latitudes.to_numpy(zero_copy_only=False),
            longitudes.to_numpy(zero_copy_only=False),
        ]
    )
    is_finite = np.isfinite(degrees).all(axis=0)
    lat, lng = np.radians(np.where(is_finite, degrees, 0.0))
    point = np.stack(
        [np.cos(lng) * np.cos(lat), np.sin(lng) * np.cos(lat), np.sin(lat)]
    )

    rows = np.arange(point.shape[1])
    # On the boundary between two faces, break the tie by the higher axis index.
    axis = 2 - np.argmax(np.abs(point[::-1]), axis=0)
    major_component = point[axis, rows]
    face = axis + 3 * (major_component < 0)
    i = _grid_index(U_SIGN[face] * point[U_AXIS[face], rows] / major_component)
    j = _grid_index(V_SIGN[face] * point[V_AXIS[face], rows] / major_component)

    cell = face.astype(np.int64)
    orientation = face & 1
    for bit in reversed(range(LEAF_LEVEL)):
        position = QUADRANT_TO_POSITION[
            orientation, 2 * (i >> bit & 1) + (j >> bit & 1)
        ]
        cell = cell << 2 | position
        orientation = orientation ^ POSITION_TO_ORIENTATION[position]
    return pa.array(cell << 1 | 1, mask=~is_finite)
