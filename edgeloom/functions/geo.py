"""S2 cell expressions for geospatial indexing."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, coalesce, lit, struct
from pyspark.sql.types import LongType

from edgeloom.errors import ConfigError
from edgeloom.kernels.sphere import LEAF_LEVEL, leaf_cells

# S2 levels at which locations are indexed: cells from about 10 km down to about 35 m across.
INDEX_LEVELS = tuple(range(10, 19))


def is_coordinate(lat: Column, lng: Column) -> Column:
    """Check whether a latitude and longitude in degrees are in range. Returns false for null and NaN."""
    return coalesce(lat.between(-90, 90) & lng.between(-180, 180), lit(False))


def leaf_cell(lat: Column, lng: Column) -> Column:
    """Return the id of the S2 leaf cell containing a point, as a signed 64-bit integer."""
    return arrow_udf(leaf_cells, LongType())(lat.cast("double"), lng.cast("double"))


def parent_cell(cell: Column, level: int) -> Column:
    """Return the cell at `level` that contains a cell of the same or a finer level."""
    if not 0 <= level <= LEAF_LEVEL:
        raise ConfigError(f"cell levels run from 0 to {LEAF_LEVEL}, not {level}")
    level_bit = 1 << 2 * (LEAF_LEVEL - level)
    return cell.bitwiseAND(-level_bit).bitwiseOR(level_bit)


def enclosing_cells(cell: Column, levels: Iterable[int] = INDEX_LEVELS) -> Column:
    """Return an array with one `(cell, cell_level)` struct per level."""
    return array(
        *(
            struct(parent_cell(cell, n).alias("cell"), lit(n).alias("cell_level"))
            for n in levels
        )
    )
