"""Square longitude/latitude grids that turn spatial proximity into equi-join keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FINE_CELL_SIZE = 1 / 64
COARSE_FACTOR = 16
GRID_LIMIT = 192.0

_INDEX_SPAN = 2**30


def cell_index(coordinate: Column, cell_size: Column | float) -> Column:
    """Return the grid row or column index of a non-null coordinate.

    Coordinates are clamped to the grid limits, so extreme values keep their order and cannot
    overflow or generate an unbounded range of cells.
    """
    clamped = F.least(F.greatest(coordinate, F.lit(-GRID_LIMIT)), F.lit(GRID_LIMIT))
    return F.floor(clamped / cell_size)


def cell_id(tier: Column, row: Column, column: Column) -> Column:
    """Pack a cell into one bigint, which sorts and hashes faster than three columns."""
    return (tier.cast("bigint") * _INDEX_SPAN + row) * _INDEX_SPAN + column
