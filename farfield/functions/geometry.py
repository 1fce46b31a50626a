"""Column expressions for coordinates, distances and grids."""

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COORDINATE_LIMIT = 1e9
ROUNDING_MARGIN = 1 + 1e-9


def is_valid_point() -> Column:
    """Check that ``x`` and ``y`` are in range. NaN fails because Spark orders it above all numbers."""
    x_in_range, y_in_range = (
        F.col(axis).between(-COORDINATE_LIMIT, COORDINATE_LIMIT) for axis in "xy"
    )
    return x_in_range & y_in_range


def all_within(coords: Column, limit: float = COORDINATE_LIMIT) -> Column:
    """Return true if every element lies in ``[-limit, limit]``; false or null otherwise."""
    # array_contains returns null for an array with a null element, which array_min and array_max would skip.
    has_no_missing = ~F.array_contains(coords, math.nan)
    return (
        has_no_missing
        & (F.array_min(coords) >= -limit)
        & (F.array_max(coords) <= limit)
    )


def is_valid_vector(dims: int, limit: float = COORDINATE_LIMIT) -> Column:
    """Return true if ``coords`` has exactly ``dims`` values, all in range; false or null otherwise."""
    return (F.size("coords") == dims) & all_within(F.col("coords"), limit)


def is_planar(df: DataFrame) -> bool:
    """Return whether the rows are 2D points (``x``, ``y``) rather than vectors (``coords``)."""
    return "coords" not in df.columns


def coordinates(df: DataFrame) -> Column:
    """Return point or vector coordinates as an array column."""
    return F.array("x", "y") if is_planar(df) else F.col("coords")


def length(*components: Column) -> Column:
    """Return the Euclidean norm, summing in axis order so that Spark and NumPy results are bit-identical."""
    return F.sqrt(reduce(add, (component * component for component in components)))


def grid_index(value: Column, cell_width: float | Column) -> Column:
    """Return the index of the grid cell containing ``value`` along one axis, with the origin at 0."""
    # Make the column non-nullable. Otherwise joins push their own null filters into each use of a
    # grid aggregate, which prevents Spark from computing the aggregate once and reusing it.
    return F.coalesce(F.floor(value / cell_width), F.lit(0))


def grid_indexes_within(
    value: Column, radius: float | Column, cell_width: float | Column
) -> Column:
    """Return the indices of all cells within ``radius`` of ``value`` along one axis, allowing for rounding error."""
    padded_radius = radius * ROUNDING_MARGIN
    return F.sequence(
        grid_index(value - padded_radius, cell_width),
        grid_index(value + padded_radius, cell_width),
    )
