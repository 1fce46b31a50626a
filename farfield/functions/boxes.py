"""Bounding boxes ``x0, x1, y0, y1`` over Z-order ranges, and their distances from a row's ``x, y``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farfield.functions.geometry import length

_WORD_BITS = 30
_MAX_AXIS_VALUE = 2**_WORD_BITS - 1

# Shifts and masks that move the low 32 bits of an integer to its even bit positions.
_BIT_INTERLEAVE_STEPS = (
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
)


def with_z_order(
    df: DataFrame, output_col: str, x: str = "x", y: str = "y"
) -> DataFrame:
    """Add a Z-order sort key that clusters nearby points and is non-decreasing in ``x`` and ``y``.

    The key interleaves the bits of the two SQL expressions, integer parts first and then fractional
    parts. Each step is a separate projection because it references its input twice.
    """
    word_exprs = {}
    for axis, expr in {"x": x, "y": y}.items():
        fixed_point = f"(floor(least(greatest({expr}, -{_MAX_AXIS_VALUE}), {_MAX_AXIS_VALUE}) * {2**_WORD_BITS}) + {4**_WORD_BITS})"
        word_exprs |= {
            f"_{axis}_whole": f"{fixed_point} >> {_WORD_BITS}",
            f"_{axis}_part": f"{fixed_point} & {_MAX_AXIS_VALUE}",
        }
    encoded = df.selectExpr(
        "*", *(f"{expr} AS {word}" for word, expr in word_exprs.items())
    )
    for shift, mask in _BIT_INTERLEAVE_STEPS:
        encoded = encoded.withColumns(
            {
                word: F.expr(f"({word} | ({word} << {shift})) & {mask}")
                for word in word_exprs
            }
        )
    key_expr = (
        "struct((_x_whole << 1) | _y_whole AS whole, (_x_part << 1) | _y_part AS part)"
    )
    return encoded.withColumn(output_col, F.expr(key_expr)).drop(*word_exprs)


def merge_bounding_boxes(
    boxes: DataFrame, group_size: int, *extra_aggs: Column
) -> DataFrame:
    """Merge every ``group_size`` consecutive ``box`` ids, summing ``box_weight`` and computing ``extra_aggs``."""
    if group_size == 1:
        return boxes
    return boxes.groupBy(F.expr(f"box div {group_size} AS box")).agg(
        F.min("x0").alias("x0"),
        F.max("x1").alias("x1"),
        F.min("y0").alias("y0"),
        F.max("y1").alias("y1"),
        F.sum("box_weight").alias("box_weight"),
        *extra_aggs,
    )


def min_distance_to_box() -> Column:
    return length(
        *(F.expr(f"greatest({axis}0 - {axis}, {axis} - {axis}1, 0)") for axis in "xy")
    )


def max_distance_to_box() -> Column:
    return length(
        *(F.expr(f"greatest({axis} - {axis}0, {axis}1 - {axis})") for axis in "xy")
    )


def box_diagonal() -> Column:
    return length(F.expr("x1 - x0"), F.expr("y1 - y0"))
