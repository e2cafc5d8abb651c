"""Bounding boxes and cubic grid cells for `functions.geo` points. A box is a (min corner, max corner) pair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import AXES, length, build_axis_struct

# Maximum number of points per cell for pairwise comparison. Denser cells are subdivided.
CELL_CAPACITY = 64
# Boxes are only used to prune candidates. This tolerance keeps rounding errors from pruning valid matches.
MARGIN_KM = 1e-6


def point_to_cell(point: Column, cell_size: float) -> Column:
    """Return the cell containing a point, in a grid of cubes with edge length `cell_size`."""
    return build_axis_struct(lambda axis: F.floor(point[axis] / cell_size))


def cell_bounds(cell: Column, cell_size: float) -> tuple[Column, Column]:
    """Return the bounding box of a cell."""
    return build_axis_struct(lambda axis: cell[axis] * cell_size), build_axis_struct(
        lambda axis: (cell[axis] + 1) * cell_size
    )


def bounding_box(points: Column) -> tuple[Column, Column]:
    """Return aggregate expressions for the minimum bounding box of a group's points."""
    return build_axis_struct(lambda axis: F.min(points[axis])), build_axis_struct(
        lambda axis: F.max(points[axis])
    )


def expand_box(low: Column, high: Column, padding: float) -> tuple[Column, Column]:
    """Expand a box by `padding` in every direction."""
    return build_axis_struct(lambda axis: low[axis] - padding), build_axis_struct(
        lambda axis: high[axis] + padding
    )


def min_box_distance(
    low_a: Column, high_a: Column, low_b: Column, high_b: Column
) -> Column:
    """Return the minimum distance between two boxes."""
    return length(
        lambda axis: F.greatest(
            low_a[axis] - high_b[axis], low_b[axis] - high_a[axis], F.lit(0.0)
        )
    )


def explode_to_cells(
    df: DataFrame, low: Column, high: Column, cell_size: float, output_col: str
) -> DataFrame:
    """Explode each row into one row per cell that its box overlaps."""
    for axis in AXES:
        df = df.withColumn(
            f"_{axis}",
            F.explode(
                F.sequence(
                    F.floor(low[axis] / cell_size), F.floor(high[axis] / cell_size)
                )
            ),
        )
    return df.withColumn(
        output_col, build_axis_struct(lambda axis: F.col(f"_{axis}"))
    ).drop(*[f"_{axis}" for axis in AXES])
