"""Exact distance-based spatial clustering, without an all-pairs comparison.

Rows are collapsed to one node per small grid cell and day. Edges are found by comparing point samples from
each cell, subdividing cells where the samples are inconclusive. Clusters are the graph's connected components.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import geo
from skyledger.operators import grid
from skyledger.operators.components import connected_components
from skyledger.operators.grid import CELL_CAPACITY, MARGIN_KM
from skyledger.operators.joins import join_skewed, disable_broadcast
from skyledger.operators.ranking import top_n_per_group
from skyledger.session import materialize


def with_cluster_id(
    df: DataFrame,
    radius_km: float,
    day: Column | None = None,
    capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Add a `cluster` id that rows share if and only if they are directly or transitively linked.

    Two rows are linked if their `latitude` and `longitude` are within the radius and their `day`
    numbers, if given, differ by at most one. Cells are small enough that all rows in the same cell and
    day are linked, so the graph needs only one node per cell and day, regardless of row count.
    """
    chord_km = geo.chord_km(radius_km)
    cell_size = (chord_km - MARGIN_KM) / math.sqrt(3)
    point_cols = {
        "_point": geo.to_cartesian("latitude", "longitude"),
        "_day": F.lit(0) if day is None else day,
    }
    located_df = materialize(
        df.withColumns(point_cols).withColumn("node", _node_id(cell_size)), "placed"
    )
    components = connected_components(
        _build_edges(
            located_df.select("node", *point_cols).distinct(),
            chord_km,
            cell_size,
            capacity,
        )
    )
    cluster_id = F.coalesce("component", "node")
    return join_skewed(located_df, components, ["node"], "left").select(
        *df.columns, cluster_id.alias("cluster")
    )


def _node_id(cell_size: float) -> Column:
    """Encode a day and cell as one integer. Ids increase with the day, and nearby cells get nearby ids."""
    cells_per_axis = 2 * math.ceil(geo.EARTH_RADIUS_KM / cell_size) + 2
    cell = grid.point_to_cell(F.col("_point"), cell_size)
    return reduce(
        lambda acc, axis: acc * cells_per_axis + cell[axis],
        geo.AXES,
        F.col("_day").cast("long"),
    )


def _build_edges(
    points: DataFrame, chord_km: float, cell_size: float, capacity: int
) -> DataFrame:
    """Return node pairs `a` < `b` that have points within `chord_km` of each other on the same or adjacent days.

    Two cells are linked if any of their sampled points are. A pair is discarded if its bounding boxes are too
    far apart, or if both samples are complete and have no link. Other pairs are retried at half the cell size.
    """
    a, b = F.col("of_a"), F.col("of_b")
    boxes_in_range = (
        grid.min_box_distance(a["low"], a["high"], b["low"], b["high"])
        <= chord_km + MARGIN_KM
    )
    samples_in_range = F.exists(
        a["sample"],
        lambda p: F.exists(
            b["sample"], lambda q: geo.length(lambda i: p[i] - q[i]) <= chord_km
        ),
    )
    pairs = _pair_adjacent_cells(
        _summarize_cells(points, cell_size, capacity), chord_km, cell_size
    )
    edge_dfs = []
    while True:
        checked_pairs = pairs.filter(boxes_in_range).select(
            "a",
            "b",
            a["cell"].alias("cell_a"),
            b["cell"].alias("cell_b"),
            samples_in_range.alias("linked"),
            (a["whole"] & b["whole"]).alias("whole"),
        )
        checked_pairs = materialize(checked_pairs, "cell-pairs")
        edge_dfs.append(checked_pairs.filter("linked").select("a", "b"))
        unresolved_pairs = checked_pairs.filter("NOT linked AND NOT whole").join(
            edge_dfs[-1], ["a", "b"], "left_anti"
        )
        if unresolved_pairs.isEmpty():
            return reduce(DataFrame.union, edge_dfs)
        cell_size /= 2
        unresolved_nodes = unresolved_pairs.select(
            F.explode(F.array("a", "b")).alias("node")
        ).distinct()
        points = materialize(
            join_skewed(points, unresolved_nodes, ["node"], "left_semi"), "open-points"
        )
        parent_cell = geo.build_axis_struct(
            lambda axis: F.shiftright(f"summary.cell.{axis}", 1)
        )
        child_cells = _summarize_cells(points, cell_size, capacity).select(
            "node", parent_cell, "summary"
        )
        pairs = unresolved_pairs.join(
            child_cells.toDF("a", "cell_a", "of_a"), ["a", "cell_a"]
        )
        pairs = pairs.join(child_cells.toDF("b", "cell_b", "of_b"), ["b", "cell_b"])


def _summarize_cells(points: DataFrame, cell_size: float, capacity: int) -> DataFrame:
    """Build a `summary` per node and cell: a point `sample`, whether it is complete (`whole`), and a bounding box."""
    points_with_cell = points.withColumn(
        "cell", grid.point_to_cell(F.col("_point"), cell_size)
    )
    is_complete = F.count("*") <= capacity
    (low, high), (cell_low, cell_high) = grid.bounding_box(
        F.col("_point")
    ), grid.cell_bounds(F.col("cell"), cell_size)
    summary = F.struct(
        "cell",
        F.collect_list("_point").alias("sample"),
        is_complete.alias("whole"),
        F.when(is_complete, low).otherwise(cell_low).alias("low"),
        F.when(is_complete, high).otherwise(cell_high).alias("high"),
    )
    sampled = top_n_per_group(
        points_with_cell,
        ["node", "cell"],
        [F.xxhash64("_point"), "_point"],
        capacity + 1,
    )
    return sampled.groupBy("node", "_day", "cell").agg(summary.alias("summary"))


def _pair_adjacent_cells(
    cells: DataFrame, chord_km: float, cell_size: float
) -> DataFrame:
    """Build candidate pairs by joining on blocks of 4 x 4 x 4 cells, which bounds the number of pairs per cell."""
    low, high = grid.expand_box(
        F.col("summary.low"), F.col("summary.high"), chord_km + MARGIN_KM
    )
    probes = grid.explode_to_cells(cells, low, high, 4 * cell_size, "block").select(
        "_day", "block", "node", "summary"
    )
    # A cell probes several blocks but belongs to only one, so replicate the candidate side for the previous day.
    days = F.explode(F.array("_day", F.col("_day") - 1))
    candidates = cells.select(
        days,
        geo.build_axis_struct(lambda axis: F.shiftright(f"cell.{axis}", 2)),
        "node",
        "summary",
    )
    join_keys = ["day", "block"]
    pairs = disable_broadcast(probes.toDF(*join_keys, "a", "of_a")).join(
        candidates.toDF(*join_keys, "b", "of_b"), join_keys
    )
    return pairs.filter("a < b")
