"""Exact spatial k-nearest-neighbour search per date, without an all-pairs comparison.

Each target probes the grid cells within its search radius and is compared with every donor in a sparse
cell. Dense cells are repeatedly subdivided instead. The probe descends only into child cells that can
still contain one of its nearest neighbours, and its search radius shrinks as it does.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import geo
from skyledger.operators import grid
from skyledger.operators.grid import CELL_CAPACITY, MARGIN_KM
from skyledger.operators.joins import disable_broadcast
from skyledger.operators.ranking import top_n_per_group
from skyledger.session import materialize, repartition_for_fanout


def find_nearest_within_radius(
    targets: DataFrame,
    donors: DataFrame,
    id_col: str,
    radius_km: float,
    k: int,
    capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Return up to `k` nearest donors per target, on the same date and within the radius. Ties are broken by id.

    Both inputs have `id_col`, `date`, `latitude` and `longitude`, with one row per id and date. The result
    has the target's id and date, the donor's row as the struct `donor`, `distance_km` and `position`.
    """
    search_radius = geo.chord_km(radius_km) + MARGIN_KM
    cell_size = 2 * search_radius
    point = geo.to_cartesian("latitude", "longitude")
    donors = donors.select("date", point.alias("site"), F.struct("*").alias("donor"))
    probes = targets.select(
        id_col,
        "date",
        "latitude",
        "longitude",
        point.alias("point"),
        F.lit(search_radius).alias("reach"),
    )
    probes = grid.explode_to_cells(
        probes,
        *grid.expand_box(F.col("point"), F.col("point"), search_radius),
        cell_size,
        "cell",
    )
    join_keys, candidate_dfs = ["date", "cell"], []
    while True:
        donors = donors.withColumn("cell", grid.point_to_cell(F.col("site"), cell_size))
        dense_cells = materialize(
            _find_dense_cells(donors, max(capacity, k)), "crowded-cells"
        )
        if dense_cells.isEmpty():
            candidate_dfs.append(probes.join(disable_broadcast(donors), join_keys))
            break
        candidate_dfs.append(
            probes.join(
                disable_broadcast(donors.join(dense_cells, join_keys, "left_anti")),
                join_keys,
            )
        )
        cell_size /= 4
        probes = materialize(
            _expand_to_child_cells(
                probes.join(dense_cells, join_keys), id_col, cell_size
            ),
            "probes",
        )
        # Subdividing cannot separate donors with identical coordinates, but only the first k by id can be selected.
        top_donors = top_n_per_group(
            donors.join(dense_cells, join_keys, "left_semi"),
            ["date", "site"],
            [f"donor.{id_col}"],
            k,
        )
        donors = materialize(top_donors.drop("position"), "donors")

    distance = geo.distance_km(
        *map(F.col, ("latitude", "longitude", "donor.latitude", "donor.longitude"))
    )
    candidates = (
        reduce(DataFrame.unionByName, candidate_dfs)
        .filter(
            geo.length(lambda axis: F.col("point")[axis] - F.col("site")[axis])
            <= F.col("reach")
        )
        .select(id_col, "date", "donor", distance.alias("distance_km"))
    )
    nearest = top_n_per_group(
        candidates, [id_col, "date"], ["distance_km", f"donor.{id_col}"], k
    )
    return nearest.filter(F.col("distance_km") <= radius_km)


def _find_dense_cells(donors: DataFrame, capacity: int) -> DataFrame:
    """Return the cells with more than `capacity` donors on a date, with the bounding box of those donors."""
    low, high = grid.bounding_box(F.col("site"))
    cells = donors.groupBy("date", "cell").agg(
        F.count("*").alias("donors"), low.alias("low"), high.alias("high")
    )
    return cells.filter(F.col("donors") > capacity).drop("donors")


def _expand_to_child_cells(
    probes: DataFrame, id_col: str, cell_size: float
) -> DataFrame:
    """Expand probes from dense cells to child cells. A dense cell has enough donors, so its far corner bounds the search radius."""
    point, low, high, search_radius = map(F.col, ("point", "low", "high", "reach"))
    max_distance = (
        geo.length(
            lambda axis: F.greatest(point[axis] - low[axis], high[axis] - point[axis])
        )
        + MARGIN_KM
    )
    narrowed_probes = probes.withColumn(
        "reach",
        F.min(F.least(search_radius, max_distance)).over(
            Window.partitionBy(id_col, "date")
        ),
    )
    probes_in_range = repartition_for_fanout(
        narrowed_probes.filter(
            grid.min_box_distance(point, point, low, high) <= search_radius
        )
    )
    child_probes = grid.explode_to_cells(probes_in_range, low, high, cell_size, "cell")
    return child_probes.filter(
        grid.min_box_distance(point, point, *grid.cell_bounds(F.col("cell"), cell_size))
        <= search_radius
    ).drop("low", "high")
