"""Compare spatial neighbour searches with brute-force pairwise results."""

from __future__ import annotations

import math
from collections import defaultdict
from decimal import Decimal
from itertools import combinations, product
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.operators.clusters import with_cluster_id
from skyledger.operators.nearest import find_nearest_within_radius
from skyledger.schemas import RAW_SCHEMA
from tests.support import (
    create_df,
    find_connected_components,
    make_raw_row,
    collect_sorted_values,
)


def distance_km(a, b):
    """Return the great-circle distance, rounded to micrometres so that mirrored points tie."""
    lat_a, lat_b, delta_lon = map(
        math.radians, (a["latitude"], b["latitude"], a["longitude"] - b["longitude"])
    )
    north_component = math.cos(lat_a) * math.sin(lat_b) - math.sin(lat_a) * math.cos(
        lat_b
    ) * math.cos(delta_lon)
    cos_angle = math.sin(lat_a) * math.sin(lat_b) + math.cos(lat_a) * math.cos(
        lat_b
    ) * math.cos(delta_lon)
    return round(
        6371
        * math.atan2(
            math.hypot(math.cos(lat_b) * math.sin(delta_lon), north_component),
            cos_angle,
        ),
        9,
    )


def group_by_date(rows):
    rows_by_date = defaultdict(list)
    for row in rows:
        rows_by_date[row["date"].toordinal()].append(row)
    return rows_by_date


def find_three_nearest_donors(target, donors_by_date):
    candidates = [
        donor
        for donor in donors_by_date[target["date"].toordinal()]
        if distance_km(target, donor) <= 50
    ]
    return sorted(
        candidates, key=lambda donor: (distance_km(target, donor), donor["city"])
    )[:3]


def find_clusters(rows):
    """Return connected components, linking rows within 50 km on the same or adjacent dates."""
    rows_by_date = group_by_date(
        row | {"index": index} for index, row in enumerate(rows)
    )
    pairs = [
        pair for day_rows in rows_by_date.values() for pair in combinations(day_rows, 2)
    ]
    pairs += [
        pair
        for ordinal, day_rows in rows_by_date.items()
        for pair in product(day_rows, rows_by_date.get(ordinal + 1, []))
    ]
    edges = [(a["index"], b["index"]) for a, b in pairs if distance_km(a, b) <= 50]
    return [
        [rows[index] for index in component]
        for component in find_connected_components(range(len(rows)), edges)
    ]


@pytest.fixture(scope="module")
def crowds():
    """Return dense point clusters: just inside and outside the search radius, on the date line, at a pole and co-located."""
    rng = Random(0)
    centres = [
        (0, 0, 0.02),
        (0.487, 0, 0.02),
        (0, 0.4925, 0.02),
        (-0.4495, 0, 0),
        (30, 180, 1),
        (89.7, 0, 0.3),
    ]
    points = [
        (
            lat + rng.uniform(-spread, spread),
            (lon + rng.uniform(-spread, spread) + 180) % 360 - 180,
        )
        for lat, lon, spread in centres
        for _ in range(90)
    ]
    points += [(90, lon) for lon in range(-180, 180, 12)] + [
        (10, 0.1),
        (10, 0.2),
        (10, 0.3),
    ] * 6
    return [
        make_raw_row(f"P{index}", rng.choice([1, 2, 4]))
        | {"latitude": Decimal(f"{lat:.6f}"), "longitude": Decimal(f"{lon:.6f}")}
        for index, (lat, lon) in enumerate(points)
    ]


@pytest.mark.parametrize("capacity", [3, 1000])
def test_nearest_donors_match_brute_force_for_dense_points(spark, crowds, capacity):
    targets = crowds[::3]
    donors = crowds[1::3] + crowds[2::3]
    nearest_df = find_nearest_within_radius(
        create_df(spark, RAW_SCHEMA, targets),
        create_df(spark, RAW_SCHEMA, donors),
        "city",
        50,
        3,
        capacity,
    )
    expected = [
        (target["city"], position, donor["city"])
        for target in targets
        for position, donor in enumerate(
            find_three_nearest_donors(target, group_by_date(donors)), 1
        )
    ]
    assert collect_sorted_values(
        nearest_df.withColumn("donor", F.col("donor.city")), "city", "position", "donor"
    ) == sorted(expected)


@pytest.mark.parametrize("capacity", [2, 1000])
def test_clusters_match_brute_force_for_dense_points(spark, crowds, capacity):
    clustered_df = with_cluster_id(
        create_df(spark, RAW_SCHEMA, crowds), 50, F.unix_date("date"), capacity
    )
    members_df = clustered_df.groupBy("cluster").agg(
        F.sort_array(F.collect_list("city")).alias("cities")
    )
    assert collect_sorted_values(members_df, "cities") == sorted(
        sorted(row["city"] for row in cluster) for cluster in find_clusters(crowds)
    )
